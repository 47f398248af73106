"""Encode texts with a SentencePiece BPE model, and decode ids, in vectorised merge rounds.

All distinct words of a slice of texts are encoded together. Their characters lie in one flat
array; in every round each word merges the pairs of its best rank, and the array is compacted, until
no pair is left. The model file is read once, where the job starts; its tables travel with the job.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.words import slices, strings, utf8
from hourglass.sources.tables import table_path

#: How the model writes a space.
SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

_NONE = np.iinfo(np.int32).max
_SLICE_BYTES = 1_500_000


class Pieces(NamedTuple):
    """Lookup tables of a model."""

    pairs: np.ndarray       #: sorted (left symbol << 32 | right symbol) that can merge
    merged: np.ndarray      #: per pair: the piece it becomes
    rank: np.ndarray        #: per pair: 0 merges first
    chars: np.ndarray       #: code points that are pieces, sorted
    char_ids: np.ndarray    #: per such code point: its piece
    byte_ids: np.ndarray    #: per byte: its piece
    data: np.ndarray        #: the bytes of all pieces, decoded
    offsets: np.ndarray     #: per piece: its first byte in ``data``
    splits: bool            #: whether no piece goes on after a word's end


def read_model(path: str) -> Pieces:
    """Tables of a BPE model with byte fallback and identity normalisation."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(n)]
    plain = {names[i]: i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    ranks = {score: k for k, score in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}

    def symbol(text: str) -> int | None:
        return plain.get(text, n + ord(text) if len(text) == 1 else None)

    pairs = {}
    for text, i in plain.items():
        for cut in range(1, len(text)):
            left, right = symbol(text[:cut]), symbol(text[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = (i, ranks[model.get_score(i)])
    keys = sorted(pairs)
    chars = sorted(x for x in plain if len(x) == 1)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    surface = [names[i].replace(SPACE, " ").encode() if names[i] in plain else b"" for i in range(n)]
    for b, i in enumerate(byte_ids):
        surface[i] = bytes([b])
    return Pieces(np.array(keys, np.int64), np.array([pairs[k][0] for k in keys], np.int64),
                  np.array([pairs[k][1] for k in keys], np.int32), np.array([ord(x) for x in chars], np.int64),
                  np.array([plain[x] for x in chars], np.int64), byte_ids, np.frombuffer(b"".join(surface), np.uint8),
                  np.append(0, np.cumsum([len(x) for x in surface])), not any(SPACE in x.lstrip(SPACE) for x in plain))


def _pair_ranks(pieces: Pieces, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rank, merged piece) of symbol pairs."""
    key = left << 32 | right
    at = np.minimum(np.searchsorted(pieces.pairs, key), len(pieces.pairs) - 1)
    return np.where(pieces.pairs[at] == key, pieces.rank[at], _NONE), pieces.merged[at]


def _merge(symbol: np.ndarray, rank: np.ndarray, made: np.ndarray, word: np.ndarray, hit: np.ndarray, pieces: Pieces):
    """Replace each hit and its right neighbour by their piece; ranks change only next to it."""
    keep = np.ones(len(symbol), bool)
    keep[hit + 1] = False
    symbol = symbol.copy()
    symbol[hit] = made[hit]
    place = np.cumsum(keep) - 1
    symbol, word, rank, made = symbol[keep], word[keep], rank[keep], made[keep]
    now = place[hit]
    stale = np.concatenate([now, now[now > 0] - 1])
    rank[stale] = _NONE
    stale = stale[stale + 1 < len(symbol)]
    stale = stale[word[stale] == word[stale + 1]]
    rank[stale], made[stale] = _pair_ranks(pieces, symbol[stale], symbol[stale + 1])
    return symbol, rank, made, word, stale


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of the encoded words."""
    point = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(x) for x in words])
    at = np.minimum(np.searchsorted(pieces.chars, point), len(pieces.chars) - 1)
    first_char = len(pieces.offsets) - 1
    symbol = np.where(pieces.chars[at] == point, pieces.char_ids[at], first_char + point)
    rank, made = np.full(len(symbol), _NONE, np.int32), np.zeros(len(symbol), np.int64)
    inner = np.flatnonzero(word[1:] == word[:-1])
    rank[inner], made[inner] = _pair_ranks(pieces, symbol[inner], symbol[inner + 1])
    done_symbols, done_words = [], []
    while len(symbol):
        begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        size = np.diff(np.append(begin, len(word)))
        best = np.minimum.reduceat(rank, begin)
        busy = np.repeat(best != _NONE, size)
        if not busy.all():
            done_symbols.append(symbol[~busy])
            done_words.append(word[~busy])
            symbol, rank, made, word = symbol[busy], rank[busy], made[busy], word[busy]
            size, best = size[best != _NONE], best[best != _NONE]
            if not len(symbol):
                break
        wanted = np.repeat(best, size)
        hit = np.flatnonzero(rank == wanted)
        # Of overlapping pairs every other one merges, from the left.
        start = np.append(True, np.diff(hit) != 1)
        lead = np.maximum.accumulate(np.where(start, hit, 0))
        hit = hit[(hit - lead) % 2 == 0]
        merged = _merge(symbol, rank, made, word, hit, pieces)
        # A new pair that is no worse has its turn before the rest: such words merge one pair a round.
        limit = _value_of(word, wanted, merged[3][merged[4]])
        early = np.unique(merged[3][merged[4]][merged[1][merged[4]] <= limit])
        if len(early):
            first = np.append(True, word[hit[1:]] != word[hit[:-1]])
            hit = hit[first | ~np.isin(word[hit], early)]
            merged = _merge(symbol, rank, made, word, hit, pieces)
        symbol, rank, made, word = merged[:4]
    symbol = np.concatenate(done_symbols) if done_symbols else np.empty(0, np.int64)
    word = np.concatenate(done_words) if done_words else np.empty(0, np.int64)
    by = np.argsort(word, kind="stable")
    symbol, word = symbol[by], word[by]
    # Characters without a piece become their UTF-8 bytes.
    odd = np.flatnonzero(symbol >= first_char)
    if len(odd):
        raw = [chr(x).encode() for x in symbol[odd] - first_char]
        size = np.ones(len(symbol), np.int64)
        size[odd] = [len(x) for x in raw]
        out = np.repeat(symbol, size)
        word = np.repeat(word, size)
        out[out >= first_char] = pieces.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        symbol = out
    return symbol.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))


def _value_of(word: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value that belongs to each wanted word; ``word`` is sorted."""
    return value[np.searchsorted(word, wanted)]


def gather(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, sizes) that lay the chosen ranges of a flat array one after the other."""
    size = np.diff(offsets)[chosen]
    start = np.cumsum(size) - size
    return np.repeat(offsets[chosen] - start, size) + np.arange(size.sum()), size


def encode_texts(texts: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets) of whole texts, as the model's own library encodes them."""
    cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+" if pieces.splits else "(?s).+")
    seen: dict[str, int] = {}
    chosen: list[int] = []
    count = []
    for text in texts:
        parts = cut.findall(SPACE + text.replace(" ", SPACE)) if text else []
        chosen.extend([seen.setdefault(x, len(seen)) for x in parts])
        count.append(len(parts))
    ids, offsets = encode_words(list(seen), pieces)
    place, size = gather(offsets, np.array(chosen, np.int64))
    total = np.append(0, np.cumsum(size))
    return ids[place], total[np.append(0, np.cumsum(count)).astype(np.int64)]


def decode_ids(ids: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, offsets) of the decoded texts; the space that encoding puts first is dropped."""
    place, size = gather(pieces.offsets, ids)
    total = np.append(0, np.cumsum(size))[offsets]
    data = pieces.data[place]
    full = total[:-1][total[1:] > total[:-1]]
    keep = np.ones(len(data), bool)
    keep[full[data[full] == 0x20]] = False
    return data[keep], np.append(0, np.cumsum(keep))[total]


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """All columns of ``documents`` with ``ids`` (array of int) and ``decoded`` (their text again).

    ``model`` is a path on the machine that starts the job. Null and empty texts have no ids and
    decode to an empty text. Columns of the input named ids or decoded are replaced.
    """
    pieces = read_model(model)
    documents = documents.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, last in slices(utf8(texts)[1], _SLICE_BYTES):
                ids, offsets = encode_texts(texts.slice(first, last - first).to_pylist(), pieces)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                     strings(*decode_ids(ids, offsets, pieces))], [*batch.schema.names, "ids", "decoded"])

    return documents.mapInArrow(encode, T.StructType([
        *documents.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]))


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and their decoded text, as digests.

    ``tokenizers`` is the folder with the model file; by default the one named by TOKENIZER_DIR.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return encode_documents(documents, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
