"""Find and remove passages of benchmark items in documents.

Every shard of documents gets an FM-index, and the phrases of the benchmark are searched in it. A
phrase is ten consecutive words of an item, or the whole of a shorter item. Only runs of words that
the benchmark knows can hold a phrase, so the index covers these runs and leaves the rest out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.fm_index import FMIndex
from hourglass.llm.words import ALPHANUMERIC, SMALL_SLICE_BYTES, Words, runs, split_words, strings, utf8, window_starts, windows
from hourglass.sources.tables import table_path

#: Words in a phrase.
PHRASE = 10
#: A shard ends at so many indexed words, bytes of text or documents.
SHARD_WORDS = 2_000_000
SHARD_BYTES = 32_000_000
SHARD_ROWS = 1 << 13
#: Bytes of benchmark text searched in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000

_HITS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("stop", T.IntegerType()),
                                  T.StructField("item", T.StringType())]))


class Phrases(NamedTuple):
    """The distinct phrases of a block of items."""

    vocabulary: np.ndarray  #: sorted word hashes; a word's number is its place + 1
    words: np.ndarray       #: per phrase: its word numbers, filled up with zeros
    lengths: np.ndarray
    items: list[str]
    holder: np.ndarray      #: the items of all phrases, phrase after phrase
    holders: np.ndarray     #: per phrase: its first place in ``holder``


def read_phrases(items: pa.Table, size: int = PHRASE) -> Phrases:
    """Phrases of items (item_id, text). Items without words have none."""
    found = []
    hashes = [np.empty(0, np.uint64)]
    for words in split_words(items["text"], ALPHANUMERIC, lower=True):
        hashes.append(words.hash)
        begin = runs(words.row)
        count = np.diff(np.append(begin, len(words.row)))
        for first, n in zip(begin, count):
            item, length = words.first_row + words.row[first], min(n, size)
            found += [(item, words.hash[first + i: first + i + length]) for i in range(n - length + 1)]
    vocabulary = np.unique(np.concatenate(hashes))
    table = np.zeros((len(found), size), np.int64)
    for k, (_, part) in enumerate(found):
        table[k, : len(part)] = np.searchsorted(vocabulary, part) + 1
    phrases, which = np.unique(table, axis=0, return_inverse=True) if found else (table, np.empty(0, np.int64))
    pairs = np.unique(np.stack([which.reshape(-1), np.array([x[0] for x in found], np.int64)], 1), axis=0)
    names = ["" if x is None else str(x) for x in items["item_id"].to_pylist()]
    return Phrases(vocabulary, phrases, (phrases > 0).sum(1), names, pairs[:, 1],
                   np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)))


def _known_runs(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(word numbers, word places) of all runs that can hold a phrase, each closed by a zero."""
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == words.hash, at + 1, 0)
    begin = runs(words.row * 2 + (number > 0))
    size = np.diff(np.append(begin, len(number)))
    good = (number[begin] > 0) & (size >= phrases.lengths.min())
    begin, size = begin[good], size[good] + 1
    place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    last = np.cumsum(size) - 1
    text = number[np.minimum(place, len(number) - 1)]
    text[last] = 0
    return text, place


def _search(phrases: Phrases):
    """Append the phrases found in each text to its hits."""

    def shard(part: list[pa.RecordBatch], texts: list[np.ndarray], rows: list[np.ndarray], places: list[np.ndarray]):
        batch = pa.Table.from_batches(part).combine_chunks().to_batches(max_chunksize=None)
        text, row, place = (np.concatenate([np.empty(0, np.int64), *x]) for x in (texts, rows, places))
        hits = np.empty((0, 4), np.int64)
        if len(text):
            index = FMIndex(text)
            low, high = index.search(phrases.words, phrases.lengths)
            count = high - low
            phrase = np.repeat(np.arange(len(count)), count)
            suffix = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at = index.locate(suffix)
            holders = np.diff(phrases.holders)[phrase]
            item = phrases.holder[np.repeat(phrases.holders[phrase] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())]
            hits = np.stack([np.repeat(x, holders) for x in (row[at], place[at], phrases.lengths[phrase])] + [item], 1)
            # Neighbouring phrases of one item make one span.
            hits = hits[np.lexsort((hits[:, 1], hits[:, 3], hits[:, 0]))]
            new = np.ones(len(hits), bool)
            new[1:] = ((hits[1:, [0, 3]] != hits[:-1, [0, 3]]).any(1) | (hits[1:, 1] > hits[:-1, 1] + hits[:-1, 2]))
            begin = np.flatnonzero(new)
            stop = hits[np.append(begin[1:], len(hits)) - 1] if len(hits) else hits
            hits = np.stack([hits[begin, 0], hits[begin, 1], stop[:, 1] + stop[:, 2], hits[begin, 3]], 1)
        first = 0
        for piece in batch:
            mine = hits[(hits[:, 0] >= first) & (hits[:, 0] < first + piece.num_rows)]
            found = pa.StructArray.from_arrays(
                [pa.array(mine[:, 1].astype(np.int32)), pa.array(mine[:, 2].astype(np.int32)),
                 pa.array([phrases.items[i] for i in mine[:, 3]], pa.string())], ["first", "stop", "item"])
            offsets = np.searchsorted(mine[:, 0], first + np.arange(piece.num_rows + 1))
            found = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), found)
            yield pa.RecordBatch.from_arrays([*piece.columns, found], [*piece.schema.names, "_found"])
            first += piece.num_rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, texts, rows, places, before, size, weight = [], [], [], [], 0, 0, 0
        for batch in batches:
            for words in split_words(batch.column("text"), ALPHANUMERIC, lower=True, limit=SMALL_SLICE_BYTES):
                part.append(batch.slice(words.first_row, words.n_rows))
                if len(words.row):
                    text, place = _known_runs(words, phrases)
                    row = words.row[np.minimum(place, len(words.row) - 1)]
                    texts.append(text)
                    rows.append(before + row)
                    places.append(place - np.searchsorted(words.row, row))
                    size += len(text)
                before += words.n_rows
                weight += len(words.data)
                if size >= SHARD_WORDS or weight >= SHARD_BYTES or before >= SHARD_ROWS:
                    yield from shard(part, texts, rows, places)
                    part, texts, rows, places, before, size, weight = [], [], [], [], 0, 0, 0
        if part:
            yield from shard(part, texts, rows, places)

    return search


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE) -> DataFrame:
    """All columns of ``documents`` with ``_hits``: word ranges and the items that they come from.

    Words are runs of letters and digits, with A-Z lower-cased. Null and empty texts have none. The
    benchmark is the query set: it is read in blocks of BLOCK_BYTES, each searched in a pass of its own
    over the same rows, without a shuffle.
    """
    documents = documents.drop("_hits", "_found").withColumn("_hits", F.array().cast(_HITS))
    block, waiting = [], 0

    def searched(frame: DataFrame, rows: list[tuple]) -> DataFrame:
        table = pa.table({"item_id": [str(r[0]) if r[0] is not None else None for r in rows], "text": pa.array([r[1] for r in rows], pa.string())})
        phrases = read_phrases(table, size)
        if not len(phrases.words):
            return frame
        found = frame.mapInArrow(_search(phrases), T.StructType([*frame.schema.fields, T.StructField("_found", _HITS)]))
        return found.withColumn("_hits", F.concat("_hits", "_found")).drop("_found")

    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append(row)
        waiting += len(row.text or "")
        if waiting >= BLOCK_BYTES:
            documents, block, waiting = searched(documents, block), [], 0
    return searched(documents, block) if block else documents


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the hit words out of each text, with what stands between them, and count them."""
    for batch in batches:
        names = [x for x in batch.schema.names if x != "_hits"]
        hits = batch.column("_hits")
        for words in split_words(batch.column("text"), ALPHANUMERIC, lower=True, limit=SMALL_SLICE_BYTES):
            part = hits.slice(words.first_row, words.n_rows)
            flat = part.flatten()
            row = np.repeat(np.arange(words.n_rows), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            base = np.searchsorted(words.row, np.arange(words.n_rows + 1))
            first, stop = (base[row] + flat.field(k).to_numpy(zero_copy_only=False) for k in ("first", "stop"))
            hit = np.cumsum(np.bincount(first, minlength=len(words.row) + 1) - np.bincount(stop, minlength=len(words.row) + 1))[:-1] > 0
            begin = runs(words.row * 2 + hit)
            end = np.append(begin[1:], len(hit)) - 1
            begin, end = begin[hit[begin]], end[hit[begin]]
            edge = np.bincount(words.start[begin], minlength=len(words.data) + 1) - np.bincount(words.end[end], minlength=len(words.data) + 1)
            keep = np.cumsum(edge)[:-1] == 0
            columns = {name: batch.column(name).slice(words.first_row, words.n_rows) for name in names}
            if len(begin):
                columns["text"] = strings(words.data[keep], np.append(0, np.cumsum(keep))[words.offsets])
            n_hit = np.diff(np.append(0, np.cumsum(hit))[base])
            items = [sorted({x["item"] for x in found}) if found else [] for found in part.to_pylist()]
            columns |= {"n_words": pa.array(np.diff(base)), "n_hit": pa.array(n_hit), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE) -> DataFrame:
    """All columns of ``documents``, their benchmark passages cut from ``text``, with n_words, n_hit, items.

    A word inside any occurrence of a phrase is hit. ``items`` holds the ids, as sorted text, of the items
    with a phrase in the document; a null id is an empty text, and repeated items count once. Texts
    without a hit stay as they are. Columns of the input with these names are replaced.
    """
    documents = benchmark_hits(documents.drop("n_words", "n_hit", "items"), benchmark, size)
    plain = [x for x in documents.schema.fields if x.name != "_hits"]
    return documents.mapInArrow(_cut, T.StructType([
        *plain, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType()))]))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document come from which benchmark items."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = remove_benchmark_passages(documents, spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
