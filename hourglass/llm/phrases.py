"""Find phrases whose words belong together, per language.

A phrase scores high when it is frequent against the parts it can be cut into. Counts travel as sorted
streams. The first stream holds each word pair with the word that follows it: sorted by pairs, one pass over
it gives the occurrences of both pairs and triples, because a pair's rows lie side by side. Each candidate is
then cut after every word, and the cuts are merge-joined with the counts once in the order of their first
parts and once in the order of their last parts. The same merge in the order of the phrases within a phrase
finds those that a longer one mostly explains.

The first stream is about four times the text, most of it phrases that occur once. So it is counted per slice
of text and dealt into parts by pairs. A task gathers what many slices have for a part and sends it as one
compressed list of lines: the parts grow in number with the text, and a list for each slice and part would
grow with its square. A part is sorted in memory by 64-bit hashes of its words; phrases below the least count
go no further.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.words import mix, split_words, strings
from hourglass.session import new_work_dir
from hourglass.sources.tables import table_path

#: Occurrences that a candidate needs.
LEAST = 10
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
EXPLAINED = 50
#: Phrases reported per language.
BEST = 2000
#: The language of texts without one.
NO_LANGUAGE = "und"

#: Bytes of text counted at once.
SLICE_BYTES = 1_500_000
#: Bytes of text for each part of the first stream, and bytes of lines after which a part is counted in between.
PART_BYTES = 3_000_000
MERGE_BYTES = 16_000_000
#: Bytes of lines that a task gathers before it sends them.
HELD_BYTES = 32_000_000

#: Characters that end a piece of text; phrases don't cross them. Blanks and tabs only end words.
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LETTERS = ~_ENDS & ~np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_PACKED = "lang string, part long, lines int, bytes int, packed binary"
_COUNTS = "lang string, words int, phrase string, n long"


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for ``length[0]`` numbers, then the same for the next."""
    before = np.cumsum(length) - length
    return np.repeat((first - before).astype(np.int32), length) + np.arange(int(length.sum()), dtype=np.int32)


class _Lines(NamedTuple):
    """Phrases of one to three words, a line each, sorted by first pair (or only word) and third word."""

    data: np.ndarray    #: the lines' bytes
    end: np.ndarray     #: per line: the byte after its line break
    size: np.ndarray    #: per line: its words
    pair: np.ndarray    #: per line: hash of its first pair or only word
    third: np.ndarray   #: per line: hash of its third word or 0
    n: np.ndarray       #: per line: occurrences

    def text(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of some lines one after the other, and the end of each."""
        length = np.diff(self.end, prepend=0)
        return self.data[_ranges(self.end[at] - length[at], length[at])], np.cumsum(length[at])


def _pair_hash(hashes: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    second = hashes[np.minimum(at + 1, len(hashes) - 1)]
    return np.where(size > 1, mix(mix(hashes[at]) + second), hashes[at])


def _sorted_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, the last one first, and where each set of equal keys begins in it."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, np.flatnonzero(new)


def _packed_lists(held: dict[tuple[str, int], list[tuple[bytes, bytes]]]) -> pa.RecordBatch:
    """One compressed list per language and part: the counts of its lines, then the lines."""
    rows = []
    for (lang, part), slices in held.items():
        counts, data = (b"".join(x) for x in zip(*slices))
        rows.append((lang, part, len(counts) // 4, len(data), pa.compress(counts + data, "zstd", asbytes=True)))
    types = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], ["lang", "part", "lines", "bytes", "packed"])


def _slice_lines(batches: Iterator[pa.RecordBatch], parts: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """The distinct phrases of each slice of texts with their counts, packed per language and part.

    Every word is a line, and so is every pair with the word after it, or alone where a piece ends. ``parts``
    has each language's number of parts.
    """
    held, held_bytes, most = defaultdict(list), 0, max(parts.values(), default=1)
    for batch in batches:
        named = batch.column("lang").dictionary_encode()
        codes = named.indices.to_numpy(zero_copy_only=False)
        names = named.dictionary.to_pylist()
        own_parts = np.array([parts[name] for name in names], np.uint64)
        for words in split_words(batch.column("text"), _LETTERS, lower=True, limit=SLICE_BYTES):
            total = len(words.row)
            if not total:
                continue
            # The words of the slice, one blank after each, so that every phrase is one stretch of bytes.
            length = words.end - words.start
            place = np.cumsum(length + 1) - length - 1
            joined = _LOWER[words.data[np.minimum(_ranges(words.start, length + 1), len(words.data) - 1)]]
            joined[place + length] = 0x20

            piece = np.cumsum(_ENDS[words.data])[words.start] + words.row
            pairs = np.flatnonzero(piece[1:] == piece[:-1])
            third = np.minimum(pairs + 2, total - 1)
            more = (pairs + 2 < total) & (piece[third] == piece[pairs])
            at = np.concatenate([np.arange(total), pairs])
            size = np.concatenate([np.ones(total, np.int8), (2 + more).astype(np.int8)])
            after = np.concatenate([np.zeros(total, np.uint64), np.where(more, words.hash[third], np.uint64(0))])
            lang = codes[words.first_row + words.row][at]
            pair = _pair_hash(words.hash, at, size)
            group = (lang.astype(np.int64) * most + (pair % own_parts[lang]).astype(np.int64)) * 2 + (size == 1)
            order, first = _sorted_runs(after, pair, group)
            count = np.diff(np.append(first, len(order))).astype(np.uint32)
            chosen = order[first]
            at, lang, part = at[chosen], lang[chosen], group[chosen] // 2 % most
            last = at + size[chosen] - 1
            bytes_ = place[last] + length[last] + 1 - place[at]
            data, end = joined[_ranges(place[at], bytes_)], np.cumsum(bytes_)
            data[end - 1] = 0x0A

            groups = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | (part[1:] != part[:-1])))
            stop = np.append(groups[1:], len(at))
            from_, to = end[groups] - bytes_[groups], end[stop - 1]
            for name, own, a, b, c, d in zip(lang[groups].tolist(), part[groups].tolist(), groups, stop, from_, to):
                held[names[name], own].append((count[a:b].tobytes(), data[c:d].tobytes()))
            held_bytes += count.nbytes + data.nbytes
            if held_bytes >= HELD_BYTES:
                yield _packed_lists(held)
                held, held_bytes = defaultdict(list), 0
    if held:
        yield _packed_lists(held)


def _merged(data: np.ndarray, n: np.ndarray) -> _Lines:
    """Lines with their counts added up."""
    end = np.flatnonzero(data == 0x0A) + 1
    hashed = []
    # Hashing takes many times the memory of its text, so it goes slice by slice.
    for words in split_words(strings(data, np.concatenate([[0], end])), _LETTERS, rows=len(end)):
        at = np.searchsorted(words.row, np.arange(words.n_rows))
        size = np.diff(np.append(at, len(words.row)))
        third = np.where(size > 2, words.hash[np.minimum(at + 2, len(words.hash) - 1)], np.uint64(0))
        hashed.append((size.astype(np.int8), _pair_hash(words.hash, at, size), third))
    size, pair, third = (np.concatenate(x) for x in zip(*hashed))
    order, first = _sorted_runs(third, pair, size == 1)
    whole = _Lines(data, end, size, pair, third, n)
    chosen = order[first]
    return _Lines(*whole.text(chosen), size[chosen], pair[chosen], third[chosen], np.add.reduceat(n[order], first))


def _frequent(lang: str, lines: _Lines, least: int) -> Iterator[pa.RecordBatch]:
    """The part's words, pairs and triples with enough occurrences, and its number of words."""
    def rows(at: np.ndarray, n: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        data, end = lines.text(at)
        text = pc.utf8_rtrim(strings(data, np.concatenate([[0], end])), "\n")
        text = pa.array([" ".join(x.split(" ")[:k]) for x, k in zip(text.to_pylist(), size)], pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(size.astype(np.int32)), text, pa.array(n)],
                                          ["lang", "words", "phrase", "n"])

    single = lines.size == 1
    yield pa.RecordBatch.from_pylist([{"lang": lang, "words": 0, "phrase": "", "n": int(lines.n[single].sum())}],
                                     schema=pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())]))
    triples = np.flatnonzero((lines.size == 3) & (lines.n >= least))
    yield rows(triples, lines.n[triples], np.full(len(triples), 3))
    first = np.flatnonzero(np.append(True, (lines.pair[1:] != lines.pair[:-1]) | (single[1:] != single[:-1])))
    n = np.add.reduceat(lines.n, first)
    enough = n >= least
    yield rows(first[enough], n[enough], np.minimum(lines.size[first[enough]], 2))


def _part_counts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of each part, from lists sorted by language and part."""
    key, data, n, waiting = None, [], [], 0
    for batch in batches:
        for lang, part, lines, bytes_, packed in zip(*[batch.column(c) for c in ("lang", "part", "lines", "bytes", "packed")]):
            if key != (lang.as_py(), part.as_py()):
                if key:
                    yield from _frequent(key[0], _merged(np.concatenate(data), np.concatenate(n)), least)
                key, data, n, waiting = (lang.as_py(), part.as_py()), [], [], 0
            count = 4 * lines.as_py()
            raw = pa.decompress(packed.as_buffer(), count + bytes_.as_py(), "zstd")
            n.append(np.frombuffer(raw, np.uint32, lines.as_py()).astype(np.int64))
            data.append(np.frombuffer(raw, np.uint8, offset=count))
            waiting += len(data[-1]) if len(data) > 1 else 0
            if waiting > max(MERGE_BYTES, len(data[0])):
                merged = _merged(np.concatenate(data), np.concatenate(n))
                data, n, waiting = [merged.data], [merged.n], 0
    if key:
        yield from _frequent(key[0], _merged(np.concatenate(data), np.concatenate(n)), least)


def phrase_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of one to three words with at least ``least`` occurrences.

    Words are lower-cased (A-Z) and joined by one blank. Empty phrases hold numbers of words, which add up to
    the language's. Null texts are empty; a null lang is ``und``.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    parts = {lang: 1 + (size or 0) // PART_BYTES for lang, size in sizes}
    lists = texts.mapInArrow(lambda batches: _slice_lines(batches, parts), _PACKED).repartition("lang", "part")
    return lists.sortWithinPartitions("lang", "part").mapInArrow(lambda batches: _part_counts(batches, least), _COUNTS)


def score_phrases(counts: DataFrame, explained: int = EXPLAINED) -> DataFrame:
    """Candidates (phrases of two words and more in ``counts``) with their weakest cut.

    Returns lang, phrase, a (occurrences), l and r (those of the parts), n (words of the language) and
    score = floor(10^6 * a^2 / (l * r)), in exact arithmetic. Of the cuts with the least score the first
    counts. Candidates within a longer one that has ``explained`` percent of their occurrences are left out.
    """
    word = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumn("_words", word)
    part = counts.where("words > 0").select("lang", "phrase", "n")
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), "_words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("_words", F.lit(1), F.col("k")), " ").alias("_first"),
                       F.array_join(F.slice("_words", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("_last"))
    first = part.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l"))
    last = part.select("lang", F.col("phrase").alias("_last"), F.col("n").alias("r"))
    cuts = cuts.join(first.hint("merge"), ["lang", "_first"]).join(last.hint("merge"), ["lang", "_last"])
    score = F.expr("(1000000BD * cast(a as decimal(15, 0)) * a) div (cast(l as decimal(18, 0)) * r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))

    inner = phrases.where("words > 2").select("lang", "n", "words", "_words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_size"))
    inner = inner.select("lang", "n", "_words", "_size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)).alias("_from"))
    around = (inner.groupBy("lang", F.array_join(F.slice("_words", F.col("_from"), F.col("_size")), " ").alias("phrase"))
              .agg(F.max("n").alias("_longer")))
    left = weakest.join(around.hint("merge"), ["lang", "phrase"], "left").where(f"_longer is null or 100 * _longer < {explained} * a")
    words = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return left.join(words, "lang").select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def best_phrases(scored: DataFrame, best: int = BEST) -> DataFrame:
    """The first ``best`` phrases of each language by score, then occurrences, then text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the documents table."""
    folder = new_work_dir(spark, "phrase-counts")
    phrase_counts(spark.read.parquet(table_path(root, "documents"))).write.parquet(folder)
    return best_phrases(score_phrases(spark.read.parquet(folder)))
