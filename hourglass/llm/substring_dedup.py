"""Removal of passages that repeat an earlier passage, within and across documents.

A window is ``WINDOW`` consecutive words. Every window is routed by its minimiser, the smallest hash
among its short word n-grams, so equal windows meet in one bucket. Neighbouring windows mostly share
their minimiser and travel together as one packed string of window fingerprints. In a bucket the
windows are sorted, and all but the earliest of each word sequence are repeats.

Copies are thinned out before the shuffle: of equal strings in one slice of texts only the earliest
travels, the others are known repeats. N-grams that very many documents share are taken as
minimisers only where a window has nothing else, which keeps buckets small around common passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.llm.frequent import frequent_ngrams, is_frequent
from hourglass.llm.words import Words, binaries, ids_of, join_words, mix, runs, split_words, strings, window_starts, windows
from hourglass.sources.tables import table_path

#: Words in a window.
WINDOW = 20
#: Words in the n-gram that routes a window.
MINIMISER = 4
#: Bytes of a window's fingerprint. It is compared only within one 64-bit minimiser.
PACKED_BYTES = 6

_STRINGS = "minimiser long, doc long, first int, n int, packed binary"
_NO_ID = -(1 << 63)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    out, width = values, 1
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _packed_strings(frequent: np.ndarray, window: int, minimiser: int):
    """Map documents to packed strings of windows that share a minimiser."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ids_of(batch.column("doc_id"))
            for words in split_words(batch.column("text")):
                inside = window_starts(words.row, window)
                if not inside.any():
                    continue
                grams = windows(words.hash, minimiser)
                order = (grams >> np.uint64(1)) | (is_frequent(frequent, grams).astype(np.uint64) << np.uint64(63))
                least = _sliding_min(order, window - minimiser + 1)[inside]
                prints = windows(words.hash, window)[inside]
                at = np.flatnonzero(inside)
                row = words.row[at]
                begin = runs(least ^ mix(row.astype(np.uint64)))
                stop = np.append(begin[1:], len(at))
                doc = ids[words.first_row + row[begin]]
                first = at[begin] - np.searchsorted(words.row, row[begin])
                n = stop - begin
                whole = np.add.reduceat(mix(prints + (np.arange(len(at)) - np.repeat(begin, n)).astype(np.uint64)), begin)
                by = np.lexsort((first, doc, whole))
                copy = np.zeros(len(begin), bool)
                copy[by[1:]] = (whole[by[1:]] == whole[by[:-1]]) & (n[by[1:]] == n[by[:-1]])
                # A repeated row of the table is no earlier occurrence of itself.
                same = np.zeros(len(begin), bool)
                same[by[1:]] = (doc[by[1:]] == doc[by[:-1]]) & (first[by[1:]] == first[by[:-1]])
                travels = ~copy
                packed = prints.view(np.uint8).reshape(-1, 8)[np.repeat(travels, n), :PACKED_BYTES]
                sizes = np.where(travels, n, 0) * PACKED_BYTES
                column = binaries(packed.reshape(-1), np.append(0, np.cumsum(sizes)))
                # Known repeats need no bucket; any spread will do.
                route = np.where(travels, least[begin], mix(whole + doc.astype(np.uint64))).view(np.int64)
                out = pa.RecordBatch.from_arrays(
                    [pa.array(route), pa.array(doc), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)), column],
                    ["minimiser", "doc", "first", "n", "packed"])
                yield out.filter(pa.array(~(copy & same)))

    return strings


def _repeats(window: int):
    """Map packed strings, sorted by minimiser and place, to the word ranges of repeated windows."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, seen, last = None, np.empty(0, np.uint64), None
        for batch in batches:
            # A repeated row of the table may continue from the batch before.
            while batch.num_rows and last == tuple(batch.column(k)[0].as_py() for k in ("minimiser", "doc", "first")):
                batch = batch.slice(1)
            if not batch.num_rows:
                continue
            last = tuple(batch.column(k)[-1].as_py() for k in ("minimiser", "doc", "first"))
            minimiser = batch.column("minimiser").to_numpy()
            doc, first, n = (batch.column(k).to_numpy() for k in ("doc", "first", "n"))
            packed = batch.column("packed")
            offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset: packed.offset + len(packed) + 1]
            known = offsets[1:] == offsets[:-1]
            spans = [(doc[known], first[known], n[known])]
            rows = np.flatnonzero(~known)
            if len(rows):
                data = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
                prints = np.zeros((len(data) // PACKED_BYTES, 8), np.uint8)
                prints[:, :PACKED_BYTES] = data.reshape(-1, PACKED_BYTES)
                prints = prints.view(np.uint64).reshape(-1)
                size = n[rows].astype(np.int64)
                row = np.repeat(rows, size)
                place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                begin = runs(minimiser[rows])
                bucket = np.repeat(np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(rows)))), size)
                # Rows come in order of document and word, so a stable sort keeps the earliest first.
                by = np.argsort((bucket.astype(np.uint64) << np.uint64(48)) | prints, kind="stable")
                again = np.zeros(len(row), bool)
                one, next_ = by[:-1], by[1:]
                equal = (prints[one] == prints[next_]) & (bucket[one] == bucket[next_])
                # Equal places are repeated rows of the table: as early as the first, they inherit its state.
                tied = equal & (doc[row[one]] == doc[row[next_]]) & (place[one] == place[next_])
                again[next_] = equal & ~tied
                if tied.any():
                    lead = np.maximum.accumulate(np.where(np.append(True, ~tied), np.arange(len(by)), 0))
                    again[by] = again[by[lead]]
                head = bucket == 0
                if open_bucket == minimiser[rows[0]] and len(seen):
                    again[head] |= np.isin(prints[head], seen)
                tail = bucket == len(begin) - 1
                keep = open_bucket == minimiser[rows[-1]]
                seen = np.union1d(seen, prints[tail]) if keep else np.unique(prints[tail])
                open_bucket = minimiser[rows[-1]]
                hit = np.flatnonzero(again)
                if len(hit):
                    start = runs((hit - np.arange(len(hit))) * (len(minimiser) + 1) + row[hit])
                    long = np.diff(np.append(start, len(hit)))
                    spans.append((doc[row[hit[start]]], place[hit[start]], long))
            doc, first, n = (np.concatenate(x) for x in zip(*spans))
            if len(doc):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(first.astype(np.int32)), pa.array((first + n + window - 1).astype(np.int32))],
                    ["doc", "first", "stop"])

    return repeats


def repeated_passages(documents: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER) -> DataFrame:
    """Word ranges (doc, first, stop) that an earlier window of the same words makes redundant.

    Earlier means a smaller doc_id, or an earlier word of the same document. Ranges may overlap.
    """
    documents = documents.select("doc_id", "text")
    frequent = frequent_ngrams(documents, minimiser)
    packed = documents.mapInArrow(_packed_strings(frequent, window, minimiser), _STRINGS)
    return (packed.repartition("minimiser").sortWithinPartitions("minimiser", "doc", "first")
            .mapInArrow(_repeats(window), "doc long, first int, stop int"))


def _without(words: Words, keep: np.ndarray) -> pa.Array:
    """The slice's texts without the words that ``keep`` rules out and what stands between these; all else stays as it is."""
    begin = runs(words.row * 2 + keep)
    end = np.append(begin[1:], len(keep)) - 1
    begin, end = begin[~keep[begin]], end[~keep[begin]]
    edge = np.bincount(words.start[begin], minlength=len(words.data) + 1) - np.bincount(words.end[end], minlength=len(words.data) + 1)
    left = np.cumsum(edge)[:-1] == 0
    return strings(words.data[left], np.append(0, np.cumsum(left))[words.offsets])


def _cut(layout: bool):
    """Cut the words of its ranges out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [x for x in batch.schema.names if x != "_ranges"]
            ranges = batch.column("_ranges")
            for words in split_words(batch.column("text")):
                part = ranges.slice(words.first_row, words.n_rows)
                per_row = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = part.flatten()
                base = np.searchsorted(words.row, np.arange(words.n_rows + 1))
                row = np.repeat(np.arange(words.n_rows), per_row)
                change = np.zeros(len(words.row) + 1, np.int64)
                for field, step in (("first", 1), ("stop", -1)):
                    edge = np.minimum(base[row] + flat.field(field).to_numpy(zero_copy_only=False), base[row + 1])
                    np.add.at(change, edge, step)
                keep = np.cumsum(change[:-1]) == 0
                count = np.diff(base)
                kept = np.diff(np.append(0, np.cumsum(keep))[base])
                columns = {name: batch.column(name).slice(words.first_row, words.n_rows) for name in names}
                if not layout:
                    columns["text"] = join_words(words, keep)
                else:
                    columns["text"] = columns["text"].fill_null("") if keep.all() else _without(words, keep)
                columns |= {"n_words": pa.array(count), "n_removed": pa.array(count - kept)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return cut


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, layout: bool = False) -> DataFrame:
    """Documents without repeated passages: all their columns, ``text`` rebuilt, n_words, n_removed.

    The kept words are joined by one space; with ``layout``, their white space stays as it was, and texts
    without a repeat are unchanged. Nulls and empty texts have no words and give an empty text. A null doc_id counts as the smallest id. Rows that share an id are taken as copies of one
    document: a passage at the same word of each is not a repeat, and they share their removals.
    Columns of the input named n_words or n_removed are replaced.
    """
    documents = documents.drop("n_words", "n_removed")
    ranges = (repeated_passages(documents, window).groupBy("doc")
              .agg(F.collect_list(F.struct("first", "stop")).alias("_ranges")))
    joined = documents.join(ranges, F.coalesce(documents["doc_id"], F.lit(_NO_ID)) == ranges["doc"], "left").drop("doc")
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut(layout), schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 20 repeated words are gone, as a digest."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
