"""Keep or reject documents by word statistics and a trained model of their writing.

The model is a logistic regression over hashed word and character n-grams: a text's score is the
mean weight of its n-grams. It is trained on a bounded sample of labelled documents; a part of the
sample calibrates the score to a probability, which is compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourglass.llm.labels import labelled_sample
from hourglass.llm.words import SMALL_SLICE_BYTES, Words, mix, runs, split_words, window_starts, windows
from hourglass.sources.tables import table_path

#: Labelled documents that the model is trained on, at most.
TRAIN_ROWS = 3000
#: A document is kept from this probability of good quality on.
KEEP_AT = 0.5
#: Texts of fewer words, or with a larger share of words in repeated passages, fail at once.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

SYMBOLS = "#*$%&|<>"
#: Buckets of the hashed n-grams.
SLOTS = 1 << 18

_LINE = np.array([b != 0x0A for b in range(256)])
_SYMBOL = np.isin(np.arange(256), [ord(x) for x in SYMBOLS])
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Model(NamedTuple):
    weights: np.ndarray
    slope: float
    offset: float


def _ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(slot, row) of word 1- and 2-grams and of byte 1- to 3-grams, kind by kind."""
    for size in (1, 2):
        inside = window_starts(words.row, size)
        yield (windows(words.hash, size)[inside] >> np.uint64(46)).astype(np.int64), words.row[: len(inside)][inside]
    row = np.repeat(np.arange(words.n_rows), np.diff(words.offsets))
    code = np.zeros(len(row), np.uint32)
    for size in (1, 2, 3):
        code = code[: len(row) - size + 1] * np.uint32(256) + words.data[size - 1:]
        inside = window_starts(row, size)
        slot = ((code + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(14)
        yield slot[inside].astype(np.int64), row[: len(inside)][inside]


def _raw_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(words.n_rows)
    for slot, row in _ngrams(words):
        total += np.bincount(row, weights[slot], words.n_rows) / np.maximum(np.bincount(row, minlength=words.n_rows), 1)
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, steps: int = 120) -> Model:
    """Fit on three quarters of the texts, calibrate on the rest."""
    parts = []
    for words in split_words(texts):
        for slot, row in _ngrams(words):
            key, count = np.unique(row * SLOTS + slot, return_counts=True)
            size = np.maximum(np.bincount(row, minlength=words.n_rows), 1)
            parts.append(((key % SLOTS).astype(np.int32), (words.first_row + key // SLOTS).astype(np.int32),
                          (count / size[key // SLOTS]).astype(np.float32)))
    slot, row, value = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int32),) * 3
    del parts
    held = np.arange(len(good)) % 4 == 3
    fit = ~held[row]
    slot_, row_, value_ = slot[fit], row[fit], value[fit]
    used = np.unique(slot_)
    slot_ = np.searchsorted(used, slot_).astype(np.int32)
    # Both classes weigh the same; steps follow Adam.
    weight = np.where(good == 1, 0.5 / max(1, (good[~held] == 1).sum()), 0.5 / max(1, (good[~held] == 0).sum())) * ~held
    w, m, v, bias = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used)), 0.0
    for step in range(1, steps + 1):
        z = np.bincount(row_, w[slot_] * value_, len(good)) + bias
        error = (_sigmoid(z) - good) * weight
        gradient = np.bincount(slot_, error[row_] * value_, len(used)) + 1e-6 * w
        bias -= 2 * error.sum()
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        w -= 0.3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    weights = np.zeros(SLOTS)
    weights[used] = w
    z = np.bincount(row, weights[slot] * value, len(good))[held]
    slope, offset = 1.0, bias
    for _ in range(200):
        error = _sigmoid(slope * z + offset) - good[held]
        curve = np.maximum(_sigmoid(slope * z + offset) * (1 - _sigmoid(slope * z + offset)), 1e-3)
        slope -= 0.3 * ((error * z).mean() + 1e-3 * (slope - 1)) / ((curve * z * z).mean() + 1e-3)
        offset -= 0.3 * error.mean() / curve.mean()
    return Model(weights.astype(np.float32), max(slope, 1e-3), offset)


def _statistics(words: Words, lines: Words) -> list[np.ndarray]:
    """The word statistics of each text of a slice."""
    n = words.n_rows
    letter = np.append(0, np.cumsum(words.data & 0xC0 != 0x80))
    chars = np.bincount(words.row, letter[words.end] - letter[words.start], n).astype(np.int64)
    symbols = np.diff(np.append(0, np.cumsum(_SYMBOL[words.data]))[words.offsets])
    spoken = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line = (lines.hash ^ mix(lines.row.astype(np.uint64)))[spoken]
    first = np.zeros(len(line), bool)
    first[np.unique(line, return_index=True)[1]] = True
    again = np.bincount(lines.row[spoken][~first], minlength=n)
    inside = window_starts(words.row, 3)
    gram = (windows(words.hash, 3) ^ mix(words.row[: len(inside)].astype(np.uint64)))[inside]
    by = np.argsort(gram)
    begin = runs(gram[by])
    many = np.repeat(np.diff(np.append(begin, len(gram))) > 1, np.diff(np.append(begin, len(gram))))
    covered = np.zeros(len(words.row) + 2, bool)
    at = np.flatnonzero(inside)[by[many]]
    for step in range(3):
        covered[at + step] = True
    repeated = np.bincount(words.row[covered[: len(words.row)]], minlength=n)
    return [np.bincount(words.row, minlength=n), chars, symbols, again, repeated]


def rate_documents(documents: DataFrame, model: Model, keep_at: float = KEEP_AT) -> DataFrame:
    """All columns of ``documents`` with their word statistics, ``quality``, ``base_failed`` and ``kept``.

    quality is the calibrated probability of a good text. Null and empty texts have no words and
    fail. Columns of the input with these names are replaced.
    """
    added = [*(T.StructField(x, T.LongType()) for x in _STATISTICS), T.StructField("quality", T.DoubleType()),
             T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    documents = documents.drop(*(x.name for x in added))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for words, lines in zip(split_words(texts, limit=SMALL_SLICE_BYTES), split_words(texts, _LINE, limit=SMALL_SLICE_BYTES)):
                found = _statistics(words, lines)
                quality = _sigmoid(model.slope * _raw_scores(words, model.weights) + model.offset)
                failed = (found[0] < LEAST_WORDS) | (found[4] > MOST_REPEATED * found[0])
                part = batch.slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *map(pa.array, found), pa.array(quality), pa.array(failed), pa.array(~failed & (quality >= keep_at))],
                    [*part.schema.names, *(x.name for x in added)])

    return documents.mapInArrow(rate, T.StructType([*documents.schema.fields, *added]))


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Train on at most ``rows`` labelled documents."""
    sample = labelled_sample(documents.select("doc_id", "text"), labels, rows).orderBy("doc_id").toArrow()
    return train(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and the verdict of every document."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    model = train_on(documents, spark.read.parquet(table_path(root, "labels")))
    return rate_documents(documents, model).select("doc_id", *_STATISTICS, "base_failed", "kept", "quality")
