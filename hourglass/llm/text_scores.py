"""Score texts with a language model, next to the plain word frequencies of the corpus.

Word counts and the model cover all training documents. The most frequent words travel with the scoring job;
the few that a text has beyond these are looked up by a join on the word.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.attention import Attention, fit, fit_further, score
from hourglass.llm.labels import checksum_fold
from hourglass.llm.sentence_pieces import MODEL_FILE
from hourglass.llm.words import Words, split_words
from hourglass.session import new_work_dir
from hourglass.sources.tables import table_path

#: Documents that give the attention model its first weights, before it learns from all.
FIRST_DOCUMENTS = 2000
#: Parts of the documents after which the tasks' weights are averaged, and the rate of the first.
ROUNDS = 4
RATE = 0.002
#: Words whose counts travel with the scoring job, at most.
FREQUENT_WORDS = 200_000
#: Documents of this fold (of FOLDS) are never learned from.
FOLDS, HELD_OUT = 7, 2

_START = 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task with their counts, sent on whenever a few million have come together."""
    words, counts, held = [], [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        word, which = np.unique(np.concatenate(words), return_inverse=True)
        return word, np.bincount(which, np.concatenate(counts)).astype(np.int64)

    for batch in batches:
        for part in split_words(batch.column("text"), lower=True):
            word, count = np.unique(part.hash, return_counts=True)
            words.append(word)
            counts.append(count)
            held += len(word)
            if held > 3_000_000:
                word, count = merged()
                words, counts, held = [word], [count], len(word)
                if held > 1_500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "n"])
                    words, counts, held = [], [], 0
    if words:
        word, count = merged()
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "n"])


@lru_cache(maxsize=1)
def _subwords(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def encode_with_stop(words: Words, subwords: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets of the texts): the subword ids of each text's words, A-Z lower-cased, closed by the stop id.

    ``subwords`` is the content of a model file. Every distinct word of the slice is encoded once.
    """
    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    known = [data[a:b].lower().decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
    pieces = [*_subwords(subwords).encode(known, num_threads=1), [_subwords(subwords).eos_id()]]
    size = np.array([len(x) for x in pieces])
    begin = np.cumsum(size) - size
    last = np.searchsorted(words.row, np.arange(words.n_rows), side="right")
    which = np.insert(which, last, len(first))
    end = np.append(0, np.cumsum(size[which]))
    ids = np.fromiter(chain.from_iterable(pieces), np.int32, size.sum())
    ids = ids[np.arange(end[-1]) + np.repeat(begin[which] - end[:-1], size[which])]
    return ids, end[np.append(0, last + np.arange(1, words.n_rows + 1))]


def _encoded(batches: Iterable[pa.RecordBatch], subwords: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for words in split_words(batch.column("text"), lower=True):
            yield encode_with_stop(words, subwords)


def subword_counts(documents: DataFrame, subwords: bytes) -> np.ndarray:
    """How often each subword id occurs in ``documents``."""
    size = _subwords(subwords).vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids, _ in _encoded(batches, subwords):
            total += np.bincount(ids, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    found = documents.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def _first_model(documents: DataFrame, subwords: bytes, counts: np.ndarray) -> Attention:
    """Train on FIRST_DOCUMENTS documents, chosen by a hash of their id, in one task."""
    def fitted(batches: Iterable[pa.RecordBatch]) -> Attention:
        parts = [*_encoded(batches, subwords)]
        ids = np.concatenate([np.empty(0, np.int32), *(x for x, _ in parts)])
        sizes = np.concatenate([np.empty(0, np.int64), *(np.diff(x) for _, x in parts)])
        return fit(ids, np.append(0, np.cumsum(sizes)), len(counts), _START, count=counts)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fitted(batches))])], ["model"])

    # The hashes alone tell which documents come first, so only the texts of these are sorted.
    place = F.xxhash64("doc_id")
    last = documents.select(place.alias("place")).orderBy("place").limit(FIRST_DOCUMENTS).agg(F.max("place")).first()[0]
    sample = documents.where(place <= F.lit(last)).orderBy(place, "doc_id").limit(FIRST_DOCUMENTS).select("text")
    found = sample.coalesce(1).mapInArrow(train, "model binary").first()
    return pickle.loads(found["model"]) if found else fitted([])  # Without documents Spark may start no task.


def train_model(documents: DataFrame, subwords: bytes) -> Attention:
    """Train on all ``documents``.

    A first model comes from a few of them. Then every task goes on from the same weights with its own
    documents, and the tasks' weights are averaged by the text behind them. Each of the ROUNDS takes another
    part of the documents, so all of them are learned from once.
    """
    model = _first_model(documents, subwords, subword_counts(documents, subwords))
    names = list(model.weights)
    for number in range(ROUNDS):
        rate = RATE * (1 - number / ROUNDS)

        def train(batches: Iterator[pa.RecordBatch], model: Attention = model, rate: float = rate) -> Iterator[pa.RecordBatch]:
            w, learned = fit_further(model, _encoded(batches, subwords), _START, rate)
            if learned:
                flat = np.concatenate([w[k].ravel() for k in names] + [[1.0]]) * learned
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()])], ["sums"])

        part = documents.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == number).select("text")
        sums = part.mapInArrow(train, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums)).treeAggregate(0.0, np.add, np.add)
        if np.ndim(sums):
            cuts = np.cumsum([model.weights[k].size for k in names])
            means = np.split((sums[:-1] / sums[-1]).astype(np.float32), cuts[:-1])
            model = model._replace(weights={k: x.reshape(model.weights[k].shape) for k, x in zip(names, means)})
    return model


def score_texts(documents: DataFrame, held_out: Column, subwords: bytes) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every text of ``documents``.

    Both models learn only where ``held_out`` is false. Tokens are words, A-Z lower-cased, and one end per
    text; base_score adds log10((c + 1) / (N + V + 1)) for each, from the token's count c, the count N of
    all and V of distinct training tokens. score is the attention model's log10 probability of the text. Null
    and empty texts consist of their end. Repeated rows are scored each; a null doc_id is never held out.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "text-scores")
    held_out = F.coalesce(held_out, F.lit(False))
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = documents.where(~F.col("held_out"))
    training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    by = np.argsort(frequent["word"].to_numpy().view(np.uint64))
    common, common_counts = frequent["word"].to_numpy().view(np.uint64)[by], frequent["n"].to_numpy()[by]
    model = train_model(training, subwords)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in split_words(batch.column("text"), lower=True):
                at = np.minimum(np.searchsorted(common, part.hash), max(0, len(common) - 1))
                found = common[at] == part.hash if len(common) else np.zeros(len(part.hash), bool)
                base = np.log10((common_counts[at[found]] + 1) / (total + distinct + 1))
                rare = ~found
                offsets = np.searchsorted(part.row[rare], np.arange(part.n_rows + 1))
                ids, cuts = encode_with_stop(part, subwords)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(part.n_rows)), *(batch.column(k).slice(part.first_row, part.n_rows) for k in ("doc_id", "held_out")),
                    pa.array(np.bincount(part.row, minlength=part.n_rows) + 1),
                    pa.array(np.bincount(part.row[found], minlength=part.n_rows) + int(ends > 0)),
                    pa.array(np.bincount(part.row[found], base, part.n_rows) + np.log10((ends + 1) / (total + distinct + 1))),
                    pa.array(score(model, ids, cuts, _START) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(part.hash[rare].view(np.int64)))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
                row += part.n_rows

    documents.mapInArrow(rate, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
                               "rare array<long>").write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = (scores.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(words, "word", "left").groupBy("row")
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
                 F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))).alias("more")))
    return scores.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")


def scored_texts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Language-model scores of every document.

    ``tokenizers`` is the folder with the subword model; by default the one named by TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        subwords = file.read()
    return score_texts(spark.read.parquet(table_path(root, "documents")), checksum_fold(F.col("doc_id"), FOLDS) == HELD_OUT, subwords)
