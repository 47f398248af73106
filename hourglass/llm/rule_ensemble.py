"""Score the quality of texts with a sparse set of readable rules.

Small decision trees over character and word statistics are grown on labelled documents. Every path
from a root is a rule, a conjunction of thresholds. A logistic regression with an L1 penalty keeps a few
of the rules, and these become one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.labels import checksum_fold, labelled_sample
from hourglass.sources.tables import table_path

#: Labelled documents that the rules are learned from, at most.
TRAIN_ROWS = 20_000
#: Documents of this fold (of FOLDS) are never learned from.
FOLDS, HELD_OUT = 5, 0
#: A text counts as good from this score on.
GOOD_AT = 0.3


class Rule(NamedTuple):
    tests: tuple[tuple[str, bool, float], ...]  #: (statistic, whether above, threshold), all of which hold
    weight: float


class RuleSet(NamedTuple):
    rules: list[Rule]
    offset: float


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares and means of a text, each 0 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(chars: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, chars, ""))) / size

    words = F.split(text, r"[ \t\n\r\f\x0B]+")
    lines = F.split(text, "\n")
    return {
        "characters": F.length(text).cast("double"),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZÀÉÈÊÇÄÖÜÑÍÓÁÚ"),
        "symbols": share("#*$%&<>~^@="),
        "bars": share("|"),
        "exclamations": share("!?"),
        "stops": share(".,;:"),
        "digits": share("0123456789"),
        "word_length": F.length(text) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def _grow(values: np.ndarray, target: np.ndarray, rows: np.ndarray, tests: tuple, depth: int, draw: np.random.Generator, found: set) -> None:
    """Split where the squared error falls most; add each path on the way."""
    if tests:
        found.add(tests)
    if depth == 0 or len(rows) < 20:
        return
    best = (1e-9, None)
    y = target[rows]
    for k in draw.permutation(values.shape[1])[: max(3, values.shape[1] // 2)]:
        by = np.argsort(values[rows, k], kind="stable")
        x, total = values[rows[by], k], np.cumsum(y[by])
        cut = np.flatnonzero(x[1:] > x[:-1])
        cut = cut[(cut >= 4) & (cut < len(rows) - 5)]
        if not len(cut):
            continue
        left = cut + 1
        gain = total[cut] ** 2 / left + (total[-1] - total[cut]) ** 2 / (len(rows) - left) - total[-1] ** 2 / len(rows)
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], (int(k), float((x[cut[at]] + x[cut[at] + 1]) / 2)))
    if best[1] is None:
        return
    k, threshold = best[1]
    for above in (False, True):
        part = rows[(values[rows, k] > threshold) == above]
        _grow(values, target, part, (*tests, (k, above, threshold)), depth - 1, draw, found)


def _fires(values: np.ndarray, tests: tuple) -> np.ndarray:
    return np.all([(values[:, k] > threshold) == above for k, above, threshold in tests], axis=0)


def learn_rules(names: list[str], values: np.ndarray, good: np.ndarray, trees: int = 24, depth: int = 3,
                penalty: float = 0.002, steps: int = 400) -> RuleSet:
    """Grow trees on random halves, then fit the L1 logistic weights of their paths by proximal steps."""
    if not len(good):
        return RuleSet([], 0.0)
    draw = np.random.default_rng(5)
    found: set = set()
    for _ in range(trees):
        rows = draw.permutation(len(good))[: max(1, len(good) // 2)]
        _grow(values, good - good.mean(), rows, (), depth, draw, found)
    paths = sorted(found)
    share = float(np.clip(good.mean(), 0.01, 0.99))
    if not paths:
        return RuleSet([], float(np.log(share / (1 - share))))
    x = np.stack([_fires(values, p) for p in paths], 1).astype(np.float32)
    rate = 4 / max(np.linalg.norm(x, 2) ** 2 / len(good), 1e-6)
    w, offset = np.zeros(len(paths), np.float32), float(np.log(share / (1 - share)))
    ahead, before, t = w, w, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + offset))) - good
        offset -= error.mean()
        step = ahead - rate * (error @ x) / len(good)
        w = (np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)).astype(np.float32)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, before = w + (last - 1) / t * (w - before), w
    return RuleSet([Rule(tuple((names[k], above, threshold) for k, above, threshold in p), float(v)) for p, v in zip(paths, w) if v],
                   offset)


def score_column(rules: RuleSet, statistics: dict[str, Column]) -> Column:
    """The rules as one expression: the probability of a good text."""
    total = F.lit(rules.offset)
    for rule in rules.rules:
        holds = F.lit(True)
        for name, above, threshold in rule.tests:
            holds = holds & ((statistics[name] > threshold) if above else (statistics[name] <= threshold))
        total = total + F.when(holds, F.lit(rule.weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def score_documents(documents: DataFrame, rules: RuleSet) -> DataFrame:
    """All columns of ``documents`` with ``score``; null and empty texts are scored as empty ones.

    A column of the input named score or _statistics is replaced.
    """
    documents = documents.drop("score", "_statistics")
    statistics = text_statistics(F.col("text"))
    # A struct of its own keeps Spark from working the statistics out again in every rule.
    rows = documents.withColumn("_statistics", F.explode(F.array(F.struct(*(v.alias(k) for k, v in statistics.items())))))
    return rows.withColumn("score", score_column(rules, {k: F.col(f"_statistics.{k}") for k in statistics})).drop("_statistics")


def learn_from(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> RuleSet:
    """Rules from at most ``rows`` labelled documents."""
    statistics = text_statistics(F.col("text"))
    sample = labelled_sample(documents.select("doc_id", "text"), labels, rows).select(
        "doc_id", "quality", *(v.alias(k) for k, v in statistics.items())).toPandas().sort_values("doc_id")
    return learn_rules(list(statistics), sample[list(statistics)].to_numpy(np.float64), sample["quality"].to_numpy(np.float64))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, by rules learned outside the held-out fold."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels"))
    rules = learn_from(documents, labels.where(checksum_fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return score_documents(documents, rules).select(
        "doc_id", (checksum_fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_AT).cast("int").alias("predicted"))
