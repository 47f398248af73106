import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourglass.llm.quality_rules import rate_documents, rated_documents, train, train_on

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_statistics_and_verdicts(spark, name, request):
    root = request.getfixturevalue(name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = rated_documents(spark, root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:7] == expected(texts[row.doc_id])
        assert row.kept == (not row.base_failed and row.quality >= 0.5)


def test_held_out_accuracy(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train_on(documents, labels.where("doc_id % 2 = 0"), rows=1500)
    held = rate_documents(documents.join(labels.where("doc_id % 2 = 1"), "doc_id").withColumnRenamed("quality", "label"), model)
    good, kept = np.array([(r.label, r.quality >= 0.5) for r in held.where("n_words >= 50").select("label", "quality").collect()]).T
    print("kept of good", kept[good == 1].mean(), "kept of poor", kept[good == 0].mean())
    assert kept[good == 1].mean() > 0.97 and kept[good == 0].mean() < 0.25


def test_made_up_lines_and_clashing_columns(spark):
    model = train(pa.array(["good words here"] * 8 + ["### ***"] * 8), np.repeat([1, 0], 8))
    rows = [(1, "a b\na b\n \n \nc", "x"), (1, "a b\na b\n \n \nc", "x"), (None, None, None), (2, "", "y"), (3, "é <é>\r\né <é>\r\n", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted((*tuple(r)[2:7], r.base_failed) for r in rate_documents(frame, model).collect())
    assert got == sorted(expected(r[1]) for r in rows)
    assert rate_documents(frame.limit(0), model).count() == 0


def test_learns_from_three_thousand_labels(spark, monkeypatch):
    monkeypatch.setattr("hourglass.llm.quality_rules.train", lambda texts, good: len(good))
    documents = spark.range(3500).selectExpr("id as doc_id", "'some text' as text")
    assert train_on(documents, documents.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")) == 3000


def test_rating_takes_memory_for_few_texts_at_once(spark, monkeypatch):
    model = train(pa.array(["good words here"] * 8 + ["### ***"] * 8), np.repeat([1, 0], 8))
    frame = spark.createDataFrame([("",)], "text string")
    monkeypatch.setattr(type(frame), "mapInArrow", lambda self, function, schema: function)
    rate = rate_documents(frame, model)
    texts = pa.array(["some made up words of a text " * 100] * 2000)
    list(rate(iter([pa.RecordBatch.from_arrays([texts[:1]], ["text"])])))  # fills the tables that a worker makes once
    tracemalloc.start()
    try:
        rows = sum(batch.num_rows for batch in rate(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2000
    assert peak < 60_000_000
