import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hourglass.llm import ngram_join
from hourglass.llm.ngram_join import document_components, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(rows):
    """Compare every pair that shares a shingle."""
    sets, holders = {}, {}
    for doc, text in rows:
        words = WORD.findall(lower(text))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[doc]:
            holders.setdefault(shingle, []).append(doc)
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for one in sets:
        for other in {d for s in sets[one] for d in holders[s] if d > one}:
            shared = len(sets[one] & sets[other])
            if 100 * shared >= 85 * len(sets[one] | sets[other]):
                a, b = sorted((find(one), find(other)))
                root[b] = a
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


def made_up(n, seed):
    """Invented texts: chains of edited copies, tiny texts and a line that most texts share."""
    draw = random.Random(seed)
    rows = [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "One two"), (n + 4, "one  TWO"), (n + 5, "one two three")]
    line = [f"shared{i}" for i in range(25)]
    for doc in range(n):
        if rows and draw.random() < 0.7:
            words = (draw.choice(rows)[1] or "").split() or ["x"]
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
        else:
            words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 9, 12, 40, 100, 250]))]
            if draw.random() < 0.7:
                words += line
        rows.append((doc, " ".join(words)))
    return rows


@pytest.mark.parametrize("cell_shingles", [ngram_join.CELL_SHINGLES, 500])
def test_matches_all_pairs(spark, monkeypatch, cell_shingles):
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", cell_shingles)
    rows = made_up(500, 1)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


@pytest.mark.parametrize("cell_shingles", [ngram_join.CELL_SHINGLES, 20_000])
def test_long_texts_match_all_pairs(spark, monkeypatch, cell_shingles):
    """Invented texts of 1,700 to 4,300 words from few words, some of them edited copies around the least similarity."""
    monkeypatch.setattr(ngram_join, "CELL_SHINGLES", cell_shingles)
    draw, rows = random.Random(2), []
    for doc in range(90):
        if rows and draw.random() < 0.6:
            words = draw.choice(rows)[1].split()
            for _ in range(draw.randrange(len(words) // 22)):
                words[draw.randrange(len(words))] = "new"
            words += words[:50] * draw.randrange(6)
        else:
            words = [f"w{draw.randrange(60)}" for _ in range(draw.randrange(1700, 4000))]
        rows.append((doc, " ".join(words)))
    want = expected(rows)
    assert 20 < len({component for _, component in want.values()}) < 80
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_repeated_rows_null_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(4, "a b c d e", 1), (4, "a b c d e", 1), (None, "a b c d e", 2), (None, None, 3)],
                                  "doc_id long, text string, n_shingles int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_documents(frame).collect())
    assert got == [(0, 0, 0), (0, 2, 4), (4, 2, 4), (4, 2, 4)]
    assert similar_documents(frame.limit(0)).count() == 0


def test_table(spark, sf0001, odd):
    for root in (sf0001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        got = document_components(spark, root).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_one_pass_over_texts_gives_points_and_routes():
    words = [f"word{i}" for i in range(200)]
    near = " ".join(words[:190])
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4, 5], "text": [" ".join(words), near, None, near, "some other words of a text"]})
    rows = [row for out in ngram_join._count_sets(np.zeros(1 << 20, bool), 5, 80)(iter([batch])) for row in out.to_pylist()]
    routes = [set(row["routes"]) for row in rows]
    assert [row["n_shingles"] for row in rows] == [196, 186, 0, 186, 2]
    assert [len(x) for x in routes] == [40, 38, 0, 0, 1]
    assert routes[0] & routes[1] and not routes[4] & (routes[0] | routes[1])
    assert rows[1]["point"] == rows[3]["point"]
