import hashlib
import random
import re

import numpy as np

from hourglass.llm import decontamination
from hourglass.llm.decontamination import contaminated_documents, remove_benchmark_passages
from hourglass.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, size=10):
    phrases = {}
    for item, text in items:
        words = split(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            phrases.setdefault(tuple(words[i:i + n]), set()).add("" if item is None else str(item))
    lengths = {len(x) for x in phrases}
    out = {}
    for doc, text in documents:
        words, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if items_ := phrases.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= items_
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def test_index_finds_what_a_scan_finds():
    draw = np.random.default_rng(2)
    text = np.append(draw.integers(0, 5, 3000), 0)
    phrases = draw.integers(1, 7, (200, 4))
    lengths = draw.integers(1, 5, 200)
    phrases[np.arange(4) >= lengths[:, None]] = 0
    index = FMIndex(text)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high):
        want = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_made_up_texts(spark, monkeypatch):
    draw = random.Random(4)
    items = [(k, " ".join(f"q{draw.randrange(12)}" for _ in range(draw.choice([0, 1, 6, 10, 14, 30])))) for k in range(30)]
    items += [(None, "Null id, but words that count here: one two three four!"), (31, None), (3, items[4][1])]
    rows = [(900, None), (901, ""), (902, "...")]
    for doc in range(200):
        words = [f"{draw.choice('pq')}{draw.randrange(14)}" for _ in range(draw.randrange(60))]
        words[3:3] = (draw.choice(items)[1] or "").upper().split()
        rows.append((doc, draw.choice([" ", ", ", "\n"]).join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(rows, items)
    for block in (decontamination.BLOCK_BYTES, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = remove_benchmark_passages(frame, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
        assert all(len(split(r.text)) == r.n_words - r.n_hit for r in got)
    assert remove_benchmark_passages(frame.limit(0), benchmark).count() == 0
    assert remove_benchmark_passages(frame, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_cuts_only_the_passage(spark):
    passage = "One two three four, five six seven eight nine TEN"
    frame = spark.createDataFrame([(1, f"Before: {passage}. After", 5), (None, "é clean  text", 6)], "doc_id long, text string, n_hit int")
    got = remove_benchmark_passages(frame, spark.createDataFrame([("a", passage.lower())], "item_id string, text string"))
    assert sorted(r.text for r in got.collect()) == ["Before: . After", "é clean  text"]


def test_tables(spark, sf0001, odd):
    for root in (sf0001, odd):
        tables = [[tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(key, "text").collect()]
                  for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
        want = {d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, (n, h, i) in expected(*tables).items()}
        assert {r[0]: tuple(r)[1:] for r in contaminated_documents(spark, root).collect()} == want
