"""Phrases against plain counting, over texts made up for the test."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hourglass.llm import phrases


def _plain(rows, longest, best):
    total, found = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    usual = {key: a for key, a in found.items() if a >= 10 and len(key[1]) > 1}
    longer = defaultdict(int)
    for (lang, words), a in usual.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                longer[lang, words[i:i + size]] = max(longer[lang, words[i:i + size]], a)
    scored = defaultdict(list)
    for (lang, words), a in usual.items():
        if longer[lang, words] and 100 * longer[lang, words] >= 50 * a:
            continue
        cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10 ** 6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        scored[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i, text.decode(), -a, l, r, total[lang], -score)
            for lang, rows in scored.items() for i, (score, a, text, l, r) in enumerate(sorted(rows)[:best], 1)}


@pytest.mark.parametrize("slice_bytes", [1_500_000, 3000])
def test_phrases_equal_plain_counting(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    draw = random.Random(5)
    vocabulary = ["New", "york", "the", "ÉTÉ", "été", "a", "b=c", "\x1c", "字", "x" * 3000]
    rows = [(draw.choice(["en", "de", None, "und"]),
             "".join(draw.choices(vocabulary, [9, 9, 20, 5, 5, 5, 2, 2, 4, 0.05])[0] + draw.choice([" ", " ", "\t ", ", ", "\n", " ! "])
                     for _ in range(draw.randrange(40)))) for _ in range(600)]
    rows += [("en", None), ("fr", ""), ("fr", " .\n"), ("en", "new york " * 2000)] + [("it", "uno due tre quattro")] * 12
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = {tuple(r) for r in phrases.best_phrases(phrases.score_phrases(phrases.phrase_counts(documents)), best=30).collect()}
    assert got == _plain(rows, 3, 30)


def test_a_task_sends_one_list_per_part_however_many_slices_it_reads(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 1000)
    texts = [" ".join(f"word{i * k % 997}" for i in range(100)) for k in range(1, 101)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 99 + ["de"], "text": texts})
    lists = pa.Table.from_batches(phrases._slice_lines(iter([batch]), {"en": 40, "de": 1}))
    assert lists.num_rows == len(set(zip(lists["lang"].to_pylist(), lists["part"].to_pylist()))) == 41


def test_longer_phrases_explain_all_within(spark):
    rows = [("en", "a b c d. x b c y. b c. c d. d a")] * 12 + [("en", "a b c. c d")] * 15
    found = Counter()
    for _, text in rows:
        for piece in text.split(". "):
            words = piece.split(" ")
            found.update((k, " ".join(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    counts = [("en", k, phrase, n) for (k, phrase), n in found.items()] + [("en", 0, "", sum(n for (k, _), n in found.items() if k == 1))]
    got = phrases.best_phrases(phrases.score_phrases(spark.createDataFrame(counts, "lang string, words int, phrase string, n long")), best=30)
    assert {tuple(r) for r in got.collect()} == _plain(rows, 4, 30)


def test_products_beyond_64_bits_are_exact(spark):
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    counts = spark.createDataFrame([("en", 0, "", 10 ** 14), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)],
                                   "lang string, words int, phrase string, n long")
    assert phrases.score_phrases(counts).first().score == 10 ** 6 * a * a // (l * r)


def test_no_documents_no_phrases(spark, scratch):
    spark.createDataFrame([], "lang string, text string").write.parquet(f"{scratch}/documents.parquet")
    assert phrases.document_phrases(spark, scratch).count() == 0


def test_merging_lines_takes_a_small_multiple_of_their_memory():
    data = np.frombuffer("".join(f"{'long' * 20}{i % 50_000} word\n" for i in range(100_000)).encode(), np.uint8)
    tracemalloc.start()
    try:
        merged = phrases._merged(data, np.ones(100_000, np.int64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(merged.n) == 50_000 and set(merged.n.tolist()) == {2}
    assert peak < 20 * len(data)
