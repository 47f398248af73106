import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm import text_scores
from hourglass.llm.attention import WINDOW, fit, score
from hourglass.llm.sentence_pieces import MODEL_FILE
from hourglass.llm.text_scores import score_texts, scored_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """Base figures straight from the counts of all training words."""
    split = {d: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for d, t in rows}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in split}
    count = Counter(w for d, words in split.items() if not held[d] for w in words)
    n, size = sum(count.values()), sum(count.values()) + len(count) + 1
    return {d: (held[d], len(w), sum(x in count for x in w), n, sum(math.log10((count[x] + 1) / size) for x in w)) for d, w in split.items()}


@pytest.mark.parametrize("frequent", [text_scores.FREQUENT_WORDS, 50])
def test_tables(spark, sf0001, odd, monkeypatch, frequent):
    monkeypatch.setattr(text_scores, "FREQUENT_WORDS", frequent)
    for root in (sf0001, odd):
        rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
        want, got = expected(rows), scored_texts(spark, root).collect()
        assert len(got) == len(rows)
        for row in got:
            assert tuple(row)[1:5] == want[row.doc_id][:4] and row.base_score == pytest.approx(want[row.doc_id][4], abs=1e-6)
            assert row.score < 0


def test_held_out_texts_are_about_as_likely_as_by_word_counts(spark, sf001):
    held = scored_texts(spark, sf001.replace("sf0.01", "sf0.1")).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print("log10 per word: model", held[0] / held[2], "word counts", held[1] / held[2])
    assert held[0] > 1.05 * held[1]


def test_learns_order_and_gives_probabilities():
    ids = np.tile(np.arange(5, 25), 40)
    offsets = np.arange(0, len(ids) + 1, 100)
    model = fit(ids, offsets, 40, 1, steps=300)
    assert score(model, ids, offsets, 1).mean() > -60
    assert score(model, np.random.default_rng(0).permutation(ids), offsets, 1).mean() < -200
    # All continuations of one context sum to 1.
    text = np.concatenate([np.append(ids[:WINDOW + 3], k) for k in range(40)])
    cuts = np.arange(41) * (WINDOW + 4)
    whole = score(model, text, cuts, 1)
    start = score(model, ids[:WINDOW + 3], np.array([0, WINDOW + 3]), 1)[0]
    assert np.exp(whole - start).sum() == pytest.approx(1, abs=1e-3)


def test_repeated_rows_and_no_rows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        subwords = file.read()
    frame = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (None, None), (2, "")], "doc_id long, text string")
    got = score_texts(frame, F.col("doc_id") == 2, subwords).collect()
    assert sorted((r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [
        (False, 1, 1, 9), (False, 4, 4, 9), (False, 4, 4, 9), (True, 1, 1, 9)]
    assert score_texts(frame.limit(0), F.lit(False), subwords).count() == 0


def test_learns_from_all_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        subwords = file.read()
    # The last documents in the order of the hash speak of other things than the first 2,000.
    ids = [r.id for r in spark.range(5000).orderBy(F.xxhash64("id"), "id").collect()]
    texts = ["red green blue " * 20, "seven eight nine " * 20]
    frame = spark.createDataFrame([(d, texts[k >= 2000]) for k, d in enumerate(ids)] + [(-1, texts[1])], "doc_id long, text string")
    held = score_texts(frame, F.col("doc_id") == -1, subwords).where("held_out").first()
    assert held.score / held.n_tokens > -4
