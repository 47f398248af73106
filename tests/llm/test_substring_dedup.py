import hashlib
import random
import re

import pytest

from hourglass.llm.substring_dedup import documents_without_repeats, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window=20):
    """Direct reading of the rule, one window after the other."""
    first = {}
    split = {doc: WORD.findall(text or "") for doc, text in rows}
    for doc in sorted(split):
        words = split[doc]
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), (doc, i))
    out = {}
    for doc, words in split.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (doc, i):
                gone.update(range(i, i + window))
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_matches_direct_reading_on_made_up_texts(spark):
    draw = random.Random(3)
    passage = [[f"p{k}w{i}" for i in range(30)] for k in range(3)]
    rows = []
    for doc in range(120):
        words = [draw.choice("abcdef") + str(draw.randrange(40)) for _ in range(draw.randrange(0, 90))]
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words) + 1)
            words[at:at] = draw.choice(passage)[draw.randrange(5):]
        rows.append((doc, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(120, None), (121, ""), (122, "same " * 60), (123, rows[0][1] + " " + rows[1][1]), (-5, rows[7][1]),
             (124, " é x " + "ü " * 25)]
    draw.shuffle(rows)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "x", 7), (1, text, "x", 7), (None, None, None, None), (2, text, None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, packed string, n_words int")
    got = sorted(tuple(r) for r in remove_repeated_passages(frame).select("n_words", "n_removed", "text", "packed").collect()
                 if r.packed)
    assert got == [(40, 0, text, "x")] * 2
    all_rows = remove_repeated_passages(frame)
    assert all_rows.count() == 4 and all_rows.where("doc_id = 2").first().text == ""
    assert remove_repeated_passages(frame.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_tables(spark, name, request):
    root = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = {d: (n, r, hashlib.sha256(t.encode()).hexdigest()) for d, (n, r, t) in expected(rows).items()}
    got = documents_without_repeats(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want
