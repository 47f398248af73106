"""The manifest against one folded in plain Python, over rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hourglass.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """(top, per leaf: [(digests left, digests right), ...])"""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                sides = "".join(nodes[run[0]:j]), "".join(nodes[j + 1: run[-1] + 1])
                for leaf in under[j]:
                    paths[leaf].append(sides)
        nodes, under = [_hash(*[nodes[j] for j in r]) for r in runs], [[x for j in r for x in under[j]] for r in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, above = _tree([top for top, _ in trees])
    return sorted((leaf, top, root, paths[i] + above[g]) for g, (top, paths) in enumerate(trees)
                  for i, (*_, leaf) in enumerate(sorted(groups[names[g]])))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 600, "de": 65, "é": 1, None: 2} | {f"l{i}": i + 1 for i in range(9)}])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "BLOCK", 16)
    rows = [(group, None if i == 1 else i // 2, _hash(str(group), str(i - i % 3 % 2))) for group, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(5)
    got = manifest.with_proofs(table, "lang", "doc_id", "leaf")
    folded = got.withColumn("again", manifest.folded(F.col("leaf"), F.col("path")))
    found = folded.collect()
    assert all(r.again == r.root for r in found)
    assert sorted((r.leaf, r.subroot, r.root, [(p.left, p.right) for p in r.path]) for r in found) == _expected(rows)


def test_altered_texts_are_noticed(spark, scratch):
    rows = [(i, text, lang, "s", None) for i, (text, lang) in enumerate(
        [("All Good", "en"), ("all good", "en"), (None, "en"), ("", None), ("ÄÖ", "de"), ("X" * 100_000, "de")] * 12)]
    documents = spark.createDataFrame(rows + [(None, "No Id", None, None, 3)], "doc_id long, text string, lang string, source string, n_chars long")
    documents.withColumn("root", F.lit("another column")).write.parquet(f"{scratch}/documents.parquet")
    got = manifest.document_manifest(spark, scratch)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = {r.doc_id: (r.text, bool(r.changed)) for r in documents.withColumn("changed", changed).collect()}
    found = got.collect()
    assert len(found) == len(rows) + 1 and len({r.root for r in found}) == 1
    for r in found:
        words, hit = text[r.doc_id]
        assert r.verified == (not hit or words in (None, "", "all good", "ÄÖ")) == (r.folded_root == r.root)
    first = next(r for r in found if r.doc_id == 0)
    assert first.leaf == _hash("1:0", "1:s", "2:en", "-", "8:All Good")


def test_an_empty_table_has_an_empty_manifest(spark):
    none = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert manifest.with_proofs(none, "lang", "doc_id", "leaf").count() == 0
