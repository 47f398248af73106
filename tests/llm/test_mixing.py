"""Targets against sharing in rounds, and the words that a mix takes. The sources are made up for the test."""

import math

import pytest

from hourglass.llm import mixing


def _shared_in_rounds(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10}, {"a": 0, "b": 0}, {"a": 100, "b": 100, "c": 100, None: 5}, {"é": 7, "z": 1000, "b": 3, "a": 40, "": 9},
    {f"s{i}": (i * 37) % 101 for i in range(40)}, {"big": 10 ** 12, "x": 1, "y": 2}])
def test_targets_equal_sharing_in_rounds(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    found = {r.source: r.target for r in got.collect()}
    expected = _shared_in_rounds(sizes)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[s], expected[s], rel_tol=1e-9, abs_tol=1e-9) for s in found)


def test_taken_words_come_near_the_target(spark):
    rows = [(i, ["a", "b", "c", None][min(i % 7, 3)], (i * 7919) % 400) for i in range(4000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    found = mix.collect()
    assert sorted(r.doc_id for r in found) == list(range(4000))
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 400
        assert {r.copies for r in own} <= {math.floor(own[0].target / own[0].source_size), math.ceil(own[0].target / own[0].source_size)}
    assert mixing.repeated(mix).count() == sum(r.copies for r in found)
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long").repartition(7))
    assert {(r.doc_id, r.copies) for r in again.collect()} == {(r.doc_id, r.copies) for r in found}


def test_odd_documents(spark, scratch):
    rows = [(1, None, "a"), (1, "", "a"), (None, "\x0b one word\ttwo ", None), (3, "w " * 50_000, "a"), (3, "w " * 50_000, "a"), (4, " \n", "b")]
    spark.createDataFrame([r + (9,) for r in rows], "doc_id long, text string, source string, size long").write.parquet(f"{scratch}/documents.parquet")
    found = mixing.mixed_documents(spark, scratch).collect()
    assert sorted(r["size"] for r in found) == [0, 0, 0, 2, 50_000, 50_000]
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size for r in found)
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/none/documents.parquet")
    assert mixing.mixed_documents(spark, f"{scratch}/none").count() == 0


def test_plan_stays_in_the_jvm(spark, sf0001):
    plan = mixing.mixed_documents(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
