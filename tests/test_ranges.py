"""Running totals and ranks that are computed range by range."""

import random

import pytest
from pyspark.sql import Window, functions as F

from hourglass.operators.ranges import sums_before
from hourglass.operators.windows import rank_family


@pytest.fixture()
def many_ranges(spark):
    """Keep small shuffles apart, so that one group spans several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_sums_equal_a_plain_window(spark, many_ranges):
    draw = random.Random(3)
    rows = [(draw.choice(["big"] * 8 + ["b", None]), i, draw.randrange(100)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, i int, v int")
    order = Window.partitionBy("g").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("place", F.count("i").over(order)).withColumn("sum", F.coalesce(F.sum("v").over(order), F.lit(0)))
    got = sums_before(df, ["g"], [F.desc("i")], {"place": F.lit(1), "sum": F.col("v")})
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
    whole = sums_before(df, [], [F.asc("i")], {"place": F.lit(1)})
    assert all(r.place == r.i for r in whole.collect())
    assert sums_before(df.limit(0), ["g"], [F.asc("i")], {"place": F.lit(1)}).count() == 0


def test_ranks_equal_the_window_functions(spark, many_ranges):
    draw = random.Random(4)
    df = spark.createDataFrame([(draw.choice("xxxxy"), f"u{i}", draw.randrange(500)) for i in range(2000)] + [("single", "u", 1)],
                               "service string, url string, total int")
    order = Window.partitionBy("service").orderBy(F.desc("total"))
    expected = df.select("service", "url", "total", F.rank().over(order), F.dense_rank().over(order), F.percent_rank().over(order))
    got = rank_family(df, "service", "total").select("service", "url", "total", "rank", "dense_rank", "percent_rank")
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.collect()}
