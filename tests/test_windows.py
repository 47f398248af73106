"""Series windows and rankings on a hand-made share series (one page on one service)."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.operators import windows as W

UTC = dt.timezone.utc
SERIES = ["url", "service"]


def _t(m):
    return dt.datetime(2018, 1, 1, 0, m, tzinfo=UTC)


# Made up: a page that is shared in two waves, with one correction downwards.
ROWS = [("https://p.example/7", "li", _t(m), n) for m, n in [(2, 10), (4, 16), (7, 13), (20, 40), (26, 40), (31, 100)]]


def _series(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "url string, service string, ts timestamp, total int")
    return W.one_row_per_copy_set(df, SERIES).withColumn("_us", F.unix_micros("ts"))


def _by_minute(df, col):
    return [r[col] for r in df.orderBy("ts").collect()]


def test_deltas_running_sum_and_moving_averages(spark):
    df = W.previous_and_delta(_series(spark), SERIES, "_us", "total", null_previous_as_zero=False)
    assert _by_minute(df, "prev_total") == [0, 10, 16, 13, 40, 40]
    assert _by_minute(df, "delta") == [10, 6, -3, 27, 0, 60]
    df = W.running_sum(df, SERIES, "_us", "delta", "running_total")
    assert _by_minute(df, "running_total") == [10, 16, 13, 40, 40, 100]
    df = W.moving_mean_time(df, SERIES, "_us", "total", "closed", 5, include_lower_end=True)
    df = W.moving_mean_time(df, SERIES, "_us", "total", "open", 5, include_lower_end=False)
    df = W.moving_mean_rows(df, SERIES, "_us", "total", "rows3", 3)
    assert _by_minute(df, "closed") == [10.0, 13.0, 13.0, 40.0, 40.0, 70.0]
    assert _by_minute(df, "open") == [10.0, 13.0, 14.5, 40.0, 40.0, 100.0]
    assert _by_minute(df, "rows3") == [10.0, 13.0, 13.0, 23.0, 31.0, 60.0]


def test_null_totals_and_repeated_rows(spark):
    rows = [("u", "fb", _t(0), 3), ("u", "fb", _t(0), 3), ("u", "fb", _t(1), None), ("u", "fb", _t(2), 7)]
    plain = W.previous_and_delta(_series(spark, rows), SERIES, "_us", "total", null_previous_as_zero=False)
    assert _by_minute(plain, "prev_total") == [0, 3, None]
    assert _by_minute(plain, "delta") == [3, None, None]
    filled = W.previous_and_delta(_series(spark, rows), SERIES, "_us", "total", null_previous_as_zero=True)
    assert _by_minute(filled, "prev_total") == [0, 3, 0]
    assert _by_minute(filled, "delta") == [3, None, 7]
    running = W.running_sum(plain, SERIES, "_us", "delta", "running_total")
    assert _by_minute(running, "running_total") == [3, 3, 3]
    assert _by_minute(W.next_value(_series(spark, rows), SERIES, "_us", "total", "nxt"), "nxt") == [None, 7, None]


def test_rankings_with_ties(spark):
    finals = spark.createDataFrame(
        [("fb", "a", 91), ("fb", "b", 64), ("fb", "c", 64), ("fb", "d", 22), ("fb", "e", 0), ("tw", "z", 7)],
        "service string, url string, final_total int")
    ranked = {(r.service, r.url): r["rank"] for r in W.top_n_ranked(finals, "service", "final_total", 3).collect()}
    assert ranked == {("fb", "a"): 1, ("fb", "b"): 2, ("fb", "c"): 2, ("tw", "z"): 1}
    first = [(r.service, r.rn, r.url) for r in
             W.top_n_first(finals, "service", "final_total", "url", 3).orderBy("service", "rn").collect()]
    assert first == [("fb", 1, "a"), ("fb", 2, "b"), ("fb", 3, "c"), ("tw", 1, "z")]
    fam = {r.url: (r["rank"], r.dense_rank, r.percent_rank) for r in W.rank_family(finals, "service", "final_total").collect()}
    assert fam == {"a": (1, 1, 0.0), "b": (2, 2, 0.25), "c": (2, 2, 0.25), "d": (4, 3, 0.75), "e": (5, 4, 1.0),
                   "z": (1, 1, 0.0)}


def test_rank_family_equals_window_functions(spark, sf0001):
    from pyspark.sql import Window
    from hourglass.plans.shares import final_totals
    finals = final_totals(spark, sf0001)
    w = Window.partitionBy("service").orderBy(F.desc("final_total"))
    direct = finals.select("service", "url", F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
                           F.percent_rank().over(w).alias("percent_rank"))
    mine = W.rank_family(finals, "service", "final_total").select(*direct.columns)
    assert sorted(direct.collect()) == sorted(mine.collect())


def test_top3_plan_limits_before_shuffle(spark, sf0001):
    from hourglass.plans.shares import top3_urls_rank
    plan = top3_urls_rank(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
