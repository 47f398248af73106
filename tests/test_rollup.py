"""Hourly rollup, value-count maps and map merging on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.functions.maps import merge_count_maps
from hourglass.operators import rollup
from hourglass.operators.counting import count_values
from hourglass.operators.rollup import daily_lists_from_hourly, hourly_approx_visitors, hourly_group_apply, hourly_rollup, to_documents
from hourglass.session import SCAN_SIZE, read_small_parts
from hourglass.sources.schemas import PAGE_VIEWS

UTC = dt.timezone.utc


def _ts(h, m):
    return dt.datetime(2017, 9, 17, h, m, tzinfo=UTC)


def _views(spark, rows):
    full = [(c, u, r, s, t, "2017", "09", "17", "00") for c, u, r, s, t in rows]
    return spark.createDataFrame(full, PAGE_VIEWS)


def test_count_values_cases(spark):
    # Made up: one shop with repeats and spellings, one without any value.
    df = spark.createDataFrame(
        [("shop", "mail"), ("shop", "MAIL"), ("shop", "mail"), ("shop", None), ("shop", "mail "), ("kiosk", None), ("bar", "")],
        "place string, source string")
    got = {r.place: r.counts for r in count_values(df, ["place"], "source").collect()}
    assert got == {"shop": {"mail": 2, "MAIL": 1, "mail ": 1}, "kiosk": {}, "bar": {"": 1}}


def test_merge_count_maps(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2}, {"b": 3, "c": 4}), ({}, None)],
                               "x map<string,bigint>, y map<string,bigint>")
    got = [r.m for r in df.select(merge_count_maps("x", "y").alias("m")).collect()]
    assert got == [{"a": 1, "b": 5, "c": 4}, {}]


def test_hourly_rollup_of_a_made_up_morning(spark):
    rows = [("news.example", "/flood", "mail", "ann", _ts(6, 59)), ("news.example", "/flood", "mail", "ann", _ts(7, 0)),
            ("news.example", "/flood", "chat", "ben", _ts(7, 30)), ("news.example", "/flood", None, "ben", _ts(7, 31)),
            ("news.example", "/flood", None, "cat", None), ("news.example", None, None, None, _ts(8, 2)),
            ("news.example", None, None, None, _ts(8, 2)), ("blog.example", "/flood", "mail", "ann", _ts(7, 5))]
    got = {(r.customer[:4], r.url, r.ts.hour): (r.page_views, r.visitors, r.referrers) for r in hourly_rollup(_views(spark, rows)).collect()}
    assert got == {("news", "/flood", 6): (1, 1, {"mail": 1}), ("news", "/flood", 7): (3, 2, {"mail": 1, "chat": 1}),
                   ("news", None, 8): (2, 0, {}), ("blog", "/flood", 7): (1, 1, {"mail": 1})}
    lists = {(r.customer[:4], r.url, r.ts.hour): (r.page_views, r.sessions, sorted(r.referrer_list))
             for r in hourly_group_apply(_views(spark, rows)).collect()}
    assert lists["news", "/flood", 7] == (3, 3, ["chat", "mail"]) and lists["news", None, 8] == (2, 0, [])


def test_documents_id_and_metrics(spark):
    rows = [("a.com", "u/1", "google", "s1", _ts(0, 5)), (None, "u/1", "google", "s1", _ts(0, 5))]
    docs = {r.customer: r for r in to_documents(hourly_rollup(_views(spark, rows))).collect()}
    assert docs["a.com"]["_id"] == "u/1|a.com|2017-09-17T00:00:00"
    assert docs["a.com"].metrics == {"page_views": 1, "visitors": 1}
    assert docs[None]["_id"] is None


def test_rollup_plan_has_no_python_and_pushes_ts_filter(spark, sf0001):
    from hourglass.plans.pageviews import hourly_page_view_rollup
    plan = hourly_page_view_rollup(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "IsNotNull(ts)" in plan
    assert "year" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_approx_visitors_within_tolerance(spark, sf0001, odd):
    from hourglass.plans.pageviews import approx_hourly_visitors, hourly_page_view_rollup
    for root in (sf0001, odd):
        exact = hourly_page_view_rollup(spark, root).select("customer", "url", "ts", "visitors")
        approx = approx_hourly_visitors(spark, root)
        joined = approx.join(exact, [approx.customer.eqNullSafe(exact.customer), approx.url.eqNullSafe(exact.url),
                                     approx.ts == exact.ts])
        stats = joined.agg(F.count(F.lit(1)).alias("n"),
                           F.sum(F.when(F.abs(F.col("visitors_approx") - F.col("visitors"))
                                        <= 0.05 * F.col("visitors"), 1).otherwise(0)).alias("close"),
                           F.sum(F.when(F.col("visitors_approx") > 1.05 * F.col("page_views"), 1)
                                 .otherwise(0)).alias("over")).first()
        assert stats.n == approx.count() == exact.count()
        assert stats.close >= 0.95 * stats.n and stats.over == 0


def test_daily_lists_equal_lists_gathered_per_day(spark):
    rows = [("a.com", "u/1", "google", "s1", _ts(0, 5)),
            ("a.com", "u/1", None, "s1", _ts(0, 6)),
            ("a.com", "u/1", "bing", None, _ts(5, 0)),
            ("a.com", "u/1", "bing", "s2", _ts(23, 59)),
            ("a.com", "u/1", "ask", "s2", dt.datetime(2017, 9, 18, 0, 0, tzinfo=UTC)),
            ("b.com", None, "x", "s3", _ts(3, 0)),
            ("b.com", None, "x", "s3", _ts(3, 0))]
    views = _views(spark, rows)
    got = {(r.customer, r.url, r.day.day): (r.page_views, r.sessions, r.referrer_list)
           for r in daily_lists_from_hourly(hourly_group_apply(views)).collect()}
    # The same figures gathered straight from the rows of each day.
    direct = (views.groupBy("customer", "url", F.to_date("ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("session_id").alias("s"),
                   F.array_sort(F.collect_list("referrer")).alias("refs")))
    assert got == {(r.customer, r.url, r.day.day): (r.n, r.s, r.refs) for r in direct.collect()}
    assert got[("a.com", "u/1", 17)] == (4, 3, ["bing", "bing", "google"])
    assert got[("b.com", None, 17)] == (2, 2, ["x", "x"])


def test_visitors_of_small_groups_are_counted_exactly(spark):
    views = spark.range(60_000).selectExpr("'c' AS customer", "concat('u', id % 200) AS url", "timestamp'2024-01-01' AS ts",
                                           "'r' AS referrer", "concat('visitor ', id) AS session_id")
    assert {r.visitors_approx for r in hourly_approx_visitors(views.where("id < 20000")).collect()} == {100}
    assert all(abs(r.visitors_approx - 60_000) < 3_000 for r in hourly_approx_visitors(views.withColumn("url", F.lit("u"))).collect())


def test_scan_tasks_of_page_views_are_small_unless_the_session_chose(spark):
    for chosen, kept in [("134217728b", "32m"), ("64m", "64m")]:
        spark.conf.set(SCAN_SIZE, chosen)
        try:
            read_small_parts(spark)
            assert spark.conf.get(SCAN_SIZE) == kept
        finally:
            spark.conf.unset(SCAN_SIZE)


def test_large_groups_are_counted_like_all_others(spark, monkeypatch):
    rows = [("a.com", f"u/{i % 3}", ["google", "mail", None][i % 5 % 3], f"s{i % 7}" if i % 4 else None, _ts(0, i % 60)) for i in range(90)]
    rows += [(None, None, None, None, _ts(1, 0)), ("a.com", None, "mail", "s1", _ts(1, 0))]
    usual = sorted(map(str, hourly_rollup(_views(spark, rows)).collect()))
    monkeypatch.setattr(rollup, "LARGE_GROUP", 10)
    assert sorted(map(str, hourly_rollup(_views(spark, rows)).collect())) == usual and len(usual) == 5


def test_rollup_sends_each_row_once(spark):
    rows = [("a.com", f"u/{i}", "google", f"s{i}", _ts(0, 5)) for i in range(50)]
    found = hourly_rollup(_views(spark, rows))
    found.collect()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    ordinary = plan[plan.index("Union"):].split("Expand")[0]
    assert "RepartitionByExpression [customer" in ordinary and "LeftAnti" in ordinary
