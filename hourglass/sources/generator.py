"""Invented page views for load tests of the hourly rollup.

The traffic looks like that of a shared collector: one site has most of the views, pages have a
long tail, a third of the visits come without a referrer, and some views arrive hours late. Every
value is a hash of the row number, so a recomputed task writes the same rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hourglass.sources.schemas import PAGE_VIEWS

MAIN_SITE = "harbourpost.example"
MAIN_SHARE = 0.6
OTHER_SITES = 25
PAGES = 20_000
FIRST_DAY = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def _draw(name: str, of: str = "id") -> Column:
    """A number in [0, 1) that depends on the row and on what it is drawn for."""
    return F.pmod(F.xxhash64(F.col(of), F.lit(name)), F.lit(1 << 40)) / float(1 << 40)


def invented_page_views(spark: SparkSession, views: int, days: int = 1, tasks: int | None = None) -> DataFrame:
    """``views`` rows of the page_views table over ``days`` days; the cluster's default sets ``tasks``."""
    site = F.when(_draw("main") < MAIN_SHARE, F.lit(MAIN_SITE)).otherwise(
        F.concat(F.lit("site"), F.floor(_draw("site") * OTHER_SITES).cast("string"), F.lit(".example")))
    page = F.floor(F.pow(F.lit(float(PAGES)), _draw("page"))).cast("string")
    referrer = F.when(_draw("direct") > 0.33, F.concat(F.lit("https://search.example/?q="), F.floor(_draw("query") * 50).cast("string")))
    second = F.floor(_draw("time") * days * 86_400) + int(FIRST_DAY.timestamp())
    delay = F.when(_draw("late") < 0.02, F.floor(_draw("delay") * 20 * 3600)).otherwise(0)
    rows = spark.range(0, views, 1, tasks).withColumn("_visit", F.expr("id div 3")).select(
        site.alias("customer"), F.concat(F.lit("https://"), site, F.lit("/story/"), page).alias("url"), referrer.alias("referrer"),
        F.lower(F.hex(F.xxhash64("_visit"))).alias("session_id"), F.timestamp_seconds(second).alias("ts"),
        F.timestamp_seconds(second + delay).alias("_arrival"))
    parts = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}
    return rows.withColumns({k: F.date_format("_arrival", v) for k, v in parts.items()}).select(*PAGE_VIEWS.fieldNames())
