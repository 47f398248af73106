"""Turn raw page-view deliveries into one clean row per view."""

from __future__ import annotations

import logging
import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from hourglass.functions.columns import as_column
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sources import read_table

VIEW = ["customer", "url", "referrer", "session_id", "ts"]
log = logging.getLogger(__name__)


class Cleaned(NamedTuple):
    """Rows of one cleaning: kept views, further deliveries of the same views, and rows set aside."""

    views: int
    repeated: int
    set_aside: int


def url_host(url) -> Column:
    """The host of an address in lower case: what lies between the first '://' and the next '/', '?' or '#'.

    Null if there is no '://' or nothing follows it.
    """
    return F.nullif(F.lower(F.regexp_extract(as_column(url), r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def clean_page_views(page_views: DataFrame, target: str) -> Cleaned:
    """Write ``{target}/views`` and ``{target}/set-aside`` (with a ``reason``), replacing earlier ones.

    url and referrer lose spaces at either end, and an empty referrer is null. Views without a time or url are
    set aside. Rows that then agree in customer, url, referrer, session and time are one view; when they
    arrived doesn't matter. All rows are counted while they are written.
    """
    url, referrer = F.trim("url"), F.nullif(F.trim("referrer"), F.lit(""))
    reason = (F.when(F.col("ts").isNull(), F.lit("no time")).when(url.isNull(), F.lit("no url"))
              .when(url == "", F.lit("empty url")))
    every, kept = Observation(), Observation()
    (page_views.withColumn("reason", reason).observe(every, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("set_aside"))
     .where("reason is not null").write.mode("overwrite").parquet(os.path.join(target, "set-aside")))
    (page_views.where(reason.isNull()).withColumns({"url": url, "referrer": referrer}).select(*VIEW).dropDuplicates()
     .select("customer", "url", "referrer", url_host("referrer").alias("referrer_host"), "session_id", "ts")
     .observe(kept, F.count(F.lit(1)).alias("views")).write.mode("overwrite").parquet(os.path.join(target, "views")))
    views, aside = kept.get["views"], every.get["set_aside"]
    return Cleaned(views, every.get["rows"] - aside - views, aside)


def page_view_cleaning(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The clean views of the page_views table, stored in ``target`` (a new folder by default)."""
    ensure_utc(spark)
    target = target or new_work_dir(spark, "clean-page-views")
    found = clean_page_views(read_table(spark, root, "page_views"), target)
    log.warning("page views: %d kept, %d delivered again, %d set aside in %s", *found, target)
    return spark.read.parquet(os.path.join(target, "views"))


page_view_cleaning_sql = """
WITH t AS (SELECT customer, trim(url, ' ') AS url, nullif(trim(referrer, ' '), '') AS referrer, session_id, ts FROM page_views)
SELECT DISTINCT customer, url, referrer, nullif(lower(regexp_extract(referrer, '^.*?://([^/?#]*)', 1, 's')), '') AS referrer_host,
       session_id, ts
FROM t WHERE ts IS NOT NULL AND url <> ''
"""
