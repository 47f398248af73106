"""Page-view analytics: the hourly rollup, its documents and the counting jobs around it.

Every function reads ``page_views`` under ``root`` with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.functions.maps import entries_to_map, merge_count_maps
from hourglass.functions.time import utc_day
from hourglass.operators import counting, rollup
from hourglass.session import ensure_utc, read_small_parts
from hourglass.sources import read_table


def page_views(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    read_small_parts(spark)
    return read_table(spark, root, "page_views")


def hourly_page_view_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, url and UTC hour: page views, distinct visitors, referrer -> count map."""
    return rollup.hourly_rollup(page_views(spark, root))


def hourly_page_view_documents(spark: SparkSession, root: str) -> DataFrame:
    """The rollup as documents with an ``url|customer|hour`` id and a metrics map.
    ``hourglass.jobs.hourly_documents`` writes them as JSON lines."""
    return rollup.to_documents(hourly_page_view_rollup(spark, root))


def approx_hourly_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views with an approximate distinct visitor count (HyperLogLog, 2% rsd at most)."""
    return rollup.hourly_approx_visitors(page_views(spark, root))


def hourly_group_apply_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, url and hour: rows, non-null sessions and the sorted referrer list."""
    return rollup.hourly_group_apply(page_views(spark, root))


def referrer_counts_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Per url (null url its own row): map of each non-null referrer to its rows, all rows counted."""
    return counting.count_values(page_views(spark, root), ["url"], "referrer", out="referrers")


def daily_referrer_maps_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly referrer maps merged per customer, url and UTC day by key-wise sums.

    Only referrers are counted per hour, not visitors. A (customer, url, day) group holds at most 24 hourly
    maps, so folding them in one aggregate buffer is bounded by construction.
    """
    counted = rollup.hourly_base(page_views(spark, root)).groupBy(*rollup.ROLLUP_KEYS, "referrer").agg(F.count("*").alias("n"))
    entry = F.when(F.col("referrer").isNotNull(), F.struct(F.col("referrer").alias("key"), F.col("n").alias("value")))
    hourly = counted.groupBy(*rollup.ROLLUP_KEYS).agg(F.sum("n").alias("page_views"), entries_to_map(F.collect_list(entry)).alias("referrers"))
    merged = F.aggregate(F.collect_list("referrers"), F.create_map().cast("map<string,bigint>"), merge_count_maps)
    return (hourly.groupBy("customer", "url", utc_day("ts").alias("day"))
            .agg(F.sum("page_views").alias("page_views"), merged.alias("referrers"))
            .withColumn("referrers", F.map_from_entries(F.array_sort(F.map_entries("referrers")))))


def distinct_sessions_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Per url: sorted distinct non-null sessions and their number.

    Sessions are de-duplicated per (url, session) first, a shuffle keyed by both, so a popular
    url is spread over many tasks before its (answer-sized) array is assembled.
    """
    pairs = page_views(spark, root).select("url", "session_id").distinct()
    return (pairs.groupBy("url").agg(F.array_sort(F.collect_list("session_id")).alias("session_ids"))
            .withColumn("visitors", F.size("session_ids").cast("bigint")))


def views_per_referrer_keep_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows per referrer; null referrer is a group of its own."""
    return counting.count_rows(page_views(spark, root), ["referrer"], drop_null_keys=False, out="page_views")


def views_per_referrer_drop_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows per referrer, rows without a referrer left out."""
    return counting.count_rows(page_views(spark, root), ["referrer"], drop_null_keys=True, out="page_views")


def daily_views_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Page views, hourly visitors summed, and distinct urls per customer and UTC day.

    A session counts once for each url and hour, so rows are counted per (customer, url, hour, session) first.
    """
    sessions = rollup.hourly_base(page_views(spark, root)).groupBy(*rollup.ROLLUP_KEYS, "session_id").agg(F.count("*").alias("n"))
    urls = sessions.groupBy("customer", "url", utc_day("ts").alias("day")).agg(F.sum("n").alias("n"), F.count("session_id").alias("visitors"))
    return urls.groupBy("customer", "day").agg(F.sum("n").alias("page_views"), F.sum("visitors").alias("hourly_visitors"), F.count("url").alias("urls"))


def customer_view_share(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's page views and percentage of all page views."""
    return counting.share_of_total(page_views(spark, root), "customer")


def page_views_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Page views with every column filled (empty text counts as filled)."""
    return page_views(spark, root).dropna(how="any")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

hourly_page_view_rollup_sql = """
WITH b AS (
  SELECT customer, url, date_trunc('hour', ts) AS ts, referrer, session_id
  FROM page_views WHERE ts IS NOT NULL),
g AS (
  SELECT customer, url, ts, count(*)::BIGINT AS page_views,
         count(DISTINCT session_id)::BIGINT AS visitors
  FROM b GROUP BY ALL),
r AS (
  SELECT customer, url, ts, referrer, count(*)::BIGINT AS n
  FROM b WHERE referrer IS NOT NULL GROUP BY ALL),
m AS (
  SELECT customer, url, ts, map_from_entries(list({'key': referrer, 'value': n} ORDER BY referrer)) AS referrers
  FROM r GROUP BY ALL)
SELECT g.customer, g.url, g.ts, g.page_views, g.visitors,
       coalesce(m.referrers, MAP {}::MAP(VARCHAR, BIGINT)) AS referrers
FROM g LEFT JOIN m
  ON g.customer IS NOT DISTINCT FROM m.customer AND g.url IS NOT DISTINCT FROM m.url AND g.ts = m.ts
"""

hourly_page_view_documents_sql = """
WITH r AS (""" + hourly_page_view_rollup_sql + """)
SELECT url || '|' || customer || '|' || strftime(ts, '%Y-%m-%dT%H:%M:%S') AS _id, customer, url, ts,
       MAP {'page_views': page_views, 'visitors': visitors} AS metrics, referrers
FROM r
"""

# Exact distinct counts; the estimate must stay within a few percent of these.
hourly_exact_visitors_sql = """
SELECT customer, url, date_trunc('hour', ts) AS ts, count(*)::BIGINT AS page_views,
       count(DISTINCT session_id)::BIGINT AS visitors_approx
FROM page_views WHERE ts IS NOT NULL GROUP BY ALL
"""

hourly_group_apply_rollup_sql = """
SELECT customer, url, date_trunc('hour', ts) AS ts, count(*)::BIGINT AS page_views,
       count(session_id)::BIGINT AS sessions,
       coalesce(list(referrer ORDER BY referrer) FILTER (WHERE referrer IS NOT NULL), []::VARCHAR[]) AS referrer_list
FROM page_views WHERE ts IS NOT NULL GROUP BY ALL
"""

referrer_counts_per_url_sql = """
WITH u AS (SELECT DISTINCT url FROM page_views),
r AS (SELECT url, referrer, count(*)::BIGINT AS n FROM page_views WHERE referrer IS NOT NULL GROUP BY ALL),
m AS (SELECT url, map_from_entries(list({'key': referrer, 'value': n} ORDER BY referrer)) AS referrers
      FROM r GROUP BY ALL)
SELECT u.url, coalesce(m.referrers, MAP {}::MAP(VARCHAR, BIGINT)) AS referrers
FROM u LEFT JOIN m ON u.url IS NOT DISTINCT FROM m.url
"""

daily_referrer_maps_from_hourly_sql = """
WITH b AS (SELECT customer, url, CAST(date_trunc('hour', ts) AS DATE) AS day, referrer
           FROM page_views WHERE ts IS NOT NULL),
g AS (SELECT customer, url, day, count(*)::BIGINT AS page_views FROM b GROUP BY ALL),
r AS (SELECT customer, url, day, referrer, count(*)::BIGINT AS n FROM b WHERE referrer IS NOT NULL GROUP BY ALL),
m AS (SELECT customer, url, day, map_from_entries(list({'key': referrer, 'value': n} ORDER BY referrer)) AS referrers
      FROM r GROUP BY ALL)
SELECT g.customer, g.url, g.day, g.page_views, coalesce(m.referrers, MAP {}::MAP(VARCHAR, BIGINT)) AS referrers
FROM g LEFT JOIN m
  ON g.customer IS NOT DISTINCT FROM m.customer AND g.url IS NOT DISTINCT FROM m.url AND g.day = m.day
"""

distinct_sessions_per_url_sql = """
SELECT url,
       coalesce(list(DISTINCT session_id ORDER BY session_id) FILTER (WHERE session_id IS NOT NULL), []::VARCHAR[]) AS session_ids,
       count(DISTINCT session_id)::BIGINT AS visitors
FROM page_views GROUP BY url
"""

views_per_referrer_keep_null_sql = """
SELECT referrer, count(*)::BIGINT AS page_views FROM page_views GROUP BY referrer
"""

views_per_referrer_drop_null_sql = """
SELECT referrer, count(*)::BIGINT AS page_views FROM page_views WHERE referrer IS NOT NULL GROUP BY referrer
"""

daily_views_from_hourly_sql = """
WITH h AS (""" + hourly_page_view_rollup_sql + """)
SELECT customer, CAST(ts AS DATE) AS day, sum(page_views)::BIGINT AS page_views,
       sum(visitors)::BIGINT AS hourly_visitors, count(DISTINCT url)::BIGINT AS urls
FROM h GROUP BY ALL
"""

customer_view_share_sql = """
SELECT customer, count(*)::BIGINT AS page_views, (SELECT count(*) FROM page_views)::BIGINT AS total_views,
       100.0 * count(*) / (SELECT count(*) FROM page_views) AS share_pct
FROM page_views GROUP BY customer
"""

page_views_complete_rows_sql = """
SELECT * FROM page_views
WHERE customer IS NOT NULL AND url IS NOT NULL AND referrer IS NOT NULL AND session_id IS NOT NULL
  AND ts IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
"""


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each session on a customer's site: begin, end, views, pages, and where it entered and left."""
    views = page_views(spark, root).where("ts is not null and session_id is not null")
    # Ordered by time, url and referrer, nulls last.
    place = F.struct("ts", F.col("url").isNull().alias("a"), "url", F.col("referrer").isNull().alias("b"), "referrer")
    found = views.groupBy("customer", "session_id").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("page_views"), F.count_distinct("url").alias("pages"))
    return found.select("customer", "session_id", F.col("first.ts").alias("started_at"), F.col("last.ts").alias("ended_at"), "page_views", "pages",
                        F.col("first.url").alias("entry_url"), F.col("first.referrer").alias("entry_referrer"), F.col("last.url").alias("exit_url"))


visitor_sessions_sql = """
SELECT customer, session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*)::BIGINT AS page_views, count(DISTINCT url)::BIGINT AS pages,
       first(url ORDER BY ts, url NULLS LAST, referrer NULLS LAST) AS entry_url,
       first(referrer ORDER BY ts, url NULLS LAST, referrer NULLS LAST) AS entry_referrer,
       last(url ORDER BY ts, url NULLS LAST, referrer NULLS LAST) AS exit_url
FROM page_views WHERE ts IS NOT NULL AND session_id IS NOT NULL GROUP BY customer, session_id
"""
