"""Share-count series (cumulative shares per page and social service): deltas, running totals,
moving averages and rankings of final totals.

A series is one (url, service) ordered by ts; exact repeated snapshots count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hourglass.operators import windows as W
from hourglass.operators.series import series_measures
from hourglass.session import ensure_utc
from hourglass.sources import read_table

SERIES = ["url", "service"]
KEY_COLS = ["url", "service", "ts", "total"]


FIVE_MINUTES = 5 * 60 * 1_000_000  # microseconds


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with an epoch-microsecond order column ``_us`` (repeated rows still in)."""
    ensure_utc(spark)
    return read_table(spark, root, "social_totals").select(*KEY_COLS).withColumn("_us", F.unix_micros("ts"))


def measures(spark: SparkSession, root: str, time_means: dict[str, int] | None = None) -> DataFrame:
    """Per-row series measures with repeated snapshots counted once; large series are split
    into time chunks so no series is sorted in a single task (``operators.series``)."""
    return series_measures(snapshots(spark, root), SERIES, "_us", "total", time_means=time_means)


def share_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Previous total (0 before the first, null after a null) and the change since it."""
    return measures(spark, root).select(*KEY_COLS, "prev_total", "delta")


def share_deltas_null_prev_zero(spark: SparkSession, root: str) -> DataFrame:
    """As share_deltas with a missing previous total taken as zero."""
    return measures(spark, root).select(*KEY_COLS, F.col("prev_or_zero").alias("prev_total"),
                                        F.col("delta_or_zero").alias("delta"))


def next_share_total(spark: SparkSession, root: str) -> DataFrame:
    """The next snapshot's total of the series (null for the last)."""
    return measures(spark, root).select(*KEY_COLS, "next_total")


def running_delta_sum(spark: SparkSession, root: str) -> DataFrame:
    """Totals rebuilt as running sums of the deltas."""
    return measures(spark, root).select(*KEY_COLS, "delta", "running_total")


def moving_avg_5min_closed(spark: SparkSession, root: str) -> DataFrame:
    """Mean total over [ts - 5 min, ts]."""
    return measures(spark, root, {"mavg": FIVE_MINUTES}).select(*KEY_COLS, "mavg")


def moving_avg_5min_half_open(spark: SparkSession, root: str) -> DataFrame:
    """Mean total over (ts - 5 min, ts]: the frame stops one microsecond (the timestamp
    resolution) short of the lower end."""
    return measures(spark, root, {"mavg": FIVE_MINUTES - 1}).select(*KEY_COLS, "mavg")


def moving_avg_3rows(spark: SparkSession, root: str) -> DataFrame:
    """Mean total over the row and the two before it."""
    return measures(spark, root).select(*KEY_COLS, F.col("mavg_3rows").alias("mavg"))


def social_share_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Every per-row series measure in one table, from one shuffle of the snapshots."""
    df = measures(spark, root, {"mavg_closed": FIVE_MINUTES, "mavg_half_open": FIVE_MINUTES - 1})
    return df.select(*KEY_COLS, "prev_total", "delta", "running_total", "mavg_closed", "mavg_half_open",
                     "mavg_3rows")


def hourly_share_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per url and hour, its shares over all services when the hour ended, and how many the hour brought.

    Hours run from the url's first snapshot to its last, those without snapshots included. Snapshots shrink to
    one per series and hour before any ordering, so a window never holds more rows than hours.
    """
    hour = F.date_trunc("hour", "ts")
    latest = (snapshots(spark, root).where("total is not null").groupBy("url", "service", hour.alias("hour"))
              .agg(F.max(F.struct("ts", F.col("total").cast("long").alias("total")))["total"].alias("total")))
    before = F.lag("total", 1, 0).over(Window.partitionBy("url", "service").orderBy("hour"))
    gained = latest.withColumn("gained", F.col("total") - before).groupBy("url", "hour").agg(F.sum("gained").alias("gained"))
    hours = Window.partitionBy("url").orderBy("hour")
    last = F.coalesce(F.lead("hour").over(hours) - F.expr("interval 1 hour"), F.col("hour"))
    return (gained.select("url", F.col("hour").alias("_from"), "gained", F.sum("gained").over(hours).alias("total"), last.alias("_to"))
            .select("url", F.explode(F.sequence("_from", "_to", F.expr("interval 1 hour"))).alias("hour"), "total", "gained", "_from")
            .select("url", "hour", "total", F.when(F.col("hour") == F.col("_from"), F.col("gained")).otherwise(0).alias("gained")))


def final_totals(spark: SparkSession, root: str) -> DataFrame:
    """Largest non-null total per (url, service); all-null series left out."""
    ensure_utc(spark)
    df = read_table(spark, root, "social_totals").select("url", "service", "total")
    return (df.groupBy("service", "url").agg(F.max("total").alias("final_total"))
            .where(F.col("final_total").isNotNull()))


def top3_urls_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per service the urls whose final total ranks 1..3 (ties share a rank, so maybe more rows)."""
    return W.top_n_ranked(final_totals(spark, root), "service", "final_total", 3).select(
        "service", "url", "final_total", "rank")


def top3_urls_first(spark: SparkSession, root: str) -> DataFrame:
    """Per service exactly the first three urls by final total, ties broken by url."""
    return W.top_n_first(final_totals(spark, root), "service", "final_total", "url", 3).select(
        "service", "rn", "url", "final_total")


def share_rank_family(spark: SparkSession, root: str) -> DataFrame:
    """rank, dense_rank and percent_rank of each url's final total within its service."""
    return W.rank_family(final_totals(spark, root), "service", "final_total").select(
        "service", "url", "final_total", "rank", "dense_rank", "percent_rank")


# Reference SQL (DuckDB).

_snapshots_sql = "SELECT DISTINCT url, service, ts, total FROM social_totals"

share_deltas_sql = f"""
WITH s AS ({_snapshots_sql}),
p AS (SELECT *, lag(total, 1, 0) OVER (PARTITION BY url, service ORDER BY ts) AS prev_total FROM s)
SELECT url, service, ts, total, prev_total, (total - prev_total)::INTEGER AS delta FROM p
"""

share_deltas_null_prev_zero_sql = f"""
WITH s AS ({_snapshots_sql}),
p AS (SELECT *, coalesce(lag(total) OVER (PARTITION BY url, service ORDER BY ts), 0) AS prev_total FROM s)
SELECT url, service, ts, total, prev_total, (total - prev_total)::INTEGER AS delta FROM p
"""

next_share_total_sql = f"""
WITH s AS ({_snapshots_sql})
SELECT url, service, ts, total, lead(total) OVER (PARTITION BY url, service ORDER BY ts) AS next_total FROM s
"""

running_delta_sum_sql = f"""
WITH d AS ({share_deltas_sql})
SELECT url, service, ts, total, delta,
       coalesce(sum(delta) OVER (PARTITION BY url, service ORDER BY ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS running_total
FROM d
"""

moving_avg_5min_closed_sql = f"""
WITH s AS ({_snapshots_sql})
SELECT url, service, ts, total,
       avg(total) OVER (PARTITION BY url, service ORDER BY ts
                        RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND CURRENT ROW) AS mavg
FROM s
"""

moving_avg_5min_half_open_sql = f"""
WITH s AS ({_snapshots_sql})
SELECT a.url, a.service, a.ts, a.total, avg(b.total) AS mavg
FROM s a JOIN s b ON a.url = b.url AND a.service = b.service
 AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 5 MINUTES
GROUP BY a.url, a.service, a.ts, a.total
"""

moving_avg_3rows_sql = f"""
WITH s AS ({_snapshots_sql})
SELECT url, service, ts, total,
       avg(total) OVER (PARTITION BY url, service ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mavg
FROM s
"""

social_share_series_report_sql = f"""
WITH r AS ({running_delta_sum_sql}),
d AS ({share_deltas_sql}),
c AS ({moving_avg_5min_closed_sql}),
h AS ({moving_avg_5min_half_open_sql}),
t AS ({moving_avg_3rows_sql})
SELECT d.url, d.service, d.ts, d.total, d.prev_total, d.delta, r.running_total,
       c.mavg AS mavg_closed, h.mavg AS mavg_half_open, t.mavg AS mavg_3rows
FROM d JOIN r USING (url, service, ts) JOIN c USING (url, service, ts) JOIN h USING (url, service, ts)
JOIN t USING (url, service, ts)
"""

_final_sql = """SELECT service, url, max(total) AS final_total FROM social_totals
GROUP BY service, url HAVING max(total) IS NOT NULL"""

top3_urls_rank_sql = f"""
WITH f AS ({_final_sql}),
r AS (SELECT *, rank() OVER (PARTITION BY service ORDER BY final_total DESC)::INTEGER AS rank FROM f)
SELECT service, url, final_total, rank FROM r WHERE rank <= 3
"""

top3_urls_first_sql = f"""
WITH f AS ({_final_sql}),
r AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY final_total DESC, url ASC)::INTEGER AS rn FROM f)
SELECT service, rn, url, final_total FROM r WHERE rn <= 3
"""

share_rank_family_sql = f"""
WITH f AS ({_final_sql})
SELECT service, url, final_total,
       rank() OVER w::INTEGER AS rank, dense_rank() OVER w::INTEGER AS dense_rank,
       coalesce(percent_rank() OVER w, 0.0) AS percent_rank
FROM f WINDOW w AS (PARTITION BY service ORDER BY final_total DESC)
"""

hourly_share_totals_sql = """
WITH t AS (SELECT DISTINCT url, service, ts, total FROM social_totals WHERE total IS NOT NULL),
h AS (SELECT url, unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour
      FROM t GROUP BY url),
s AS (SELECT h.url, h.hour, x.service FROM h JOIN (SELECT DISTINCT url, service FROM t) x ON h.url = x.url),
n AS (SELECT s.url, s.hour, sum(coalesce(t.total, 0))::BIGINT AS total
      FROM s ASOF LEFT JOIN t ON s.url = t.url AND s.service = t.service AND s.hour + INTERVAL 1 HOUR > t.ts GROUP BY 1, 2)
SELECT url, hour, total, total - lag(total, 1, 0) OVER (PARTITION BY url ORDER BY hour) AS gained FROM n
"""
