"""Access-log jobs: parse raw request lines, count requests per Los Angeles local hour and week."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hourglass.functions.time import local_wall_clock, ntz_hour_start, ntz_week_start
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sinks.files import write_rejects
from hourglass.sources import read_table
from hourglass.sources.access_log import invalid_lines, parse_lines, valid_requests

LOCAL_ZONE = "America/Los_Angeles"
log = logging.getLogger(__name__)


def parsed_log(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Parsed access-log lines; the invalid ones are written aside and counted first."""
    ensure_utc(spark)
    parsed = parse_lines(read_table(spark, root, "access_log"))
    path = rejects_path or new_work_dir(spark, "access-log-rejects")
    rejected = write_rejects(spark, invalid_lines(parsed), path)
    log.warning("access log: %d invalid lines written to %s", rejected, path)
    return parsed


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """event_time (UTC), request, referrer, user_agent of every valid line."""
    return valid_requests(parsed_log(spark, root))


def requests_per_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per Los Angeles local hour (zone-less) and request text."""
    local = local_wall_clock("event_time", LOCAL_ZONE)
    return (access_log_parse(spark, root).groupBy(ntz_hour_start(local).alias("local_hour"), "request")
            .agg(F.count(F.lit(1)).alias("requests")))


def requests_per_local_week(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests per Los Angeles local week (Monday 00:00) with the next week's start."""
    local = local_wall_clock("event_time", LOCAL_ZONE)
    return (access_log_parse(spark, root).groupBy(ntz_week_start(local).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("week_start", (F.col("week_start") + F.expr("INTERVAL 7 DAYS")).alias("next_week_start"),
                    "requests"))


def requests_per_local_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests of every Los Angeles date from the first to the last, days without any included.

    A day has 23 or 25 hours when the clocks change, so ``requests_per_hour`` compares days fairly. The lines
    are counted per day first; the gaps are filled between neighbours of that short list.
    """
    local = F.to_date(local_wall_clock("event_time", LOCAL_ZONE))
    counted = access_log_parse(spark, root).groupBy(local.alias("first")).agg(F.count(F.lit(1)).alias("n"))
    last = F.coalesce(F.date_sub(F.lead("first").over(Window.orderBy("first")), 1), F.col("first"))
    days = counted.withColumn("last", last).select("first", "n", F.explode(F.sequence("first", "last")).alias("day"))

    def midnight(day: Column) -> Column:
        return F.unix_seconds(F.to_utc_timestamp(day.cast("timestamp"), LOCAL_ZONE))

    hours = (midnight(F.date_add("day", 1)) - midnight(F.col("day"))) / 3600
    return (days.select("day", F.when(F.col("day") == F.col("first"), F.col("n")).otherwise(0).alias("requests"), hours.alias("day_hours"))
            .withColumn("requests_per_hour", F.col("requests") / F.col("day_hours")))


# Reference SQL (DuckDB).

access_log_parse_sql = r"""
WITH p AS (
  SELECT string_split(line, ' || ') AS f FROM access_log),
v AS (
  SELECT f, trim(f[4]) AS t FROM p
  WHERE len(f) >= 9
    AND regexp_matches(trim(f[4]), '^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000$'))
SELECT try_strptime(t, '%d/%b/%Y:%H:%M:%S %z') AS event_time, trim(f[5]) AS request, trim(f[8]) AS referrer,
       trim(f[9]) AS user_agent
FROM v WHERE try_strptime(t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

requests_per_local_hour_sql = f"""
WITH a AS ({access_log_parse_sql})
SELECT date_trunc('hour', timezone('America/Los_Angeles', event_time)) AS local_hour, request,
       count(*)::BIGINT AS requests
FROM a GROUP BY ALL
"""

requests_per_local_week_sql = f"""
WITH a AS ({access_log_parse_sql}),
w AS (SELECT CAST(date_trunc('week', timezone('America/Los_Angeles', event_time)) AS TIMESTAMP) AS week_start FROM a)
SELECT week_start, week_start + INTERVAL 7 DAYS AS next_week_start, count(*)::BIGINT AS requests
FROM w GROUP BY week_start
"""

requests_per_local_day_sql = f"""
WITH a AS ({access_log_parse_sql}),
d AS (SELECT CAST(timezone('America/Los_Angeles', event_time) AS DATE) AS day, count(*) AS n FROM a GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
h AS (SELECT day, epoch(timezone('America/Los_Angeles', CAST(day + 1 AS TIMESTAMP))
                        - timezone('America/Los_Angeles', CAST(day AS TIMESTAMP))) / 3600 AS day_hours FROM r)
SELECT day, coalesce(n, 0)::BIGINT AS requests, day_hours, coalesce(n, 0) / day_hours AS requests_per_hour
FROM h LEFT JOIN d USING (day)
"""
