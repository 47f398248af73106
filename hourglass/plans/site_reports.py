"""Daily reports on customers' sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hourglass.functions.time import utc_day
from hourglass.plans.cleaning import url_host
from hourglass.plans.pageviews import page_views
from hourglass.plans.shares import hourly_share_totals, hourly_share_totals_sql
from hourglass.session import new_work_dir
from hourglass.sinks.files import write_json_lines

SITE_DAY = ["customer", "day"]
#: Pages and referring hosts that a report lists.
LISTED = 10


def most_frequent(views: DataFrame, value: str | Column, name: str, out: str) -> DataFrame:
    """Per customer and day the list ``out`` of the LISTED most frequent non-null values, as (``name``, page_views).

    Ties run by text. Each task ranks its own counts first, so a busy site sends few rows to its last task.
    """
    counts = views.groupBy(*SITE_DAY, F.col(value).alias(name) if isinstance(value, str) else value.alias(name)).agg(
        F.count(F.lit(1)).alias("page_views")).where(F.col(name).isNotNull())
    place = F.row_number().over(Window.partitionBy(*SITE_DAY).orderBy(F.desc("page_views"), name))
    listed = counts.withColumn("place", place).where(F.col("place") <= LISTED)
    ordered = F.array_sort(F.collect_list(F.struct("place", name, "page_views")))
    return listed.groupBy(*SITE_DAY).agg(F.transform(ordered, lambda x: F.struct(x[name].alias(name), x["page_views"].alias("page_views"))).alias(out))


def daily_site_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One report per customer and UTC day with page views, written to ``target`` as JSON lines.

    It tells the views, distinct sessions, most viewed pages, most frequent referring hosts, and the shares that
    pages on the customer's host gained. A rerun with the same ``target`` replaces the reports.
    """
    views = page_views(spark, root).where("ts is not null").withColumn("day", utc_day("ts"))
    sessions = views.groupBy(*SITE_DAY, "session_id").agg(F.count(F.lit(1)).alias("n"))
    report = sessions.groupBy(*SITE_DAY).agg(F.sum("n").alias("page_views"), F.count("session_id").alias("visitors"))
    gained = (hourly_share_totals(spark, root).groupBy(url_host(F.trim("url")).alias("customer"), utc_day("hour").alias("day"))
              .agg(F.sum("gained").alias("shares_gained")))
    for part in (most_frequent(views, "url", "url", "top_pages"),
                 most_frequent(views, url_host(F.trim("referrer")), "host", "top_referrers"), gained):
        report = report.join(part, SITE_DAY, "left")
    empty = {c: F.coalesce(c, F.array().cast(report.schema[c].dataType)) for c in ("top_pages", "top_referrers")}
    report = report.withColumns({**empty, "shares_gained": F.coalesce("shares_gained", F.lit(0))})
    target = target or new_work_dir(spark, "site-reports")
    write_json_lines(report, target)
    return spark.read.schema(report.schema).json(target)


daily_site_report_sql = f"""
WITH v AS (SELECT *, ts::DATE AS d, nullif(lower(regexp_extract(trim(referrer, ' '), '^.*?://([^/?#]*)', 1, 's')), '') AS host
           FROM page_views WHERE ts IS NOT NULL),
p AS (SELECT customer, d, url, count(*) AS n FROM v WHERE url IS NOT NULL GROUP BY ALL),
r AS (SELECT customer, d, host, count(*) AS n FROM v WHERE host IS NOT NULL GROUP BY ALL),
pages AS (SELECT customer, d, list({{'url': url, 'page_views': n}} ORDER BY n DESC, url)[:10] AS top FROM p GROUP BY ALL),
hosts AS (SELECT customer, d, list({{'host': host, 'page_views': n}} ORDER BY n DESC, host)[:10] AS top FROM r GROUP BY ALL),
hourly AS ({hourly_share_totals_sql}),
shares AS (SELECT nullif(lower(regexp_extract(trim(url, ' '), '^.*?://([^/?#]*)', 1, 's')), '') AS customer, hour::DATE AS d, sum(gained) AS gained
           FROM hourly GROUP BY ALL)
SELECT customer, d AS day, count(*) AS page_views, count(DISTINCT session_id) AS visitors,
       coalesce(any_value(pages.top), []) AS top_pages, coalesce(any_value(hosts.top), []) AS top_referrers,
       coalesce(any_value(shares.gained), 0)::BIGINT AS shares_gained
FROM v LEFT JOIN pages USING (customer, d) LEFT JOIN hosts USING (customer, d) LEFT JOIN shares USING (customer, d)
GROUP BY customer, d
"""
