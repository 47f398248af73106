"""The library's page-view functions for SQL users.

``register_functions`` makes them callable by name in the session, on any table:

* ``format_id(customer, url, ts)`` - the id of an hourly document;
* ``format_metrics(page_views, visitors)`` - its metrics map;
* ``count_values(x)`` - an aggregate: each distinct text of a group and its number of rows;
* ``merge_counts(maps)`` - such maps of parts of a group added up.

All but ``count_values`` are SQL expressions. Spark lets no SQL function contain an aggregate, so that one
gets each group's values as one Arrow array: a group must fit in a task, and many small groups take long. Count large
groups in parts and small ones together, as ``HOURLY_DOCUMENTS`` does, or use ``operators.counting.count_values`` on a DataFrame.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.plans.pageviews import hourly_page_view_documents_sql, page_views
from hourglass.session import ensure_utc

SQL_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION format_id(customer STRING, url STRING, ts TIMESTAMP) RETURNS STRING
       RETURN url || '|' || customer || '|' || date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")""",
    """CREATE OR REPLACE TEMPORARY FUNCTION format_metrics(page_views BIGINT, visitors BIGINT) RETURNS MAP<STRING, BIGINT>
       RETURN map('page_views', page_views, 'visitors', visitors)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION merge_counts(maps ARRAY<MAP<STRING, BIGINT>>) RETURNS MAP<STRING, BIGINT>
       RETURN aggregate(maps, CAST(map() AS MAP<STRING, BIGINT>),
                        (total, part) -> map_zip_with(total, part, (k, a, b) -> coalesce(a, 0L) + coalesce(b, 0L)))""",
]

# Most pages have few views in an hour, and count_values calls Python once for every group. So one call counts the
# referrers of all pages in a part of an hour. A page that most people view in one hour is spread over all parts.
HOURLY_DOCUMENTS = """
WITH views AS (SELECT customer, url, date_trunc('HOUR', ts) AS hour, referrer, session_id, pmod(xxhash64(session_id, ts), 64) AS part
               FROM {page_views} WHERE ts IS NOT NULL),
counts AS (SELECT customer, url, hour, count(*) AS page_views, count(DISTINCT session_id) AS visitors FROM views GROUP BY ALL),
counted AS (SELECT hour, part, explode(count_values(to_json(struct(customer, url, referrer)))) AS (view, n) FROM views GROUP BY hour, part),
named AS (SELECT hour, part, n, from_json(view, 'customer STRING, url STRING, referrer STRING') AS view FROM counted),
parts AS (SELECT view.customer, view.url, hour, map_from_entries(collect_list(CASE WHEN view.referrer IS NOT NULL THEN struct(view.referrer, n) END)) AS referrers
          FROM named GROUP BY view.customer, view.url, hour, part),
maps AS (SELECT customer, url, hour, merge_counts(collect_list(referrers)) AS referrers FROM parts GROUP BY customer, url, hour)
SELECT format_id(c.customer, c.url, c.hour) AS _id, c.customer, c.url, c.hour AS ts,
       format_metrics(c.page_views, c.visitors) AS metrics, m.referrers
FROM counts c JOIN maps m ON c.customer <=> m.customer AND c.url <=> m.url AND c.hour = m.hour
"""


def _count_values(values: pa.Array) -> pa.MapScalar:
    counts = values.drop_null().value_counts()
    counts = counts.take(pc.array_sort_indices(counts.field("values")))
    return pa.MapArray.from_arrays(pa.array([0, len(counts)], pa.int32()), counts.field("values"), counts.field("counts"))[0]


def register_functions(spark: SparkSession) -> None:
    """Make the functions callable in the session's SQL; ids are written in UTC."""
    ensure_utc(spark)
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
    spark.udf.register("count_values", F.arrow_udf(_count_values, "map<string, bigint>"))


def page_view_sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """The hourly documents of the page_views table, written as one SQL statement with these functions."""
    register_functions(spark)
    return spark.sql(HOURLY_DOCUMENTS, page_views=page_views(spark, root))


page_view_sql_functions_sql = hourly_page_view_documents_sql
