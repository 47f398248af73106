"""A stored hourly rollup table that page-view batches are merged into.

Layout under the store folder:

* ``partials/`` -- level-1 rows of every merged batch (see ``operators.rollup``), partitioned
  by event hour and batch id;
* ``rollup/``   -- the rollup table, partitioned by event hour.

Merging a batch (1) overwrites that batch's own partial partitions, then (2) recomputes the
rollup rows of the event hours the batch touched from all stored partials of those hours and
overwrites just those hour partitions (dynamic partition overwrite). Hence

* re-merging a batch changes nothing (its partials are replaced by identical ones);
* batches may arrive in any order, and late rows update their earlier event hours;
* visitors are distinct across batches, because sessions are kept per batch in the partials
  and counted after the batches are combined;
* a merge that failed half-way is repaired by running it again.

Several batches can be merged in one call (``batch`` names the batch id column), which is one
write per stage instead of one per batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from hourglass.operators.rollup import ROLLUP_KEYS, hourly_base, rollup_of_partials, uncombined_partials
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sources import read_table
from hourglass.sources.schemas import HOURLY_ROLLUP

BATCH = "batch"
EVENT_HOUR = "event_hour"
PARTIALS_SCHEMA = T.StructType([
    T.StructField("customer", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("referrer", T.StringType()),
    T.StructField("session_id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("per_referrer", T.BooleanType()),
    T.StructField(EVENT_HOUR, T.StringType()), T.StructField(BATCH, T.StringType()),
])
ROLLUP_STORED = T.StructType(HOURLY_ROLLUP.fields + [T.StructField(EVENT_HOUR, T.StringType())])


def arrival_hour_batch() -> Column:
    """Batch id of a page view: its arrival hour 'yyyymmddhh' from the stored partition columns."""
    return F.concat("year", "month", "day", "hour")


def _event_hour(ts: str = "ts") -> Column:
    return F.date_format(F.col(ts), "yyyyMMddHH")


class HourlyRollupStore:
    """The stored rollup at ``path`` (a folder in shared storage)."""

    def __init__(self, spark: SparkSession, path: str):
        ensure_utc(spark)
        self.spark = spark
        self.partials_path = os.path.join(path, "partials")
        self.rollup_path = os.path.join(path, "rollup")

    def merge(self, rows: DataFrame, batch: Column | str) -> list[str]:
        """Merge page-view ``rows``; ``batch`` is the batch id (a literal id or a column).
        Returns the event hours that were recomputed."""
        batch_col = F.lit(batch) if isinstance(batch, str) else batch
        base = hourly_base(rows.withColumn(BATCH, batch_col.cast("string")), extra=(BATCH,))
        # Needs the ts column only. The hours a batch touches are bounded by its time span (arrival hour
        # and late rows), not by its row count.
        hours = sorted(r[0] for r in base.select(_event_hour().alias("h")).distinct().collect())
        if not hours:
            return []
        dealt = base.withColumn(EVENT_HOUR, _event_hour()).hint("rebalance", EVENT_HOUR, BATCH)
        (uncombined_partials(dealt).select(*PARTIALS_SCHEMA.fieldNames())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EVENT_HOUR, BATCH).parquet(self.partials_path))
        self.refresh(hours)
        return hours

    def refresh(self, hours: list[str]) -> None:
        """Recompute the rollup of these event hours from their stored partials; other hours' folders stay unread."""
        stored = (self.spark.read.schema(PARTIALS_SCHEMA).option("basePath", self.partials_path)
                  .parquet(*(f"{self.partials_path}/{EVENT_HOUR}={hour}" for hour in hours)))
        refreshed = rollup_of_partials(stored).withColumn(EVENT_HOUR, _event_hour())
        (refreshed.hint("rebalance", EVENT_HOUR).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EVENT_HOUR).parquet(self.rollup_path))

    def read(self) -> DataFrame:
        """The rollup table: customer, url, ts, page_views, visitors, referrers."""
        try:
            df = self.spark.read.schema(ROLLUP_STORED).parquet(self.rollup_path)
        except AnalysisException:
            df = self.spark.createDataFrame([], ROLLUP_STORED)
        return df.select(*HOURLY_ROLLUP.fieldNames())


def hourly_rollup_upsert(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Merge every arrival hour of the page views under ``root`` into a new stored rollup, one
    batch per arrival hour, and return the stored table."""
    store = HourlyRollupStore(spark, store_path or new_work_dir(spark, "hourly-rollup-store"))
    store.merge(read_table(spark, root, "page_views"), arrival_hour_batch())
    return store.read()


__all__ = ["HourlyRollupStore", "ROLLUP_KEYS", "arrival_hour_batch", "hourly_rollup_upsert"]
