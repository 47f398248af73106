"""Load deliveries of share-count snapshots into one stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.session import ensure_utc
from hourglass.sinks.files import append_new_rows
from hourglass.sources.release import FITS, Counts, read_release
from hourglass.sources.schemas import SOCIAL_TOTALS

#: The ways in which deliveries write a time, all in UTC.
TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss[.SSSSSS]", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "dd/MMM/yyyy:HH:mm:ss[.SSSSSS] Z"]


def load_delivery(spark: SparkSession, file: str, store: str) -> Counts:
    """Add a comma-separated file (url, ts, service, total in any order) to the table in ``store``.

    Each snapshot is stored once, however often and in whatever order files are sent. An empty total is null.
    The parsed records stay in ``{store}/deliveries`` under the file's name, those with an unreadable time or
    total whole and with the reason in the part where ``fits`` is false. The counts are the snapshots that were
    new, the records set aside and the file's records.
    """
    ensure_utc(spark)
    read = read_release(spark, file, SOCIAL_TOTALS, TIME_FORMATS, required=["ts"])
    delivery = os.path.join(store, "deliveries", os.path.basename(file.rstrip("/")))
    read.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(FITS).parquet(delivery)
    parsed = spark.read.schema(read.schema).parquet(delivery)
    added = append_new_rows(parsed.where(FITS).select(*SOCIAL_TOTALS.fieldNames()), os.path.join(store, "snapshots"), "ts")
    return Counts(added, parsed.where(~F.col(FITS)).count(), parsed.count())


def delivered_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored snapshots."""
    return spark.read.schema(SOCIAL_TOTALS).parquet(os.path.join(store, "snapshots")).select(*SOCIAL_TOTALS.fieldNames())
