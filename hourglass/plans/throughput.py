"""Time the hourly documents job, to set its throughput beside other runs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.operators.rollup import hourly_rollup, to_documents
from hourglass.plans.documents import read_page_view_folder
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sinks.files import write_json_lines
from hourglass.sources.documents import read_documents


def timed_documents_run(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the documents of the page views stored at ``source``, write them as JSON lines, and report the run.

    The time covers reading, the rollup and writing; the counts before and after it don't. One row: records,
    input_files, documents, page_views, elapsed_seconds, records_per_second.
    """
    ensure_utc(spark)
    target = target or new_work_dir(spark, "timed-documents")
    views = read_page_view_folder(spark, source)
    records, files = views.count(), len(views.inputFiles())
    started = time.perf_counter()
    write_json_lines(to_documents(hourly_rollup(views)), target)
    seconds = time.perf_counter() - started
    written = read_documents(spark, target)
    return written.agg(
        F.lit(records).cast("bigint").alias("records"), F.lit(files).cast("int").alias("input_files"),
        F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum(F.col("metrics")["page_views"]), F.lit(0)).alias("page_views"),
        F.lit(seconds).alias("elapsed_seconds"), F.lit(records / seconds).alias("records_per_second"))
