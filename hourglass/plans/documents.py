"""The flagship job: hourly page-view rollup -> JSON documents on disk, and reading them back.

Paths follow ``{root}/{count}-{nfiles}``: input page views of a given record count and file
count are read from ``{input}/{count}-{nfiles}`` and documents written to
``{output}/{count}-{nfiles}``. Timestamps are written as ``yyyy-MM-ddTHH:mm:ss`` in UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.operators.rollup import hourly_rollup, to_documents
from hourglass.plans.pageviews import hourly_page_view_documents
from hourglass.session import ensure_utc, new_work_dir
from hourglass.sinks.files import write_json_lines
from hourglass.sources.documents import read_document_lines
from hourglass.sources.schemas import PAGE_VIEWS


def dataset_path(root: str, count: int, nfiles: int) -> str:
    return os.path.join(root, f"{count}-{nfiles}")


def read_page_view_folder(spark: SparkSession, path: str) -> DataFrame:
    """Page views stored as Parquet, plain or partitioned by arrival hour and customer;
    partition values stay zero-padded text."""
    return (spark.read.schema(PAGE_VIEWS).option("basePath", path).parquet(path)
            .select(*PAGE_VIEWS.fieldNames()))


def run_documents_job(spark: SparkSession, input_root: str, output_root: str, count: int, nfiles: int) -> str:
    """Read ``{input}/{count}-{nfiles}``, build the documents, write them as JSON lines to
    ``{output}/{count}-{nfiles}`` (replacing earlier output) and return that path."""
    ensure_utc(spark)
    source = read_page_view_folder(spark, dataset_path(input_root, count, nfiles))
    target = dataset_path(output_root, count, nfiles)
    write_json_lines(to_documents(hourly_rollup(source)), target)
    return target


def write_documents(spark: SparkSession, root: str, target: str | None = None) -> str:
    """Write the documents of the page views under ``root`` as JSON lines; return the folder.
    Without a ``target`` they go to a new working folder, compressed."""
    compression = "none" if target else "gzip"
    target = target or new_work_dir(spark, "hourly-documents")
    write_json_lines(hourly_page_view_documents(spark, root), target, compression=compression)
    return target


def document_readback_counts(spark: SparkSession, root: str, documents_path: str | None = None) -> DataFrame:
    """Documents, written files that hold them and summed page views per customer, read back from the JSON text."""
    path = documents_path or write_documents(spark, root)
    return (read_document_lines(spark, path).groupBy("customer")
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("file").alias("files"), F.sum("page_views").alias("page_views")))


def document_files_per_customer(spark: SparkSession, root: str, documents_path: str | None = None) -> DataFrame:
    """Documents and distinct output files per customer, read back from the written JSON text
    (how each customer's documents are spread over the output files)."""
    path = documents_path or write_documents(spark, root)
    return (read_document_lines(spark, path).groupBy("customer")
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("file").alias("files")))


# How the documents are spread over files is open, so the files are not part of this.
documents_per_customer_sql = """
WITH b AS (SELECT customer, url, date_trunc('hour', ts) AS h FROM page_views WHERE ts IS NOT NULL)
SELECT customer, count(DISTINCT (url, h))::BIGINT AS documents, count(*)::BIGINT AS page_views
FROM b GROUP BY customer
"""
