"""Store raw page views as Parquet partitioned by arrival hour and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.plans.documents import read_page_view_folder
from hourglass.session import new_work_dir
from hourglass.sinks.files import write_partitioned_parquet
from hourglass.sources import read_table
from hourglass.sources.schemas import PAGE_VIEW_PARTITIONS


def ingest_page_views(spark: SparkSession, page_views: DataFrame, target: str) -> DataFrame:
    """Write ``page_views`` to ``target`` partitioned by year/month/day/hour/customer (gzip),
    unless ``target`` already exists; return the stored folder read back.

    Partition values are read back as text (zero padding kept) and a null customer comes back
    as null.
    """
    write_partitioned_parquet(page_views, target, PAGE_VIEW_PARTITIONS, compression="gzip", mode="ignore")
    return read_page_view_folder(spark, target)


def page_view_partitioned_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The page views under ``root`` stored partitioned (into a new folder by default) and read back."""
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    return ingest_page_views(spark, read_table(spark, root, "page_views"),
                             target or new_work_dir(spark, "page-views-by-hour"))


page_view_partitioned_ingest_sql = "SELECT * FROM page_views"
