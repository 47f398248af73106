"""Read hourly JSON-lines documents back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hourglass.sources.schemas import HOURLY_DOCUMENT

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents as typed rows (declared schema, no inference pass)."""
    return spark.read.schema(HOURLY_DOCUMENT).option("timestampFormat", ISO_SECONDS).json(path)


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Documents as raw text lines with the fields needed for counting pulled out of the text,
    plus the file each line came from."""
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.customer").alias("customer"),
        F.get_json_object("value", "$.metrics.page_views").try_cast("bigint").alias("page_views"),
        F.input_file_name().alias("file"),
    )
