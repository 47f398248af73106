"""Read the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourglass.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema.

    The scan is lazy: column pruning and filters of the caller reach the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
