"""Delimited text files (CSV, TSV) with declared schemas.

* No schema inference: the caller declares the columns, so no extra pass over the data runs.
* Several missing-value tokens: Spark's CSV reader accepts one ``nullValue``; the others are
  mapped to null by an expression after the scan. Text such as 'NA' stays text unless it is
  declared a token (it is a country and a continent code).
* Preamble lines: a file whose table starts after a few lines of notes is read with all-text
  columns, and the note and header lines are dropped by a row test (e.g. "year is a number").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, *, sep: str = ",", header: bool = True,
                   null_tokens: Sequence[str] = (), columns: Sequence[str] | None = None,
                   timestamp_format: str | None = None) -> DataFrame:
    """Read CSV/TSV with a declared schema; ``null_tokens`` become null in every string column
    and ``columns`` selects a subset (pruned by the CSV reader)."""
    reader = (spark.read.schema(schema).option("header", header).option("sep", sep).option("quote", '"')
              .option("mode", "PERMISSIVE").option("nullValue", ""))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    df = reader.csv(path)
    if columns:
        df = df.select(*columns)
    if null_tokens:
        df = df.select(*[
            (F.when(~F.col(f.name).isin(*null_tokens) | F.col(f.name).isNull(), F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) and f.name in df.columns else F.col(f.name))
            for f in df.schema.fields])
    return df


def read_delimited_after_preamble(spark: SparkSession, path: str, names: Sequence[str], keep: Column, *,
                                  sep: str = "\t") -> DataFrame:
    """Read a file whose table follows note lines: every column as text under ``names``, and
    only rows for which ``keep`` holds (this drops the notes and the header line). Quoted
    fields and CRLF line ends are handled by the CSV reader."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = (spark.read.schema(schema).option("header", False).option("sep", sep).option("quote", '"')
          .option("mode", "PERMISSIVE").csv(path))
    return df.where(F.coalesce(keep, F.lit(False)))


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines (column ``line``), e.g. access logs, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")
