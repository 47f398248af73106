"""Comma-separated files that are published or delivered, read without guessing.

A record is first split into texts by Spark's CSV reader (quotes, doubled quotes, line breaks within
quotes), then each text is turned into its column's type. A record that doesn't fit is kept whole with the
reason: too few or too many fields, or a text that is no value of its column. 'NA' is text, an empty field is
null, and a quoted empty field ("") is empty text.

Line breaks within quotes mean that a file can't be split, so one task reads one file: deliver large tables
as many files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

FITS = "fits"
RECORD = "set_aside_record"
REASON = "set_aside_reason"

# What the reader returns for a quoted empty field, which it would otherwise not tell from null.
_EMPTY = "\x00empty"
_MALFORMED = "\x00malformed"
_READING = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": _EMPTY,
            "mode": "PERMISSIVE", "enforceSchema": False, "columnNameOfCorruptRecord": _MALFORMED}

_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^-?Infinity$"


class Counts(NamedTuple):
    """Records of one load: in the table, set aside, and in the files."""

    stored: int
    set_aside: int
    records: int


def typed(text: Column, kind: T.DataType, time_formats: Sequence[str] = ()) -> Column:
    """The value that ``text`` stands for, or null if it stands for none. Times are tried format by format."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.coalesce(*[F.try_to_timestamp(text, F.lit(form)) for form in time_formats])
    pattern = _WHOLE if isinstance(kind, T.IntegralType) else _NUMBER
    return F.when(text.rlike(pattern), text.try_cast(kind))


def read_release(spark: SparkSession, path: str, schema: T.StructType, time_formats: Sequence[str] = (),
                 required: Sequence[str] = ()) -> DataFrame:
    """All records of a file or a folder of files as rows of ``schema``, plus ``fits``, record and reason.

    Columns are found by their names in the header; further columns are ignored. A missing column, or files
    of one folder with different headers, fail the job. Empty text is null in columns that don't hold text. A
    record without a value for a ``required`` column doesn't fit. Where ``fits`` is false the row is only the record.
    """
    names = spark.read.options(**_READING).csv(path).columns
    missing = set(schema.fieldNames()) - set(names)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    texts = T.StructType([T.StructField(name, T.StringType()) for name in [*names, _MALFORMED]])
    read = spark.read.schema(texts).options(**_READING).csv(path)
    text = {name: F.when(F.col(f"`{name}`") == _EMPTY, F.lit("")).otherwise(F.col(f"`{name}`")) for name in names}
    value = {f.name: typed(text[f.name], f.dataType, time_formats) for f in schema}
    wrong = [F.when(value[f.name].isNull() & ((text[f.name] != "") | F.lit(f.name in required)), F.lit(f.name)) for f in schema]
    reason = F.when(F.col(_MALFORMED).isNotNull(), F.lit("number of fields")).otherwise(F.coalesce(*wrong))
    record = F.coalesce(F.col(_MALFORMED), F.to_csv(F.struct(*[text[n].alias(n) for n in names]), {"escape": '"'}))
    rows = read.select(reason.alias(REASON), record.alias(RECORD), *[value[f.name].alias(f.name) for f in schema])
    fits = F.col(REASON).isNull()
    return rows.select(*[F.when(fits, F.col(c)).alias(c) for c in schema.fieldNames()], fits.alias(FITS),
                       F.when(~fits, F.col(RECORD)).alias(RECORD), REASON)


def load_release(spark: SparkSession, source: str, tables: dict[str, T.StructType], target: str) -> dict[str, Counts]:
    """Load ``{source}/{name}.csv`` of every table into ``{target}/{name}.parquet``, replacing an earlier load.

    Unfit records go to ``{target}/set-aside/{name}`` with the reason. They are counted while the rows are
    written, so a file is parsed a second time only if it has any. A load that lost a record fails.
    """
    counts = {}
    for name, schema in tables.items():
        seen, path, aside = Observation(), os.path.join(target, f"{name}.parquet"), os.path.join(target, "set-aside", name)
        rows = read_release(spark, os.path.join(source, f"{name}.csv"), schema)
        unfit = rows.where(~F.col(FITS)).select(RECORD, REASON)
        (rows.observe(seen, F.count(F.lit(1)).alias("records"), F.count_if(~F.col(FITS)).alias("unfit"))
         .where(FITS).select(*schema.fieldNames()).write.mode("overwrite").parquet(path))
        (unfit if seen.get["unfit"] else spark.createDataFrame([], unfit.schema)).write.mode("overwrite").parquet(aside)
        found = Counts(spark.read.parquet(path).count(), spark.read.parquet(aside).count(), seen.get["records"])
        if found.stored + found.set_aside != found.records:
            raise RuntimeError(f"{path} has {found.stored} rows and {found.set_aside} unfit records of {found.records}")
        counts[name] = found
    return counts
