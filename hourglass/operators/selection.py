"""The exact median of a column without gathering its values."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Value ranges that one round counts.
RANGES = 1000


def exact_median(df: DataFrame, value: str) -> float | None:
    """The middle of the non-null numbers, or the mean of the two middle ones; null if there is none.

    Each round counts the rows in equal ranges between the least and the greatest value left and goes on with
    the range that holds the middle, until it holds one value. A round sends at most RANGES + 1 short rows to
    the driver, and the range shrinks a thousandfold, so a few rounds do for any table. Values must be finite.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    low, high, rows = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not rows:
        return None
    place, left = (rows - 1) // 2, rows
    while low < high:
        counted = (values.where(F.col("v").between(low, high))
                   .groupBy(F.width_bucket("v", F.lit(low), F.lit(high), F.lit(RANGES)).alias("range"))
                   .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("v").alias("n")).orderBy("range").collect())
        for part in counted:
            if place < part.n:
                break
            place -= part.n
        low, high, left = part.low, part.high, part.n
    if rows % 2 or place + 1 < left:
        return low
    return (low + values.where(F.col("v") > low).agg(F.min("v")).first()[0]) / 2
