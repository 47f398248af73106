"""Window operators over ordered series: previous/next values, deltas, running sums,
time- and row-framed moving averages, and rankings.

Series operators take ``keys`` (the series identity) and an ``order`` column that is unique
within a series. Frames are always stated explicitly: a running sum is a ROWS frame, not the
RANGE default that would give tied rows a shared value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from hourglass.operators.ranges import sums_before

MICROS_PER_MINUTE = 60_000_000


def series(keys: Sequence[str], order: str | Column):
    return Window.partitionBy(*keys).orderBy(order)


def one_row_per_copy_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact repeated rows, shuffling by the series keys only.

    Hash-partitioning on the series keys also satisfies the later series windows, so the
    de-duplication and every window over these keys share one shuffle.
    """
    return df.repartition(*keys).dropDuplicates()


def previous_and_delta(df: DataFrame, keys, order, value: str, *, null_previous_as_zero: bool) -> DataFrame:
    """``prev_<value>`` and ``delta`` = value - previous value of the series.

    The first row's previous value is 0. With ``null_previous_as_zero`` a null previous value
    is taken as 0 too; otherwise it stays null and so does the delta.
    """
    w = series(keys, order)
    if null_previous_as_zero:
        prev = F.coalesce(F.lag(value, 1).over(w), F.lit(0))
    else:
        prev = F.lag(value, 1, 0).over(w)
    return df.withColumn("prev_total", prev.cast("int")).withColumn(
        "delta", (F.col(value) - F.col("prev_total")).cast("int"))


def next_value(df: DataFrame, keys, order, value: str, out: str) -> DataFrame:
    return df.withColumn(out, F.lead(value, 1).over(series(keys, order)))


def running_sum(df: DataFrame, keys, order, value: str, out: str) -> DataFrame:
    """Sum of the non-null values of this and every earlier row (ROWS frame); 0 if none."""
    w = series(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))


def moving_mean_time(df: DataFrame, keys, order_micros: str, value: str, out: str, minutes: int,
                     *, include_lower_end: bool) -> DataFrame:
    """Mean of non-null values with order in [t - minutes, t] (closed) or (t - minutes, t].

    ``order_micros`` is the epoch-microsecond order column; the half-open frame stops one
    microsecond (the timestamp resolution) short of the lower end.
    """
    span = minutes * MICROS_PER_MINUTE - (0 if include_lower_end else 1)
    w = series(keys, order_micros).rangeBetween(-span, Window.currentRow)
    return df.withColumn(out, F.avg(value).over(w))


def moving_mean_rows(df: DataFrame, keys, order, value: str, out: str, rows: int) -> DataFrame:
    """Mean of non-null values of this row and up to ``rows - 1`` preceding rows."""
    w = series(keys, order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg(value).over(w))


def top_n_ranked(df: DataFrame, partition: str, value: str, n: int) -> DataFrame:
    """Rows with rank() <= n by ``value`` descending within ``partition`` (ties share a rank).

    The rank filter is planned as a partial per-task limit before the shuffle
    (WindowGroupLimit), so a partition with many rows sends only its top rows.
    """
    w = Window.partitionBy(partition).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def top_n_first(df: DataFrame, partition: str, value: str, tiebreak: str, n: int) -> DataFrame:
    """Exactly min(n, rows) rows per partition, ties broken by ``tiebreak`` ascending."""
    w = Window.partitionBy(partition).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    return df.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def rank_family(df: DataFrame, partition: str, value: str) -> DataFrame:
    """rank, dense_rank and percent_rank of every row by ``value`` descending within ``partition``.

    Computed from the distinct values of each partition: rank = 1 + rows with a larger value,
    dense_rank = 1 + larger distinct values, percent_rank = (rank - 1)/(rows - 1). The distinct
    values are dealt to tasks by ranges, so no task orders a whole partition. The rows get their
    ranks through an equi-join on (partition, value), which AQE broadcasts when the distinct
    values prove few at run time. Rows with a null partition or value have no rank and are left out.
    """
    values = df.groupBy(partition, value).agg(F.count(F.lit(1)).alias("_rows"))
    placed = sums_before(values, [partition], [F.col(value).desc()], {"_larger": F.col("_rows"), "_distinct": F.lit(1)})
    totals = df.groupBy(partition).agg(F.count(F.lit(1)).alias("_total"))
    pct = F.when(F.col("_total") > 1, F.col("_larger") / (F.col("_total") - 1)).otherwise(F.lit(0.0))
    ranks = placed.join(totals, partition).select(
        partition, value, (F.col("_larger") + 1).cast("int").alias("rank"),
        (F.col("_distinct") + 1).cast("int").alias("dense_rank"), pct.alias("percent_rank"))
    return df.join(ranks, [partition, value], "inner")
