"""Counting operators: value-count maps, grouped counts with explicit null-key modes, HAVING forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from hourglass.functions.maps import entries_to_map


def count_values(df: DataFrame, keys: Sequence[str], value: str, out: str = "counts") -> DataFrame:
    """One row per key group with a map of each non-null ``value`` to its number of rows.

    Two aggregation levels instead of collecting raw values: rows are first counted per
    (keys, value) with map-side partial aggregation, so the second level only gathers one
    entry per *distinct* value of a group. A group whose values are all null gets ``{}``.
    """
    keys = list(keys)
    per_value = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("key"), F.col("_n").alias("value")))
    return per_value.groupBy(*keys).agg(entries_to_map(F.collect_list(entry)).alias(out))


def count_rows(df: DataFrame, keys: Sequence[str], *, drop_null_keys: bool, out: str = "count") -> DataFrame:
    """Rows per group. ``drop_null_keys=False`` keeps null as a group value (SQL GROUP BY);
    ``True`` leaves out rows with a null in any key first."""
    keys = list(keys)
    if drop_null_keys:
        df = df.dropna(subset=keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def groups_over(df: DataFrame, keys: Sequence[str], threshold: int, out: str = "count") -> DataFrame:
    """HAVING count(*) > threshold: the qualifying groups with their row counts."""
    return count_rows(df, keys, drop_null_keys=False, out=out).where(F.col(out) > threshold)


def rows_of_groups_over(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """The rows of every group with more than ``threshold`` rows, columns unchanged.

    The group sizes are aggregated (partial aggregation, one row per group) and joined back
    with a null-safe key match. The qualifying groups number at most rows / threshold; AQE
    broadcasts them when their measured size allows, and otherwise splits a skewed key's
    partition of the rows (a semi join keeps each row independent), so no group is gathered
    into one task.
    """
    keys = list(keys)
    big = groups_over(df, keys, threshold, out="_rows").select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    cond = [df[k].eqNullSafe(big[f"_g_{k}"]) for k in keys]
    return df.join(big, cond, "left_semi")


def share_of_total(df: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` value, the table's row count and the percentage share of each value.

    The total is a one-row aggregate joined to every group row (a broadcast of one row).
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("page_views"))
    total = df.agg(F.count(F.lit(1)).alias("total_views"))
    return (per_key.crossJoin(F.broadcast(total))
            .withColumn("share_pct", F.try_divide(100.0 * F.col("page_views"), F.col("total_views"))))
