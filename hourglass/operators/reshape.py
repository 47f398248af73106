"""Reshaping: pivot long -> wide with an explicit value list, unpivot, stacking measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def transpose_row(df: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Turn each column of a (one-row) table into a (name, value) row."""
    return df.unpivot([], list(df.columns), name_col, value_col)


def pivot_sum(df: DataFrame, index: Sequence[str], spread: str, values: Sequence[str], measure: str,
              names: Sequence[str] | None = None) -> DataFrame:
    """Long -> wide: one row per index, one summed column per listed value of ``spread``.

    The value list is explicit, so the pivot is a single conditional aggregation with no extra
    job to discover the values; ``names`` gives the output column names.
    """
    names = list(names or values)
    aggs = [F.sum(F.when(F.col(spread) == v, F.col(measure))).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*index).agg(*aggs)


def stack_measures(df: DataFrame, keys: Sequence[str], measures: dict, flag: str, out_cols: Sequence[str]) -> DataFrame:
    """Wide -> long: for each flag value, one row per input row holding that flag's measure columns.

    ``measures`` maps a flag value to the list of source columns that become ``out_cols``.
    """
    parts = []
    for flag_value, cols in measures.items():
        parts.append(df.select(*keys, *[F.col(c).alias(o) for c, o in zip(cols, out_cols)],
                               F.lit(flag_value).alias(flag)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
