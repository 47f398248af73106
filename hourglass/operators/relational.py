"""Relational operators with explicit null semantics.

SQL's ``<>`` and ``NOT IN`` drop rows whose value is null; the "keep unknown" forms here keep
them, as a table filter usually means "everything that is not one of these".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def where_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is in the list; null never matches."""
    return df.where(F.col(column).isin(*values))


def where_not_in_keep_null(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose value is not in the list, rows with a null value kept."""
    return df.where(~F.col(column).isin(*values) | F.col(column).isNull())


def where_not_equal_keep_null(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value differs from ``value``, nulls kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def update_where(df: DataFrame, condition, column: str, value) -> DataFrame:
    """UPDATE ... SET column = value WHERE condition, as a projection (every row kept)."""
    return df.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), F.lit(value))
                         .otherwise(F.col(column)))


def delete_where(df: DataFrame, condition) -> DataFrame:
    """DELETE ... WHERE condition: rows where the condition is true go; null counts as false."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_positions(df: DataFrame, group: Sequence[str], order: str, positions: Sequence[int]) -> DataFrame:
    """Drop the rows at the given 1-based positions of each group ordered by ``order``.

    Only the first max(positions) rows of a group can be hit, so only those are numbered: the
    ``row_number() <= k`` filter is planned as a per-task group limit before the shuffle, and a
    large group sends at most k rows per task. The rows found are removed by an anti join on
    (group, order), keyed by the order value as well, so a large group is spread over many
    tasks. ``order`` must be unique within a group; null keys match null keys.
    """
    k = max(positions)
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(order))
    cols = list(group) + [order]
    picked = (df.select(*cols).withColumn("_pos", rn).where(F.col("_pos") <= k)
              .where(F.col("_pos").isin(*positions))
              .select(*[F.col(c).alias(f"_d_{c}") for c in cols]))
    cond = [df[c].eqNullSafe(picked[f"_d_{c}"]) for c in cols]
    return df.join(picked, cond, "left_anti")


def full_join_with_source(left: DataFrame, right: DataFrame, condition, left_marker: str = "_in_left",
                          right_marker: str = "_in_right", out: str = "source") -> DataFrame:
    """Full outer join that tells each row's origin: 'both', 'left_only' or 'right_only'.

    Each side carries a non-null marker column, so a key that is null in the data is not
    mistaken for a missing side.
    """
    l = left.withColumn(left_marker, F.lit(True))
    r = right.withColumn(right_marker, F.lit(True))
    joined = l.join(r, condition(l, r), "full_outer")
    src = (F.when(F.col(left_marker) & F.col(right_marker), F.lit("both"))
           .when(F.col(left_marker), F.lit("left_only")).otherwise(F.lit("right_only")))
    return joined.withColumn(out, src).drop(left_marker, right_marker)


def numbered_top(df: DataFrame, order: Sequence, n: int, offset: int = 0, out: str = "rn") -> DataFrame:
    """Rows ``offset + 1 .. offset + n`` of a total order, numbered from ``offset + 1``.

    ORDER BY ... LIMIT/OFFSET is planned as a per-task top-k (TakeOrderedAndProject); only
    the n kept rows are numbered, in a single task.
    """
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    top = ordered.limit(n)
    return top.withColumn(out, (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))


def insert_rows(df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """INSERT: the table with ``rows`` (tuples in column order) appended."""
    return df.unionByName(df.sparkSession.createDataFrame(list(rows), df.schema))


def last_n(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows of the ascending order on ``order``, returned in that order."""
    reverse = [F.col(c).desc() for c in order]
    return df.orderBy(*reverse).limit(n).orderBy(*order)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on several nullable keys where null matches null (IS NOT DISTINCT FROM).

    Planned as a hash or sort-merge join on the keys like any equi-join. The right side's key
    columns are dropped from the result.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_with_suffixes(left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes=("_x", "_y"),
                       how: str = "inner") -> DataFrame:
    """Join on same-named keys; other columns present on both sides get the suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    l = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns])
    r = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns])
    return l.join(r, list(keys), how)


def changes_between(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that ``new`` adds, changes or lacks: (key, change, changed_columns, stored, new).

    ``change`` is added, changed or removed, ``changed_columns`` the differing columns in the order of the
    table, ``stored`` and ``new`` the whole rows. Null equals null. No key may occur twice on a side.
    """
    row = lambda side: F.struct(*[F.col(f"`{c}`") for c in stored.columns]).alias(side)
    both = stored.select(row("stored")).join(new.select(row("new")), F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    differs = F.filter(F.array(*[F.when(~F.col(f"stored.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in stored.columns]),
                       lambda name: name.isNotNull())
    change = F.when(F.col("stored").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    columns = F.when(change == "changed", differs).otherwise(F.array().cast("array<string>"))
    return (both.select(F.coalesce(f"new.{key}", f"stored.{key}").alias(key), change.alias("change"), columns.alias("changed_columns"), "stored", "new")
            .where("change <> 'changed' or size(changed_columns) > 0"))
