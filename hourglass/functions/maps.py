"""Count maps (value -> occurrences) as Spark map columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hourglass.functions.columns import as_column


def entries_to_map(entries) -> Column:
    """Array of (key, value) structs -> map, entries sorted by key so equal maps print equally.

    An empty array gives an empty map, never null.
    """
    return F.map_from_entries(F.array_sort(as_column(entries)))


def merge_count_maps(a, b) -> Column:
    """Key-wise sum of two count maps; a key in one map only keeps its value; null acts as empty."""
    left = F.coalesce(as_column(a), F.create_map().cast("map<string,bigint>"))
    right = F.coalesce(as_column(b), F.create_map().cast("map<string,bigint>"))
    return F.map_zip_with(left, right, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def repeated_sorted(entries) -> Column:
    """An array of (value, n) structs as the sorted list of values, each repeated n times.

    Built from per-value counts, so a group's list is assembled from one entry per distinct
    value rather than from every row's value.
    """
    return F.flatten(F.transform(F.array_sort(as_column(entries)),
                                 lambda e: F.array_repeat(e["value"], e["n"].cast("int"))))
