"""Turning dirty text cells into numbers without failing a job on one bad cell."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hourglass.functions.columns import as_column

# Marker of a suppressed count (a true count of 0, 1 or 2) and the value it stands for.
SUPPRESSED_COUNT = "<3"
SUPPRESSED_VALUE = 2


def whole_number(text) -> Column:
    """Digits (blanks around them allowed) as a bigint; null for any other text."""
    t = F.trim(as_column(text))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def count_cell(text) -> Column:
    """A count cell: '<3' -> 2, digits -> their value, anything else -> null."""
    t = F.trim(as_column(text))
    return F.when(t == SUPPRESSED_COUNT, F.lit(SUPPRESSED_VALUE).cast("bigint")).otherwise(whole_number(t))


def decimal_or_null(text, null_tokens=("N/A",)) -> Column:
    """Decimal text as double; the given tokens and unparseable text give null."""
    t = F.trim(as_column(text))
    return F.when(~t.isin(*null_tokens), t.try_cast("double"))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; null when the divisor is null or zero."""
    return F.try_divide(as_column(numerator).cast("double"), F.nullif(as_column(denominator).cast("double"), F.lit(0.0)))
