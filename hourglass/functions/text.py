"""Text helpers: delimited fields, document ids, '1 in N' odds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hourglass.functions.columns import as_column

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def split_fields(line, separator_regex: str) -> Column:
    """Split a line into an array of fields on a regular-expression separator (no limit)."""
    return F.split(as_column(line), separator_regex, -1)


def field(fields, i: int) -> Column:
    """Field ``i`` (0-based) trimmed of blanks; null when the line has fewer fields."""
    return F.trim(F.get(as_column(fields), i))


def document_id(url, customer, ts) -> Column:
    """``url|customer|yyyy-MM-ddTHH:mm:ss`` (UTC); null when any part is null."""
    return F.concat(as_column(url), F.lit("|"), as_column(customer), F.lit("|"), F.date_format(as_column(ts), ISO_SECONDS))


def odds_text(probability) -> Column:
    """'1 in N' where N = 1/p rounded half-to-even to a whole number with ',' thousands separators."""
    return F.concat(F.lit("1 in "), F.format_number(F.try_divide(F.lit(1.0), as_column(probability)), 0))
