"""Small column utilities."""

from pyspark.sql import Column, DataFrame, functions as F


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def lower_case_names(df: DataFrame) -> DataFrame:
    """Every column renamed to its lower-case form, e.g. the labels of a pivoted table."""
    return df.toDF(*[name.lower() for name in df.columns])


def one_decimal_text(c) -> Column:
    """A number as text with one decimal and no grouping, e.g. 1234.56 -> '1234.6' (a bar label).

    Ties round half up on the number's shortest decimal form; null stays null.
    """
    value = as_column(c)
    return F.when(value.isNotNull(), F.format_string("%.1f", value.cast("double")))
