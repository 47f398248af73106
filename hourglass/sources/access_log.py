"""Raw access-log lines as a source.

Line layout: fields separated by ' || ', numbered from 0: 0 path, 1 client address, 2 '-',
3 time 'dd/Mon/yyyy:HH:mm:ss +0000' (possibly followed by blanks), 4 request, 5 status,
6 bytes, 7 referrer, 8 user agent. Fields after 8 are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hourglass.functions.text import field, split_fields
from hourglass.functions.time import MONTH_ABBREVIATIONS

FIELD_SEPARATOR = r" \|\| "
MIN_FIELDS = 9
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# The time field exactly as written: day/English month abbreviation (case as written)/year:time +0000.
TIME_PATTERN = r"^[0-9]{2}/(" + "|".join(MONTH_ABBREVIATIONS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000$"


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """All lines with their parsed fields and a ``valid`` flag.

    A line is valid when it has at least 9 fields and field 3 (trimmed) has the exact layout
    and names a real date-time. Parsing never fails the job: a bad line only gets
    ``valid = false``.
    """
    parts = split_fields(F.col(column), FIELD_SEPARATOR)
    time_text = field(parts, 3)
    event_time = F.when(time_text.rlike(TIME_PATTERN), F.try_to_timestamp(time_text, F.lit(TIME_FORMAT)))
    parsed = lines.select(
        F.col(column).alias("line"),
        event_time.alias("event_time"),
        field(parts, 4).alias("request"),
        field(parts, 7).alias("referrer"),
        field(parts, 8).alias("user_agent"),
        (F.size(parts) >= MIN_FIELDS).alias("_enough_fields"),
    )
    valid = F.coalesce(F.col("_enough_fields") & F.col("event_time").isNotNull(), F.lit(False))
    return parsed.withColumn("valid", valid).drop("_enough_fields")


def valid_requests(parsed: DataFrame) -> DataFrame:
    """event_time, request, referrer, user_agent of the valid lines."""
    return parsed.where("valid").select("event_time", "request", "referrer", "user_agent")


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """The raw text of the lines that did not parse."""
    return parsed.where(~F.col("valid")).select("line")
