"""Time buckets, zone conversion and month parsing as column expressions.

The session time zone is UTC (see ``hourglass.session``); zone-less (NTZ) timestamps
represent local wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hourglass.functions.columns import as_column

MICROS_PER_HOUR = 3_600_000_000

# English month names, January first; a name's position is its month number.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
# English month abbreviations as written in access-log time stamps, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def hour_start(ts) -> Column:
    """Floor an instant to the start of its UTC hour (null stays null).

    Integer arithmetic on epoch microseconds: the same bucket whatever the session zone.
    """
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(as_column(ts))


def local_wall_clock(ts, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone`` (daylight saving applied), as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), as_column(ts).cast("timestamp_ntz"))


def ntz_hour_start(ntz) -> Column:
    """Truncate a zone-less timestamp to its hour, staying zone-less."""
    n = as_column(ntz)
    return F.make_timestamp_ntz(F.year(n), F.month(n), F.dayofmonth(n), F.hour(n), F.lit(0), F.lit(0))


def monday_on_or_before(day) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    d = as_column(day)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday maps to 0 days back.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def ntz_week_start(ntz) -> Column:
    """00:00 of the Monday on or before a zone-less timestamp's date, zone-less."""
    return monday_on_or_before(F.to_date(as_column(ntz))).cast("timestamp_ntz")


def month_number(name) -> Column:
    """1..12 for an exact English month name, null for anything else."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(lookup, as_column(name))


def first_of_month(year, month_name) -> Column:
    """Date of the first day of the named month in ``year``; null for unknown names."""
    return F.make_date(as_column(year), month_number(month_name), F.lit(1))


def daily_range(start, periods: int) -> Column:
    """Array of ``periods`` timestamps one day apart from ``start`` (time of day kept)."""
    s = as_column(start)
    return F.sequence(s, s + F.expr(f"INTERVAL {periods - 1} DAYS"), F.expr("INTERVAL 1 DAY"))


def weekly_sundays(start, end) -> Column:
    """Sundays (at ``start``'s time of day) from the first Sunday on or after ``start`` to ``end``."""
    s = as_column(start)
    first = F.next_day(F.date_sub(F.to_date(s), 1), "SU")
    offset = F.datediff(first, F.to_date(s))
    first_ts = s + F.make_dt_interval(offset)
    return F.sequence(first_ts, as_column(end), F.expr("INTERVAL 7 DAYS"))
