"""Calendar parts of zone-less purchase times, as column expressions.

All times are ``timestamp_ntz``: the written clock time is used as is, so no session time
zone can shift a purchase into another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_number(ts: Column) -> Column:
    """Weekday with Monday = 1 and Sunday = 7 (``dayofweek`` would start on Sunday)."""
    return F.weekday(ts) + 1


def weekend_flag(ts: Column) -> Column:
    """1 when the time falls on a Saturday or Sunday, else 0 (null stays null)."""
    return (F.weekday(ts) >= 5).cast("int")


def month_key(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def year_weekday_key(ts: Column) -> Column:
    """``<year>-<weekday>`` text, such as ``2021-3`` for a Wednesday of 2021."""
    return F.concat_ws("-", F.year(ts).cast("string"), weekday_number(ts).cast("string"))


def time_of_day(ts: Column) -> Column:
    """Clock time as ``HH:mm:ss`` text."""
    return F.substring(ts.cast("string"), 12, 8)


def month_start(ts: Column) -> Column:
    """First instant of the time's month, still zone-less."""
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed complete days from ``start`` to ``end`` (23 hours is 0 days)."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Elapsed complete hours from ``start`` to ``end``."""
    return whole_days_between(start, end) * 24 + F.extract(F.lit("HOUR"), end - start)


def months_apart(first: Column, last: Column) -> Column:
    """``12 * year difference + month difference``, ignoring the day of month."""
    return (F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first))


def microseconds(ts: Column) -> Column:
    """A zone-less time as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def nearest_second(micros: Column) -> Column:
    """The zone-less time at some microseconds since 1970, rounded to seconds, half a second upward."""
    seconds = F.floor(micros / 1_000_000 + 0.5)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
