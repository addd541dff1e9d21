"""Date expressions with calendar-boundary semantics.

Differences in years or months count the calendar boundaries crossed
(2024-12-31 to 2025-01-01 is one year), and arithmetic on dates stays in
dates rather than turning into timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive wall time, whatever the session time zone.

    ``F.lit(datetime)`` would build a session-zone timestamp, which shifts
    when compared with wall-time columns under a zone other than UTC.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_diff(unit: str, start: Column, end: Column) -> Column:
    """``DATEDIFF(unit, start, end)`` counting boundaries of ``unit``."""
    unit = unit.lower().rstrip("s")
    if unit == "year":
        return (F.year(end) - F.year(start)).cast("int")
    if unit == "month":
        return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")
    if unit == "day":
        return F.datediff(end, start).cast("int")
    if unit == "second":
        return (F.unix_timestamp(F.date_trunc("second", end.cast("timestamp")))
                - F.unix_timestamp(F.date_trunc("second", start.cast("timestamp"))))
    raise ValueError(f"unsupported unit {unit!r}")


def date_add(unit: str, n: int | Column, d: Column) -> Column:
    """``DATEADD(unit, n, d)`` on dates; months clamp to the month's last day."""
    unit = unit.lower().rstrip("s")
    n = F.lit(n) if isinstance(n, int) else n
    if unit == "year":
        return F.add_months(d, n * 12)
    if unit == "month":
        return F.add_months(d, n)
    if unit == "day":
        return F.date_add(d, n)
    raise ValueError(f"unsupported unit {unit!r}")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def days_left_in_year(d: Column) -> Column:
    """Days from ``d`` to 31 December of its year (0 on that day)."""
    return F.datediff(F.make_date(F.year(d), F.lit(12), F.lit(31)), d).cast("int")


def month_abbreviation(d: Column) -> Column:
    """English three-letter month name, e.g. ``Jan``."""
    return F.date_format(d, "MMM")


def to_local_wall_time(utc_wall_time: Column, zone: str) -> Column:
    """UTC wall time (no zone) shown as wall time in ``zone``, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time)
