"""Calendar and elapsed-time expressions.

Elapsed time is computed in exact integer microseconds, never with
``datediff`` (which counts midnights) or ``timestampdiff`` (which truncates
toward zero).  Calendar parts assume the session time zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (bigint); NULL if either is NULL."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down: 36h is 1, -2h is -1."""
    d = micros_between(start, end)
    return ((d - F.pmod(d, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def date_key(ts: Column | str) -> Column:
    """The calendar date as a yyyyMMdd integer."""
    d = F.to_date(_col(ts))
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(_col(ts), "EEEE")
