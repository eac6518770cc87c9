"""Business calendar: the shop reports in a fixed UTC-3 offset.

The business day of an instant ``t`` is the date of ``t - 3 hours``; its
business month is that date as ``yyyy-MM``.  The offset is fixed (no daylight
saving), and the expressions below never consult the session time zone: the
day is computed from epoch seconds, so a cluster configured for any zone
assigns the same partition to the same row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of business time from UTC, in seconds (UTC minus 3 hours).
BUSINESS_OFFSET_SECONDS = 3 * 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_day(ts: Column | str) -> Column:
    """DateType business day of a timestamp, independent of the session zone."""
    seconds = F.unix_seconds(_col(ts)) - F.lit(BUSINESS_OFFSET_SECONDS)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """DateType UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a DateType column (dates carry no zone)."""
    return F.date_format(_col(day), "yyyy-MM")


def business_month(ts: Column | str) -> Column:
    """``yyyy-MM`` business month of a timestamp."""
    return month_label(business_day(ts))


def batch_id(day: Column | str) -> Column:
    """Batch id of a drop day: ``b`` followed by the day as ``yyyyMMdd``."""
    return F.concat(F.lit("b"), F.date_format(_col(day), "yyyyMMdd"))


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC instant range ``[start, end)`` of a business month ``yyyy-MM``.

    The month starts at 03:00 UTC on its first day, because business time is
    UTC minus 3 hours.
    """
    year, mon = (int(p) for p in month.split("-"))
    offset = dt.timedelta(seconds=BUSINESS_OFFSET_SECONDS)
    start = dt.datetime(year, mon, 1, tzinfo=dt.UTC) + offset
    nxt = dt.datetime(year + mon // 12, mon % 12 + 1, 1, tzinfo=dt.UTC) + offset
    return start, nxt


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an aware UTC datetime, independent of the session zone."""
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
