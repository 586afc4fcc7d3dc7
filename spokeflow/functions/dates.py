"""Day arithmetic on UTC instants.

A trip belongs to the UTC calendar date of its ``start_date``.  Filters on one
day are written as a half-open range on the raw timestamp, which Parquet scans
receive as pushed filters, instead of ``to_date(ts) = day``, which they cannot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the UTC day and first instant of the next one."""
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def on_day(ts: str | Column, day: str | dt.date) -> Column:
    """True for instants from 00:00:00.000000 to 23:59:59.999999 UTC of ``day``."""
    column = F.col(ts) if isinstance(ts, str) else ts
    start, end = day_bounds(day)
    return (column >= F.lit(start)) & (column < F.lit(end))


def in_days(ts: str | Column, first: str | dt.date, last: str | dt.date) -> Column:
    """True for instants in the inclusive UTC day range ``first``..``last``."""
    column = F.col(ts) if isinstance(ts, str) else ts
    start, _ = day_bounds(first)
    _, end = day_bounds(last)
    return (column >= F.lit(start)) & (column < F.lit(end))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant (the session runs in UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def date_lit(day: str | dt.date) -> Column:
    return F.lit(as_date(day))


def nodash(day: str | dt.date) -> str:
    """``YYYYMMDD`` form of a day, as used in dated folder names."""
    return as_date(day).strftime("%Y%m%d")
