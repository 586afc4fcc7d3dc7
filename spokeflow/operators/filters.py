"""Row filters of the warehouse and log models, as reusable functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import as_date, on_day


def non_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor the empty string (``col != ''``)."""
    return df.where(F.col(column) != "")


def on_day_not_null(df: DataFrame, day: str | dt.date, column: str, ts: str = "start_date") -> DataFrame:
    """Rows of one UTC day whose ``column`` is not NULL."""
    return df.where(on_day(ts, day) & F.col(column).isNotNull())


def equals_on_day(
    df: DataFrame, day: str | dt.date, column: str, value: str, day_column: str = "trip_date"
) -> DataFrame:
    """Rows of one day whose ``column`` equals ``value`` exactly (case-sensitive)."""
    return df.where((F.col(day_column) == F.lit(as_date(day))) & (F.col(column) == F.lit(value)))


def like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches a SQL LIKE pattern (case-sensitive; NULL never matches)."""
    return df.where(F.col(column).like(pattern))
