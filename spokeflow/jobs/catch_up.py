"""Loading of all days that nobody has marked complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import in_days, utc_day
from spokeflow.operators.models import fact_trips_all_days
from spokeflow.warehouse import tables

FACT = ("dwh_bikesharing", "fact_trips_daily")
MART = ("dm_bikesharing", "sum_total_trips_daily")
MARKER = "dataset string, table_name string, day date"


def _unmarked(days: set[dt.date], markers: DataFrame, name: tuple[str, str]) -> list[dt.date]:
    """The days without a completion marker of a table."""
    marked = markers.where((F.col("dataset") == name[0]) & (F.col("table_name") == name[1])).select("day").distinct()
    return sorted(days - {row.day for row in marked.collect()})


def _load(rows: DataFrame, table: str, days: list[dt.date], markers_table: str, name: tuple[str, str]) -> None:
    """Replace days of a table and mark them complete afterwards, in one write."""
    spark = rows.sparkSession
    texts = {day.isoformat() for day in days}
    tables.replace_partitions(rows, table, ["trip_date"], lambda key: key[0] in texts)
    marks = spark.createDataFrame([(*name, day) for day in days], MARKER)
    for field in spark.table(markers_table).schema.fields:
        if field.name not in marks.columns:
            value = F.current_timestamp() if field.name == "created_at" else F.lit(None)
            marks = marks.withColumn(field.name, value.cast(field.dataType))
    tables.write_append(marks, markers_table)


def catch_up(trips: DataFrame, fact_table: str, mart_table: str, markers_table: str) -> DataFrame:
    """Load the facts and then the marts of every day with trips that lacks their marker.

    All missing days are loaded in one pass.  Days marked complete are left alone, and
    the fact table must hold those whose mart is missing.  Returns the markers written,
    each with the day's total trips; a second run has nothing to do.
    """
    spark = trips.sparkSession
    days = {row[0] for row in trips.select(utc_day("start_date")).distinct().collect()} - {None}
    written = []
    if facts := _unmarked(days, spark.table(markers_table), FACT):
        missing = in_days("start_date", facts[0], facts[-1]) & utc_day("start_date").isin(facts)
        _load(fact_trips_all_days(trips.where(missing)), fact_table, facts, markers_table, FACT)
        written += [(*FACT, day) for day in facts]
    totals = spark.table(fact_table).groupBy("trip_date").agg(F.sum("total_trips").alias("sum_total_trips"))
    if marts := _unmarked(days, spark.table(markers_table), MART):
        _load(totals.where(F.col("trip_date").isin(marts)), mart_table, marts, markers_table, MART)
        written += [(*MART, day) for day in marts]
    marks = spark.createDataFrame(written, MARKER)
    return marks.join(totals, marks["day"] == totals["trip_date"], "left").select(
        "dataset", "table_name", "day", F.coalesce("sum_total_trips", F.lit(0)).alias("total_trips")
    )
