"""Bikes that stations take in and give out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import utc_day


def station_balance(trips: DataFrame) -> DataFrame:
    """Per day and station: departures, arrivals and the bikes needed at midnight to serve all departures.

    ``bikes_needed`` is the largest lead of departures over arrivals at any moment of
    the day, and at least 0.  Events of one microsecond count together.  Each hour's
    lead is worked out by itself and then shifted by the hours before it, so a busy
    station's day is spread over many tasks.
    """
    sides = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("moment"), F.lit(1).alias("taken")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_date").alias("moment"), F.lit(-1).alias("taken")),
    )
    events = (
        trips.select(F.inline(sides))
        .where("station_id is not null and moment is not null")
        .select(utc_day("moment").alias("trip_date"), "station_id", F.hour("moment").alias("hour"), "moment", "taken")
    )
    station_day = ["trip_date", "station_id"]
    # Ordered by moment, a row's running sum includes all rows of its moment.
    in_hour = Window.partitionBy(*station_day, "hour").orderBy("moment")
    hours = (
        events.withColumn("lead", F.sum("taken").over(in_hour))
        .groupBy(*station_day, "hour")
        .agg(
            F.count_if(F.col("taken") > 0).alias("departures"),
            F.count_if(F.col("taken") < 0).alias("arrivals"),
            F.max("lead").alias("lead"),
        )
    )
    earlier = Window.partitionBy(*station_day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(F.col("departures") - F.col("arrivals")).over(earlier), F.lit(0))
    return (
        hours.withColumn("lead", F.col("lead") + carried)
        .groupBy(*station_day)
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.greatest(F.max("lead"), F.lit(0)).alias("bikes_needed"),
        )
    )
