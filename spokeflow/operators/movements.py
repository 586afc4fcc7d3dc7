"""How bikes move: routes between stations, moves between rides, and expected departures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import as_date, day_bounds, utc_day

FORECAST_DAYS = 7
# Whole weeks, so that every weekday counts alike.
HISTORY_DAYS = 28


def _unique(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per trip id, with these columns; trips without an id all stay."""
    needed = trips.select("trip_id", *columns)
    return needed.where("trip_id is not null").dropDuplicates(["trip_id"]).unionByName(needed.where("trip_id is null"))


def station_routes(trips: DataFrame) -> DataFrame:
    """Per pair of stations: trips, trips the other way, and the exact median duration.

    Copies of a trip count once.  The median is built from counts of equal durations,
    so a busy pair's trips are never gathered.
    """
    pair = ["start_station_id", "end_station_id"]
    routes = (
        _unique(trips, *pair, "duration_sec")
        .dropna(subset=pair)
        .groupBy(*pair)
        .agg(F.count("*").alias("total_trips"), F.median("duration_sec").alias("median_duration_sec"))
    )
    # A pair and its opposite meet in one window; joining the routes to themselves would count all trips twice.
    both_ways = F.sum("total_trips").over(Window.partitionBy(F.least(*pair), F.greatest(*pair)))
    round_trip = F.col("start_station_id") == F.col("end_station_id")
    opposite = F.when(round_trip, F.col("total_trips")).otherwise(both_ways - F.col("total_trips"))
    return routes.select(*pair, "total_trips", opposite.alias("opposite_trips"), "median_duration_sec")


def bike_moves(trips: DataFrame) -> DataFrame:
    """Per day and station: bikes that left it or came to it between two rides.

    A bike was moved if its next ride starts elsewhere than the last one ended; the move
    counts on the next ride's day.  Rides are compared within each month and the last
    one of a month with the first one after it, so a bike number that many rides share
    is spread over tasks.
    """
    ride = F.struct("start_date", "trip_id", "start_station_id", "end_station_id")
    rides = (
        _unique(trips, "bike_number", "start_date", "start_station_id", "end_station_id")
        .dropna(subset=["bike_number", "start_date"])
        .select("bike_number", F.trunc("start_date", "month").alias("month"), ride.alias("ride"))
    )
    months = rides.groupBy("bike_number", "month").agg(F.min("ride").alias("ride"), F.max("ride").alias("last"))
    pairs = rides.select("ride", F.lag("ride").over(Window.partitionBy("bike_number", "month").orderBy("ride")).alias("before")).unionByName(
        months.select("ride", F.lag("last").over(Window.partitionBy("bike_number").orderBy("month")).alias("before"))
    )
    taken, brought = F.col("before.end_station_id"), F.col("ride.start_station_id")
    side = lambda station, column: F.struct(station.alias("station_id"), F.lit(column == "taken").cast("int").alias("taken"))
    return (
        pairs.where(taken != brought)
        .select(utc_day("ride.start_date").alias("trip_date"), F.inline(F.array(side(taken, "taken"), side(brought, "brought"))))
        .groupBy("trip_date", "station_id")
        .agg(F.count_if(F.col("taken") == 1).alias("bikes_taken"), F.count_if(F.col("taken") == 0).alias("bikes_brought"))
    )


def departure_forecast(trips: DataFrame, first_day: str | dt.date) -> DataFrame:
    """Expected departures of every known station on each of seven days from ``first_day``.

    A station's mean over the last four weeks is scaled by how busy the weekday was in
    the whole network.  Only trips that started before ``first_day`` are read.
    """
    first = as_date(first_day)
    past = trips.where(F.col("start_date") < F.lit(day_bounds(first)[0])).select(utc_day("start_date").alias("day"), "start_station_id", "trip_id")
    recent = F.col("day") >= F.lit(first - dt.timedelta(days=HISTORY_DAYS))
    stations = past.where("start_station_id is not null").groupBy("start_station_id").agg(F.count(F.when(recent, F.col("trip_id"))).alias("trips"))
    weekdays = past.where(recent).groupBy(F.weekday("day").alias("weekday")).agg(F.count("trip_id").alias("n"), F.count_distinct("day").alias("days")).collect()

    days = sum(row.days for row in weekdays)
    mean = sum(row.n for row in weekdays) / max(days, 1)
    busy = {row.weekday: row.n / row.days / mean for row in weekdays if mean}
    dates = [first + dt.timedelta(days=n) for n in range(FORECAST_DAYS)]
    coming = F.array(*[F.struct(F.lit(day).alias("trip_date"), F.lit(busy.get(day.weekday(), 1.0)).alias("busy")) for day in dates])
    return stations.select("start_station_id", "trips", F.inline(coming)).select(
        "trip_date", "start_station_id", (F.col("trips") / max(days, 1) * F.col("busy")).alias("expected_departures")
    )


def station_master(stations: DataFrame, trips: DataFrame, regions: DataFrame) -> DataFrame:
    """Exactly one row per station id that the stations or trips name.

    Listed stations take all values from one of their rows.  Others have the name that
    trips gave them last.  A region that does not exist leaves the region's name NULL.
    """
    listed = (
        stations.where("station_id is not null")
        .groupBy("station_id")
        .agg(F.min(F.struct("name", "region_id", "capacity")).alias("row"))
    )
    side = lambda end, time: F.struct(
        F.col(f"{end}_station_id").alias("id"), F.col(f"{end}_station_name").alias("name"), F.col(time).alias("time")
    )
    # NULL times come first in the order of structs.
    last_name = F.max(F.when(F.col("name").isNotNull(), F.struct("time", "name")))["name"]
    named = (
        trips.select(F.inline(F.array(side("start", "start_date"), side("end", "end_date"))))
        .where("id is not null")
        .groupBy("id")
        .agg(last_name.alias("last_name"))
    )
    names = regions.groupBy(F.col("region_id").alias("region")).agg(F.min("name").alias("region_name"))
    merged = listed.join(named, F.col("station_id") == F.col("id"), "full").select(
        F.coalesce("station_id", "id").alias("station_id"),
        F.when(F.col("station_id").isNotNull(), F.col("row.name")).otherwise(F.col("last_name")).alias("station_name"),
        F.col("row.region_id").alias("region_id"),
        F.col("row.capacity").alias("capacity"),
        F.col("station_id").isNotNull().alias("listed"),
    )
    return merged.join(names, F.col("region_id") == F.col("region"), "left").select(
        "station_id", "station_name", "region_id", "region_name", "capacity", "listed"
    )
