"""Warehouse models: dimensions and daily trip facts.

Joins are plain inner equi-joins on text keys, so NULL and unknown keys drop
out and a key listed k times in a dimension multiplies its rows by k.  No join
carries a broadcast hint: adaptive execution measures the shuffled dimension
at run time and broadcasts it only below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that the join stays
a sort-merge join whose skewed partitions are split.

Facts that join trips to stations are aggregated per station *before* the
join.  Joining one pre-aggregated row per station (instead of every trip)
cannot skew on a hot station, and multiplying by the station's row count
keeps the exact semantics of aggregating after the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import as_date, date_lit, on_day, utc_day


def dim_regions(regions: DataFrame) -> DataFrame:
    """Region dimension: id as text and name, unchanged."""
    return regions.select(F.col("region_id").cast("string").alias("region_id"), F.col("name"))


def dim_stations(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Stations joined to their region on exact text equality of the region id."""
    s = stations.select("station_id", "name", "region_id", "capacity")
    r = regions.select(
        F.col("region_id").cast("string").alias("r_region_id"), F.col("name").alias("region_name")
    )
    return s.join(r, s["region_id"] == r["r_region_id"], "inner").select(
        "station_id",
        F.col("name").alias("station_name"),
        "region_name",
        "capacity",
    )


def dim_stations_nested(regions: DataFrame, stations: DataFrame) -> DataFrame:
    """Each region with the station rows that point at it, as an array of structs.

    One region's array is a single value, so it must fit in a task's memory;
    the station table is a dimension and stays small next to the trips.
    """
    r = regions.select(
        F.col("region_id").cast("string").alias("region_id"), F.col("name").alias("region_name")
    )
    s = stations.select(
        F.col("region_id").alias("s_region_id"),
        F.struct("station_id", "name", "region_id", "capacity").alias("station"),
    )
    return (
        r.join(s, r["region_id"] == s["s_region_id"], "inner")
        .groupBy("region_id", "region_name")
        .agg(F.sort_array(F.collect_list("station")).alias("stations"))
    )


def trips_day_slice(trips: DataFrame, day: str | dt.date) -> DataFrame:
    """All columns of the trips that started on ``day`` (UTC)."""
    return trips.where(on_day("start_date", day))


def trips_with_station(trips: DataFrame, stations: DataFrame, day: str | dt.date) -> DataFrame:
    """Trips of one day with their start station's row attached.

    This join keeps every trip row, so it cannot be pre-aggregated.  A hot
    start station (one key holding a large share of the trips) is handled by
    adaptive execution: a station table under the broadcast threshold is
    broadcast, and otherwise the sort-merge join's oversized partition for the
    hot key is split across tasks, each joined with that key's few station
    rows.
    """
    t = trips_day_slice(trips, day).select(
        "trip_id", "start_date", "start_station_id", "duration_sec", "member_gender"
    )
    s = stations.select(
        F.col("station_id"),
        F.col("name").alias("station_name"),
        F.col("region_id"),
        F.col("capacity"),
    )
    return t.join(s, t["start_station_id"] == s["station_id"], "inner").select(
        "trip_id",
        "start_date",
        "start_station_id",
        "duration_sec",
        "member_gender",
        "station_name",
        "region_id",
        "capacity",
    )


def _station_measures(trips: DataFrame, keys: list) -> DataFrame:
    return trips.groupBy(*keys).agg(
        F.count("trip_id").alias("total_trips"),
        F.sum("duration_sec").alias("sum_duration_sec"),
        F.count("duration_sec").alias("_n_durations"),
    )


def _finish_fact(measures: DataFrame, multiplier: str | None = None) -> DataFrame:
    k = F.col(multiplier) if multiplier else F.lit(1)
    return measures.select(
        "trip_date",
        "start_station_id",
        (F.col("total_trips") * k).alias("total_trips"),
        (F.col("sum_duration_sec") * k).alias("sum_duration_sec"),
        F.when(
            F.col("_n_durations") > 0,
            F.col("sum_duration_sec").cast("double") / F.col("_n_durations"),
        ).alias("avg_duration_sec"),
    )


def fact_trips_daily(trips: DataFrame, day: str | dt.date) -> DataFrame:
    """Per start station of one day: trip count, duration sum and mean; no station join."""
    day_trips = trips_day_slice(trips, day).withColumn("trip_date", date_lit(day))
    return _finish_fact(_station_measures(day_trips, ["trip_date", "start_station_id"]))


def fact_trips_all_days(trips: DataFrame) -> DataFrame:
    """``fact_trips_daily`` for every day on which some trip starts."""
    dated = trips.where(F.col("start_date").isNotNull()).withColumn(
        "trip_date", utc_day("start_date")
    )
    return _finish_fact(_station_measures(dated, ["trip_date", "start_station_id"]))


def _station_multiplicity(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("station_id").isNotNull()).groupBy(
        F.col("station_id").alias("_station_id")
    ).agg(F.count(F.lit(1)).alias("_k"))


def _join_station_multiplicity(fact: DataFrame, stations: DataFrame) -> DataFrame:
    k = _station_multiplicity(stations)
    return fact.join(k, fact["start_station_id"] == k["_station_id"], "inner")


def fct_daily_trips(trips: DataFrame, stations: DataFrame, day: str | dt.date) -> DataFrame:
    """Daily fact of one day over trips whose start station is in ``stations``."""
    day_trips = trips_day_slice(trips, day).withColumn("trip_date", date_lit(day))
    measures = _station_measures(day_trips, ["trip_date", "start_station_id"])
    return _finish_fact(_join_station_multiplicity(measures, stations), "_k")


def fct_daily_trips_all_days(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``fct_daily_trips`` for every day with trips."""
    dated = trips.where(F.col("start_date").isNotNull()).withColumn(
        "trip_date", utc_day("start_date")
    )
    measures = _station_measures(dated, ["trip_date", "start_station_id"])
    return _finish_fact(_join_station_multiplicity(measures, stations), "_k")


def fct_daily_by_gender_region(
    trips: DataFrame, stations: DataFrame, day: str | dt.date
) -> DataFrame:
    """Trips of one day with a known gender, counted per station region and gender."""
    per_station = (
        trips_day_slice(trips, day)
        .where(F.col("member_gender").isNotNull())
        .groupBy("start_station_id", "member_gender")
        .agg(F.count("trip_id").alias("_trips"))
    )
    s = stations.select(F.col("station_id"), F.col("region_id"))
    joined = per_station.join(s, per_station["start_station_id"] == s["station_id"], "inner")
    return joined.groupBy("region_id", "member_gender").agg(
        F.sum("_trips").alias("total_trips")
    ).select(date_lit(day).alias("trip_date"), "region_id", "member_gender", "total_trips")


def fct_daily_by_gender_region_all_days(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``fct_daily_by_gender_region`` for every day with trips."""
    per_station = (
        trips.where(F.col("start_date").isNotNull() & F.col("member_gender").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"), "start_station_id", "member_gender")
        .agg(F.count("trip_id").alias("_trips"))
    )
    s = stations.select(F.col("station_id"), F.col("region_id"))
    joined = per_station.join(s, per_station["start_station_id"] == s["station_id"], "inner")
    return joined.groupBy("trip_date", "region_id", "member_gender").agg(
        F.sum("_trips").alias("total_trips")
    )


def fact_with_station(fact: DataFrame, stations_dim: DataFrame) -> DataFrame:
    """Station facts with station and region names from the station dimension."""
    d = stations_dim.select(
        F.col("station_id").alias("_station_id"), "station_name", "region_name", "capacity"
    )
    return fact.join(d, fact["start_station_id"] == d["_station_id"], "inner").select(
        "trip_date",
        "start_station_id",
        "total_trips",
        "sum_duration_sec",
        "avg_duration_sec",
        "station_name",
        "region_name",
        "capacity",
    )


def fact_with_region(gender_fact: DataFrame, regions_dim: DataFrame) -> DataFrame:
    """Gender and region counts with the region's name attached."""
    d = regions_dim.select(F.col("region_id").alias("_region_id"), F.col("name").alias("region_name"))
    return gender_fact.join(d, gender_fact["region_id"] == d["_region_id"], "inner").select(
        "trip_date", "region_id", "region_name", "member_gender", "total_trips"
    )


def only_day(df: DataFrame, day: str | dt.date, column: str = "trip_date") -> DataFrame:
    return df.where(F.col(column) == F.lit(as_date(day)))
