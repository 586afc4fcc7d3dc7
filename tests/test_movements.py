"""Movement marts and site visits against their SQL statements, and the forecast against what came."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spokeflow.operators.movements import departure_forecast, station_routes
from spokeflow.plans import jobs, warehouse
from spokeflow.sources.tables import read_source
from tests.oracle import assert_same
from tests.test_plans import plan

QUERIES = {
    "balance": (warehouse.job_station_balance, warehouse.JOB_STATION_BALANCE_SQL),
    "routes": (warehouse.job_station_routes, warehouse.JOB_STATION_ROUTES_SQL),
    "moves": (warehouse.job_bike_moves, warehouse.JOB_BIKE_MOVES_SQL),
    "master": (jobs.job_station_master, jobs.JOB_STATION_MASTER_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_marts_equal_their_sql(spark, data_dir, name, tables):
    query, sql = QUERIES[name]
    folder = f"{data_dir}/{tables}"
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert_same(query(spark, folder), folder, sql)


def test_routes_sum_up_the_trips_once_for_both_directions(spark):
    rows = [
        ("1", "a", "b", 10), ("1", "a", "b", 10), ("2", "a", "b", 20), ("3", "b", "a", 5), ("4", "a", "a", None),
        (None, "a", "a", 7), (None, "a", "a", 7), ("5", None, "a", 1), ("6", "a", None, 1), ("7", "c", "", None),
    ]
    trips = spark.createDataFrame(rows, "trip_id string, start_station_id string, end_station_id string, duration_sec long")
    routes = station_routes(trips)
    assert set(map(tuple, routes.collect())) == {("a", "b", 2, 1, 15.0), ("b", "a", 1, 2, 5.0), ("a", "a", 3, 3, 7.0), ("c", "", 1, 0, None)}
    assert plan(station_routes(trips)).count("hashpartitioning(trip_id#") == 1
    assert station_routes(trips.limit(0)).collect() == []


def test_the_forecast_beats_last_week_and_reads_no_later_trips(spark, data_dir):
    trips, first = read_source(spark, f"{data_dir}/sf0.1", "trips"), dt.date(2025, 7, 25)
    forecast = {(r.trip_date, r.start_station_id): r.expected_departures for r in departure_forecast(trips, first).collect()}
    counts = trips.groupBy(F.to_date("start_date").alias("day"), "start_station_id").agg(F.count("trip_id").alias("n")).collect()
    actual = {(row.day, row.start_station_id): row.n for row in counts}
    week = dt.timedelta(days=7)
    error = sum(abs(expected - actual.get(key, 0)) for key, expected in forecast.items())
    repeated = sum(abs(actual.get((day - week, station), 0) - actual.get((day, station), 0)) for day, station in forecast)
    assert error < repeated and min(forecast.values()) >= 0
    past = trips.where(F.col("start_date") < F.lit(dt.datetime(2025, 7, 25, tzinfo=dt.timezone.utc)))
    assert {(r.trip_date, r.start_station_id): r.expected_departures for r in departure_forecast(past, first).collect()} == forecast
    assert departure_forecast(trips.limit(0), first).collect() == []
