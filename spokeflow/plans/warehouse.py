"""The warehouse's dimensions, daily facts and marts as named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow import DEFAULT_DAY
from spokeflow.operators import balance, filters, landing_quality, marts, models, movements, quality
from spokeflow.sources.tables import read_source


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def dim_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.dim_regions(_t(spark, source_dir, "regions"))


def dim_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.dim_stations(_t(spark, source_dir, "stations"), _t(spark, source_dir, "regions"))


def dim_stations_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.dim_stations_nested(
        _t(spark, source_dir, "regions"), _t(spark, source_dir, "stations")
    )


def trips_day_slice(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return models.trips_day_slice(_t(spark, source_dir, "trips"), day)


def trips_with_station(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return models.trips_with_station(
        _t(spark, source_dir, "trips"), _t(spark, source_dir, "stations"), day
    )


def job_station_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and bikes needed at midnight for every station and day."""
    return balance.station_balance(_t(spark, source_dir, "trips"))


def job_station_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, trips the other way and median duration of every pair of stations."""
    return movements.station_routes(_t(spark, source_dir, "trips"))


def job_bike_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes taken from and brought to stations between rides."""
    return movements.bike_moves(_t(spark, source_dir, "trips"))


def job_departure_forecast(spark: SparkSession, source_dir: str, first_day: str = "2025-07-25") -> DataFrame:
    """Expected departures of every station in the week from ``first_day``."""
    return movements.departure_forecast(_t(spark, source_dir, "trips"), first_day)


def fact_trips_daily(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return models.fact_trips_daily(_t(spark, source_dir, "trips"), day)


def fct_daily_trips(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return models.fct_daily_trips(
        _t(spark, source_dir, "trips"), _t(spark, source_dir, "stations"), day
    )


def fct_daily_by_gender_region(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    return models.fct_daily_by_gender_region(
        _t(spark, source_dir, "trips"), _t(spark, source_dir, "stations"), day
    )


def fact_with_station(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return models.fact_with_station(
        fct_daily_trips(spark, source_dir, day), dim_stations(spark, source_dir)
    )


def fact_with_region(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return models.fact_with_region(
        fct_daily_by_gender_region(spark, source_dir, day), dim_regions(spark, source_dir)
    )


def stations_with_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose region id is neither NULL nor empty."""
    return filters.non_empty(_t(spark, source_dir, "stations"), "region_id")


def trips_with_gender(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Trips of one day with a known member gender."""
    return filters.on_day_not_null(_t(spark, source_dir, "trips"), day, "member_gender")


def female_region_facts(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Gender and region facts of one day for the exact gender 'Female'."""
    return filters.equals_on_day(fact_with_region(spark, source_dir, day), day, "member_gender", "Female")


def late_landed_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed trip lines that sit in a day folder later than their start day."""
    return landing_quality.late_landed_trips(_t(spark, source_dir, "trip_csv_lines"))


def bike_trips_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.bike_trips_daily(models.fact_trips_all_days(_t(spark, source_dir, "trips")))


def daily_avg_trip_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_avg_trip_duration(
        models.fct_daily_trips_all_days(
            _t(spark, source_dir, "trips"), _t(spark, source_dir, "stations")
        )
    )


def sum_total_trips_daily(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return marts.sum_total_trips_daily(fact_trips_daily(spark, source_dir, day), day)


def top_regions_by_capacity(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    return marts.top_regions_by_capacity(_t(spark, source_dir, "stations"), k)


def top_stations_by_duration(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY, k: int = 5
) -> DataFrame:
    return marts.top_stations_by_duration(fact_with_station(spark, source_dir, day), day, k)


def top_regions_by_shortest_duration(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY, k: int = 3
) -> DataFrame:
    return marts.top_regions_by_shortest_duration(fact_with_station(spark, source_dir, day), day, k)


def top_regions_female_riders(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY, k: int = 3
) -> DataFrame:
    return marts.top_regions_female_riders(fact_with_region(spark, source_dir, day), day, k)


def stations_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.row_count(_t(spark, source_dir, "stations"))


def loaded_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.loaded_dates(_t(spark, source_dir, "trips"))


def duplicate_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_trip_ids(_t(spark, source_dir, "trips"))


def duplicate_station_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_station_ids(_t(spark, source_dir, "stations"))


# Plain-SQL statements of the same queries for the default day, written for
# DuckDB over views named like the source tables.  Instants are UTC.
_DAY = "DATE '2025-06-02'"
_TRIP_DAY = "CAST(timezone('UTC', start_date) AS DATE)"

DIM_REGIONS_SQL = "SELECT CAST(region_id AS VARCHAR) AS region_id, name FROM regions"

DIM_STATIONS_SQL = """
SELECT s.station_id, s.name AS station_name, r.name AS region_name, s.capacity
FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)
"""


TRIPS_DAY_SLICE_SQL = f"SELECT * FROM trips WHERE {_TRIP_DAY} = {_DAY}"


TRIPS_WITH_STATION_SQL = f"""
SELECT t.trip_id, t.start_date, t.start_station_id, t.duration_sec, t.member_gender,
       s.name AS station_name, s.region_id, s.capacity
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE CAST(timezone('UTC', t.start_date) AS DATE) = {_DAY}
"""

FACT_TRIPS_DAILY_SQL = f"""
SELECT {_DAY} AS trip_date, start_station_id, COUNT(trip_id) AS total_trips,
       CAST(SUM(duration_sec) AS BIGINT) AS sum_duration_sec, AVG(duration_sec) AS avg_duration_sec
FROM trips WHERE {_TRIP_DAY} = {_DAY}
GROUP BY start_station_id
"""

FCT_DAILY_TRIPS_SQL = f"""
SELECT {_DAY} AS trip_date, t.start_station_id, COUNT(t.trip_id) AS total_trips,
       CAST(SUM(t.duration_sec) AS BIGINT) AS sum_duration_sec,
       AVG(t.duration_sec) AS avg_duration_sec
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE CAST(timezone('UTC', t.start_date) AS DATE) = {_DAY}
GROUP BY t.start_station_id
"""

FCT_DAILY_BY_GENDER_REGION_SQL = f"""
SELECT {_DAY} AS trip_date, s.region_id, t.member_gender, COUNT(t.trip_id) AS total_trips
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE CAST(timezone('UTC', t.start_date) AS DATE) = {_DAY} AND t.member_gender IS NOT NULL
GROUP BY s.region_id, t.member_gender
"""

FACT_WITH_STATION_SQL = f"""
WITH fct AS ({FCT_DAILY_TRIPS_SQL}), dim AS ({DIM_STATIONS_SQL})
SELECT f.trip_date, f.start_station_id, f.total_trips, f.sum_duration_sec, f.avg_duration_sec,
       d.station_name, d.region_name, d.capacity
FROM fct f JOIN dim d ON f.start_station_id = d.station_id
"""

FACT_WITH_REGION_SQL = f"""
WITH g AS ({FCT_DAILY_BY_GENDER_REGION_SQL})
SELECT g.trip_date, g.region_id, r.name AS region_name, g.member_gender, g.total_trips
FROM g JOIN regions r ON g.region_id = CAST(r.region_id AS VARCHAR)
"""

BIKE_TRIPS_DAILY_SQL = f"""
SELECT {_TRIP_DAY} AS trip_date, COUNT(trip_id) AS total_trips_daily
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

DAILY_AVG_TRIP_DURATION_SQL = """
WITH fct AS (
  SELECT CAST(timezone('UTC', t.start_date) AS DATE) AS trip_date, t.start_station_id,
         AVG(t.duration_sec) AS avg_duration_sec
  FROM trips t JOIN stations s ON t.start_station_id = s.station_id
  WHERE t.start_date IS NOT NULL
  GROUP BY 1, 2)
SELECT trip_date, CAST(ROUND(AVG(avg_duration_sec)) AS DOUBLE) AS daily_average_duration_sec
FROM fct GROUP BY trip_date
"""

SUM_TOTAL_TRIPS_DAILY_SQL = f"""
SELECT {_DAY} AS trip_date, COUNT(trip_id) AS sum_total_trips
FROM trips WHERE {_TRIP_DAY} = {_DAY}
HAVING COUNT(*) > 0
"""

TOP_REGIONS_BY_CAPACITY_SQL = """
SELECT region_id, CAST(SUM(capacity) AS BIGINT) AS total_capacity
FROM stations WHERE region_id <> ''
GROUP BY region_id
ORDER BY total_capacity DESC NULLS LAST, region_id
LIMIT 2
"""

TOP_STATIONS_BY_DURATION_SQL = f"""
WITH fs AS ({FACT_WITH_STATION_SQL})
SELECT trip_date, station_name, sum_duration_sec FROM fs
ORDER BY sum_duration_sec DESC NULLS LAST, station_name NULLS FIRST, start_station_id NULLS FIRST
LIMIT 5
"""

TOP_REGIONS_BY_SHORTEST_DURATION_SQL = f"""
WITH fs AS ({FACT_WITH_STATION_SQL})
SELECT {_DAY} AS trip_date, region_name,
       CAST(SUM(sum_duration_sec) AS BIGINT) AS total_sum_duration_sec
FROM fs GROUP BY region_name
ORDER BY total_sum_duration_sec ASC NULLS FIRST, region_name NULLS FIRST
LIMIT 3
"""

TOP_REGIONS_FEMALE_RIDERS_SQL = f"""
WITH fr AS ({FACT_WITH_REGION_SQL})
SELECT region_name, total_trips FROM fr WHERE member_gender = 'Female'
ORDER BY total_trips DESC NULLS LAST, region_name NULLS FIRST, region_id NULLS FIRST
LIMIT 3
"""

STATIONS_COUNT_SQL = "SELECT COUNT(*) AS count FROM stations"

LOADED_DATES_SQL = f"SELECT DISTINCT {_TRIP_DAY} AS date FROM trips"

DUPLICATE_TRIP_IDS_SQL = """
SELECT COUNT(*) AS cnt_trip_id, trip_id FROM trips GROUP BY trip_id HAVING COUNT(*) > 1
"""

DUPLICATE_STATION_IDS_SQL = """
SELECT station_id, COUNT(*) AS cnt_station FROM stations GROUP BY station_id HAVING COUNT(*) > 1
"""


STATIONS_WITH_REGION_SQL = "SELECT * FROM stations WHERE region_id <> ''"

TRIPS_WITH_GENDER_SQL = f"SELECT * FROM trips WHERE {_TRIP_DAY} = {_DAY} AND member_gender IS NOT NULL"

FEMALE_REGION_FACTS_SQL = f"SELECT * FROM ({FACT_WITH_REGION_SQL}) WHERE member_gender = 'Female'"

JOB_STATION_BALANCE_SQL = """
WITH events AS (
  SELECT start_station_id AS station_id, start_date AS moment, 1 AS taken FROM trips
  UNION ALL SELECT end_station_id, end_date, -1 FROM trips),
running AS (
  SELECT CAST(timezone('UTC', moment) AS DATE) AS trip_date, station_id, taken,
         SUM(taken) OVER (PARTITION BY station_id, CAST(timezone('UTC', moment) AS DATE)
                          ORDER BY moment RANGE UNBOUNDED PRECEDING) AS lead
  FROM events WHERE station_id IS NOT NULL AND moment IS NOT NULL)
SELECT trip_date, station_id, COUNT(*) FILTER (taken > 0) AS departures, COUNT(*) FILTER (taken < 0) AS arrivals,
       CAST(GREATEST(MAX(lead), 0) AS BIGINT) AS bikes_needed
FROM running GROUP BY 1, 2
"""

JOB_STATION_ROUTES_SQL = """
WITH unique_trips AS (SELECT DISTINCT ON (trip_id) * FROM trips),
routes AS (
  SELECT start_station_id, end_station_id, COUNT(*) AS total_trips, CAST(quantile_cont(duration_sec, 0.5) AS DOUBLE) AS median
  FROM unique_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
SELECT a.start_station_id, a.end_station_id, a.total_trips, COALESCE(b.total_trips, 0) AS opposite_trips, a.median
FROM routes a LEFT JOIN routes b ON a.start_station_id = b.end_station_id AND a.end_station_id = b.start_station_id
"""

JOB_BIKE_MOVES_SQL = """
WITH rides AS (
  SELECT *, LAG(end_station_id) OVER (PARTITION BY bike_number ORDER BY start_date, trip_id) AS parked_at
  FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE bike_number IS NOT NULL AND start_date IS NOT NULL),
moves AS (SELECT CAST(timezone('UTC', start_date) AS DATE) AS day, * FROM rides WHERE parked_at <> start_station_id)
SELECT day, station_id, SUM(taken)::BIGINT, SUM(brought)::BIGINT
FROM (SELECT day, parked_at AS station_id, 1 AS taken, 0 AS brought FROM moves
      UNION ALL SELECT day, start_station_id, 0, 1 FROM moves) GROUP BY 1, 2
"""
