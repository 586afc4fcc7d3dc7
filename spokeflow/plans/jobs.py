"""Named queries for quality gates and the gated mart over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow import DEFAULT_DAY
from spokeflow.jobs.daily import gated_mart
from spokeflow.jobs.warehouse_build import warehouse_build
from spokeflow.operators import checks
from spokeflow.operators.movements import station_master
from spokeflow.plans import warehouse as wh
from spokeflow.sources.tables import read_source
from spokeflow.warehouse.tables import work_database, write_truncate

# Default expected row counts of the sample warehouse sources.
EXPECTED_RAW_COUNTS = {"regions": 6, "stations": 342, "trips": 4627}


def check_table_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: the station dimension holds at least one row; raises otherwise."""
    return checks.enforce(checks.table_not_empty(wh.dim_stations(spark, source_dir), "dim_stations"))


def check_partition_not_empty(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Gate: the daily fact holds rows for the run day; raises otherwise."""
    fact = wh.fact_trips_daily(spark, source_dir, day)
    return checks.enforce(checks.partition_not_empty(fact, "fact_trips_daily", day))


def check_expected_counts(
    spark: SparkSession, source_dir: str, expected: dict[str, int] | None = None
) -> DataFrame:
    """Row counts of the raw sources next to expected counts; reports only."""
    expected = dict(expected or EXPECTED_RAW_COUNTS)
    sources = {name: read_source(spark, source_dir, name) for name in expected}
    return checks.expected_counts(spark, sources, expected)


def job_gated_mart(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Build the day's trip total mart only when the day's fact load is marked complete."""
    dm = work_database(spark, "dm")
    return gated_mart(
        spark,
        read_source(spark, source_dir, "day_markers"),
        wh.fact_trips_daily(spark, source_dir, day),
        f"{dm}.sum_total_trips_daily",
        f"{dm}.markers",
        day,
    )


def job_station_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the station dimension by one row per station that the stations or trips name."""
    sources = [read_source(spark, source_dir, name) for name in ("stations", "trips", "regions")]
    return write_truncate(station_master(*sources), f"{work_database(spark, 'dwh')}.dim_stations")


def job_warehouse_build(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Load the raw tables, build dimensions and every day's facts, and store the marts."""
    return warehouse_build(
        read_source(spark, source_dir, "regions"),
        read_source(spark, source_dir, "stations"),
        read_source(spark, source_dir, "trips"),
        work_database(spark, "raw"),
        work_database(spark, "dwh"),
        work_database(spark, "dm"),
        day=day,
    )


CHECK_EXPECTED_COUNTS_SQL = """
SELECT table_name, expected, observed, expected = observed AS passed FROM (
  SELECT 'regions' AS table_name, CAST(6 AS BIGINT) AS expected, (SELECT COUNT(*) FROM regions) AS observed
  UNION ALL SELECT 'stations', 342, (SELECT COUNT(*) FROM stations)
  UNION ALL SELECT 'trips', 4627, (SELECT COUNT(*) FROM trips))
"""

CHECK_TABLE_NOT_EMPTY_SQL = """
SELECT 'dim_stations' AS "check", COUNT(*) AS observed, COUNT(*) > 0 AS passed
FROM stations s JOIN regions r ON s.region_id = r.region_id
"""

CHECK_PARTITION_NOT_EMPTY_SQL = """
SELECT 'fact_trips_daily' AS "check", DATE '2025-06-02' AS day, COUNT(*) AS observed,
       COUNT(*) > 0 AS passed
FROM (SELECT DISTINCT start_station_id FROM trips
      WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2025-06-02')
"""

JOB_GATED_MART_SQL = """
SELECT DATE '2025-06-02' AS trip_date, COUNT(trip_id) AS sum_total_trips
FROM trips WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2025-06-02'
HAVING COUNT(*) > 0 AND EXISTS (
  SELECT 1 FROM day_markers WHERE dataset = 'dwh_bikesharing'
  AND table_name = 'fact_trips_daily' AND day = DATE '2025-06-02')
"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS object_name, COUNT(*) AS row_count FROM ({sql})"


JOB_WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    [
        _count("regions", "SELECT * FROM regions"),
        _count("stations", "SELECT * FROM stations"),
        _count("trips", "SELECT * FROM trips"),
        _count("dim_regions", wh.DIM_REGIONS_SQL),
        _count("dim_stations", wh.DIM_STATIONS_SQL),
        _count(
            "dim_stations_nested",
            "SELECT DISTINCT r.region_id FROM regions r JOIN stations s ON s.region_id = r.region_id",
        ),
        _count(
            "fct_daily_trips",
            "SELECT DISTINCT CAST(timezone('UTC', t.start_date) AS DATE), t.start_station_id "
            "FROM trips t JOIN stations s ON t.start_station_id = s.station_id "
            "WHERE t.start_date IS NOT NULL",
        ),
        _count(
            "fct_daily_by_gender_region",
            "SELECT DISTINCT CAST(timezone('UTC', t.start_date) AS DATE), s.region_id, t.member_gender "
            "FROM trips t JOIN stations s ON t.start_station_id = s.station_id "
            "WHERE t.start_date IS NOT NULL AND t.member_gender IS NOT NULL",
        ),
        _count("bike_trips_daily", wh.BIKE_TRIPS_DAILY_SQL),
        _count("daily_avg_trip_duration", wh.DAILY_AVG_TRIP_DURATION_SQL),
        _count("top_regions_by_capacity", wh.TOP_REGIONS_BY_CAPACITY_SQL),
        _count("top_stations_by_duration", wh.TOP_STATIONS_BY_DURATION_SQL),
        _count("top_regions_by_shortest_duration", wh.TOP_REGIONS_BY_SHORTEST_DURATION_SQL),
        _count("top_regions_female_riders", wh.TOP_REGIONS_FEMALE_RIDERS_SQL),
    ]
)

JOB_STATION_MASTER_SQL = """
WITH listed AS (
  SELECT DISTINCT ON (station_id) * FROM stations WHERE station_id IS NOT NULL
  ORDER BY station_id, name NULLS FIRST, region_id NULLS FIRST, capacity NULLS FIRST),
sides AS (
  SELECT start_station_id AS id, start_station_name AS name, start_date AS moment FROM trips
  UNION ALL SELECT end_station_id, end_station_name, end_date FROM trips),
named AS (
  SELECT DISTINCT ON (id) id, name FROM sides WHERE id IS NOT NULL
  ORDER BY id, name IS NULL, moment DESC NULLS LAST, name DESC),
merged AS (
  SELECT COALESCE(station_id, id) AS station_id, CASE WHEN station_id IS NULL THEN n.name ELSE l.name END AS station_name,
         region_id, capacity, station_id IS NOT NULL AS listed
  FROM listed l FULL JOIN named n ON station_id = id)
SELECT m.station_id, station_name, m.region_id, r.name AS region_name, capacity, listed
FROM merged m LEFT JOIN regions r ON m.region_id = r.region_id
"""
