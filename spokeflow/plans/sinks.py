"""Named queries that write: exports, copies, guarded writes, models and views.

Each call writes into a fresh database or folder below the shared work folder
and returns what was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow import DEFAULT_DAY
from spokeflow.jobs.logs import ARTICLE_COUNT_SCHEMA, read_json_lines, write_json_lines
from spokeflow.functions.dates import as_date
from spokeflow.plans import logs as log_plans
from spokeflow.plans import warehouse as wh
from spokeflow.plans.logs import ARTICLE_COUNT_SQL
from spokeflow.plans.warehouse import (
    DIM_REGIONS_SQL,
    FACT_TRIPS_DAILY_SQL,
    FCT_DAILY_TRIPS_SQL,
    SUM_TOTAL_TRIPS_DAILY_SQL,
    TOP_STATIONS_BY_DURATION_SQL,
)
from spokeflow.schemas import REGION_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from spokeflow.session import checkpoint_root, new_name, new_work_dir
from spokeflow.sources.landing import export_csv, read_csv_export
from spokeflow.sources.tables import read_source
from spokeflow.warehouse import models as sqlmodels
from spokeflow.warehouse import tables
from spokeflow.warehouse.files import land_snapshot


def csv_export(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the trip table as headerless CSV shards and read the folder back."""
    folder = folder or new_work_dir(spark, "trips-export")
    export_csv(read_source(spark, source_dir, "trips").select(*TRIP_COLUMNS), folder)
    return read_csv_export(spark, folder, TRIP_SCHEMA)


def table_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy another dataset's trip table over a target table."""
    public = tables.work_database(spark, "public")
    sqlmodels.register_parquet_tables(spark, public, source_dir, ["trips"])
    raw = tables.work_database(spark, "raw")
    return tables.write_truncate(spark.table(f"{public}.trips"), f"{raw}.trips")


def text_export(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the article counts as one JSON object per line and parse them back."""
    folder = folder or new_work_dir(spark, "article-json")
    write_json_lines(log_plans.article_count(spark, source_dir), folder)
    return read_json_lines(spark, folder, ARTICLE_COUNT_SCHEMA)


def write_create_if_needed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create an absent database and table, then append the region dimension."""
    db = new_name("dwh")
    return tables.write_create_if_needed(
        wh.dim_regions(spark, source_dir), f"{db}.dim_regions", f"{checkpoint_root(spark)}/{db}.db"
    )


def write_truncate(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Replace a table (by default a new one) with the station dimension, staged first."""
    target = target or f"{tables.work_database(spark, 'dwh')}.dim_stations"
    stored = tables.write_truncate(wh.dim_stations(spark, source_dir), target)
    return stored.select("station_id", "station_name", "region_name", "capacity")


def write_append(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Append one day's trips twice to an absent table: every row appears twice."""
    target = f"{tables.work_database(spark, 'raw')}.trips"
    rows = wh.trips_day_slice(spark, source_dir, day)
    tables.write_append(rows, target)
    return tables.write_append(rows, target)


def write_if_empty(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write one day's station facts into an absent table."""
    target = f"{tables.work_database(spark, 'dwh')}.fact_trips_daily"
    return tables.write_if_empty(wh.fact_trips_daily(spark, source_dir, day), target)


def partitioned_replace(
    spark: SparkSession, source_dir: str, days: tuple[str, ...] = ("2025-06-01", DEFAULT_DAY)
) -> DataFrame:
    """Replace a day-partitioned mart once per day: only the last day's row remains."""
    target = f"{tables.work_database(spark, 'dm')}.sum_total_trips_daily"
    stored = None
    for day in days:
        stored = tables.replace_partitioned(wh.sum_total_trips_daily(spark, source_dir, day), target)
    return stored.select("trip_date", "sum_total_trips")


def sql_model(
    spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY, write_mode: str = "truncate"
) -> DataFrame:
    """Run the daily fact model file for a load date and store it with a write mode."""
    raw = tables.work_database(spark, "raw")
    sqlmodels.register_parquet_tables(spark, raw, source_dir, ["trips", "stations"])
    target = f"{tables.work_database(spark, 'dwh')}.fct_daily_trips"
    return sqlmodels.run_sql_model(
        spark,
        sqlmodels.model_text("fct_daily_trips"),
        target,
        {"raw_dataset": raw, "load_date": as_date(day)},
        write_mode,
    )


def mart_view(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Store the fact and dimension, then the top-five station query as a view over them."""
    dwh = tables.work_database(spark, "dwh")
    tables.write_truncate(wh.fct_daily_trips(spark, source_dir, day), f"{dwh}.fct_daily_trips")
    tables.write_truncate(wh.dim_stations(spark, source_dir), f"{dwh}.dim_stations")
    mart = tables.work_database(spark, "dm")
    return sqlmodels.create_top_stations_view(
        spark,
        f"{mart}.top_5_stations_by_longest_duration",
        f"{dwh}.fct_daily_trips",
        f"{dwh}.dim_stations",
        day,
    )


def landing_snapshot(
    spark: SparkSession,
    source_dir: str,
    day: str = DEFAULT_DAY,
    mode: str = "overwrite",
    base: str | None = None,
) -> DataFrame:
    """Land the regions in the day's dated folder of a lake path and read it back."""
    base = base or new_work_dir(spark, "lake-regions")
    regions = read_source(spark, source_dir, "regions").select(*REGION_SCHEMA.fieldNames())
    return land_snapshot(regions, base, day, mode)


# Plain-SQL statements of what the sink queries read back, for DuckDB over the
# source tables (default day 2025-06-02).
CSV_EXPORT_SQL = "SELECT * FROM trips"

TABLE_COPY_SQL = "SELECT * FROM trips"

TEXT_EXPORT_SQL = ARTICLE_COUNT_SQL

WRITE_CREATE_IF_NEEDED_SQL = DIM_REGIONS_SQL

WRITE_APPEND_SQL = """
SELECT t.* FROM trips t, (VALUES (1), (2)) AS copies(n)
WHERE CAST(timezone('UTC', t.start_date) AS DATE) = DATE '2025-06-02'
"""

WRITE_IF_EMPTY_SQL = FACT_TRIPS_DAILY_SQL

PARTITIONED_REPLACE_SQL = SUM_TOTAL_TRIPS_DAILY_SQL

SQL_MODEL_SQL = FCT_DAILY_TRIPS_SQL

MART_VIEW_SQL = TOP_STATIONS_BY_DURATION_SQL

LANDING_SNAPSHOT_SQL = DIM_REGIONS_SQL
