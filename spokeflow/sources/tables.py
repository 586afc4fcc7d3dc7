"""Source tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.session import prepare

SOURCE_TABLES = (
    "regions",
    "stations",
    "trips",
    "trip_csv_lines",
    "trip_json_lines",
    "trip_messages",
    "access_log_lines",
    "cereal_lines",
    "day_markers",
)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from a folder of Parquet tables."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
