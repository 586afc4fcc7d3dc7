"""Small hand-made bike-share rows for tests (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from spokeflow.schemas import REGION_SCHEMA, STATION_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def regions(spark):
    return spark.createDataFrame([("1", "North"), ("2", "South"), ("3", "Empty")], REGION_SCHEMA)


def stations(spark):
    rows = [
        ("10", "Ten", "1", 5),
        ("11", "Eleven", "2", 7),
        ("11", "Eleven bis", "2", 7),
        ("12", "Twelve", None, 3),
        ("13", "Thirteen", "", 4),
        ("14", "Fourteen", " 1", None),
    ]
    return spark.createDataFrame(rows, STATION_SCHEMA)


def trips(spark, rows=None):
    """Trips given as (trip_id, duration, start text, station id, gender)."""
    rows = rows or [
        ("a", 100, "2025-06-01 10:00:00", "10", "Female"),
        ("b", 200, "2025-06-02 00:00:00", "10", "Male"),
        ("c", None, "2025-06-02 23:59:59.999999", "11", "Female"),
        ("d", 300, "2025-06-02 12:00:00", "11", None),
        ("d", 300, "2025-06-02 12:00:00", "11", None),
        ("e", 50, "2025-06-02 08:00:00", "99", "female"),
        ("f", 70, "2025-06-03 00:00:00", "12", "Other"),
        ("g", 10, None, "10", "Male"),
    ]
    base = spark.createDataFrame(
        [(t, d, ts(s) if s else None, st, g) for t, d, s, st, g in rows],
        "trip_id string, duration_sec bigint, start_date timestamp, start_station_id string, member_gender string",
    )
    for f in TRIP_SCHEMA.fields:
        if f.name not in base.columns:
            base = base.withColumn(f.name, F.lit(None).cast(f.dataType))
    return base.select(*TRIP_COLUMNS)
