"""Schemas of the bike-share sources, landing files, messages and outputs."""

from __future__ import annotations

import json

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 21 trip columns in the order the public trip source delivers them.
TRIP_FIELDS = [
    ("trip_id", "STRING"),
    ("duration_sec", "INTEGER"),
    ("start_date", "TIMESTAMP"),
    ("start_station_name", "STRING"),
    ("start_station_id", "STRING"),
    ("end_date", "TIMESTAMP"),
    ("end_station_name", "STRING"),
    ("end_station_id", "STRING"),
    ("bike_number", "INTEGER"),
    ("zip_code", "STRING"),
    ("subscriber_type", "STRING"),
    ("c_subscription_type", "STRING"),
    ("start_station_latitude", "STRING"),
    ("start_station_longitude", "FLOAT"),
    ("end_station_latitude", "FLOAT"),
    ("end_station_longitude", "FLOAT"),
    ("member_birth_year", "INTEGER"),
    ("member_gender", "STRING"),
    ("bike_share_for_all_trip", "STRING"),
    ("start_station_geom", "GEOGRAPHY"),
    ("end_station_geom", "GEOGRAPHY"),
]

# Warehouse field types and the Spark types that hold them.  GEOGRAPHY is kept
# as its WKT text.
WAREHOUSE_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "GEOGRAPHY": StringType(),
    "BYTES": BinaryType(),
}

TRIP_SCHEMA = StructType(
    [StructField(name, WAREHOUSE_TYPES[kind], True) for name, kind in TRIP_FIELDS]
)
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

# Trips as the newline-delimited JSON landing files carry them.
TRIP_JSON_COLUMNS = [
    "trip_id",
    "duration_sec",
    "start_date",
    "start_station_name",
    "start_station_id",
    "end_date",
    "end_station_name",
    "end_station_id",
    "member_gender",
]
TRIP_JSON_SCHEMA = StructType([TRIP_SCHEMA[c] for c in TRIP_JSON_COLUMNS])

REGION_SCHEMA = StructType(
    [StructField("region_id", StringType(), True), StructField("name", StringType(), True)]
)

STATION_SCHEMA = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("name", StringType(), True),
        StructField("region_id", StringType(), True),
        StructField("capacity", LongType(), True),
    ]
)

# A trip message after parsing; ids arrive as JSON numbers and are kept as text.
MESSAGE_FIELDS_SCHEMA = StructType(
    [
        StructField("trip_id", StringType(), True),
        StructField("start_date", StringType(), True),
        StructField("start_station_id", StringType(), True),
        StructField("bike_number", StringType(), True),
        StructField("duration_sec", LongType(), True),
    ]
)

# The topic as stored: one row per delivered message.
TOPIC_SCHEMA = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("message_id", StringType(), True),
        StructField("publish_time", TimestampType(), True),
        StructField("value", BinaryType(), True),
    ]
)

FACT_SCHEMA_DDL = (
    "trip_date date, start_station_id string, total_trips bigint, "
    "sum_duration_sec bigint, avg_duration_sec double"
)


def trip_schema_document(required: tuple[str, ...] = ("trip_id",)) -> str:
    """The trip schema as a JSON list of ``{name, type, mode}`` fields."""
    return json.dumps(
        [
            {"name": name, "type": kind, "mode": "REQUIRED" if name in required else "NULLABLE"}
            for name, kind in TRIP_FIELDS
        ],
        indent=2,
    )


def schema_from_document(text: str) -> tuple[StructType, list[str]]:
    """Turn a JSON field list into a Spark schema and its REQUIRED column names."""
    fields, required = [], []
    for entry in json.loads(text):
        kind = entry.get("type", "STRING").upper()
        if kind not in WAREHOUSE_TYPES:
            raise ValueError(f"unsupported field type {kind!r} for {entry['name']!r}")
        fields.append(StructField(entry["name"], WAREHOUSE_TYPES[kind], True))
        if entry.get("mode", "NULLABLE").upper() == "REQUIRED":
            required.append(entry["name"])
    return StructType(fields), required
