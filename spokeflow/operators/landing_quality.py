"""Quality of landed trip files: rows that landed in a later day's folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import utc_day
from spokeflow.functions.records import parse_delimited, with_record
from spokeflow.schemas import TRIP_SCHEMA

DAY_FOLDER = r"dt=(\d{4}-\d{2}-\d{2})"


def late_landed_trips(lines: DataFrame) -> DataFrame:
    """Good trip lines whose start day is earlier than the day folder they landed in.

    A daily load of one landing folder would miss these trips for their own
    day; ``days_late`` tells how far back a reload has to reach.
    """
    typed, reason = parse_delimited(F.col("value"), TRIP_SCHEMA, record=F.col("_record"))
    parsed = with_record(lines, "value", TRIP_SCHEMA).select("file_name", "line_no", reason.alias("_reason"), *typed)
    landed = F.to_date(F.regexp_extract("file_name", DAY_FOLDER, 1))
    dated = parsed.where(F.col("_reason").isNull()).select(
        "file_name",
        "line_no",
        "trip_id",
        utc_day("start_date").alias("start_day"),
        F.when(F.col("file_name").rlike(DAY_FOLDER), landed).alias("landed_day"),
    )
    return dated.where(F.col("start_day") < F.col("landed_day")).withColumn(
        "days_late", F.datediff("landed_day", "start_day")
    )
