"""Jobs that put the raw trips in order: landed folders, merged formats and repeated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.dates import utc_day
from spokeflow.operators.models import fact_trips_all_days
from spokeflow.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from spokeflow.sources.landing import load_csv, parse_csv_files, staged_rejects
from spokeflow.sources.text import relative_name
from spokeflow.warehouse import tables

REQUIRED = ("trip_id",)
DAY, SOURCE = "start_day", "landed_folder"


def load_landed_folders(
    spark: SparkSession, base: str, raw_table: str, fact_table: str, quarantine: str, folders: list[str] | None = None
) -> DataFrame:
    """Load landed trip folders and rebuild the facts of every day they touch; returns all facts.

    ``folders`` are names below ``base``, by default all.  A folder is one delivery, but
    its trips may have started on other days.  Raw trips and the quarantine keep what
    each folder brought apart, so a folder that is loaded again replaces only that, and
    folders may come in any order.  Trips without a start are kept without a day.
    """
    paths = [f"{base.rstrip('/')}/{name}" for name in folders] if folders else base
    staged = parse_csv_files(spark, paths, required=REQUIRED)
    source = lambda name: F.regexp_replace(name, "/[^/]*$", "").alias(SOURCE)
    landed = folders or [row[0] for row in staged.select(source(relative_name(F.col("_path"), base))).distinct().collect()]

    good = staged.where(F.col("_reason").isNull()).select(
        *TRIP_COLUMNS, utc_day("start_date").alias(DAY), source(relative_name(F.col("_path"), base))
    )
    touched = tables.replace_partitions(good, raw_table, [DAY, SOURCE], lambda key: key[1] in landed)
    rejects = staged_rejects(staged, base)
    tables.replace_partitions(rejects.select("*", source("file_name")), quarantine, [SOURCE], lambda key: key[0] in landed)

    days = sorted({day for day, _ in touched if day is not None})
    trips = spark.table(raw_table).where(F.col(DAY).isin([F.lit(day).cast("date") for day in days]))
    tables.replace_partitions(fact_trips_all_days(trips), fact_table, ["trip_date"], lambda key: key[0] in days)
    return spark.table(fact_table)


def merge_trip_formats(spark: SparkSession, csv_folder: str, raw_table: str, quarantine: str) -> DataFrame:
    """Add landed CSV trips to a raw table that lacks some trip columns, and give it all of them.

    Rows already there get NULL in the columns they lack.  Bad lines go to the
    quarantine.  A failure leaves the table with its rows and columns.
    """
    new = load_csv(spark, csv_folder, None, TRIP_SCHEMA, required=REQUIRED, quarantine=quarantine).good
    old = spark.table(raw_table)
    value = lambda field: F.col(field.name) if field.name in old.columns else F.lit(None)
    known = old.select(*[value(field).cast(field.dataType).alias(field.name) for field in TRIP_SCHEMA.fields])
    return tables.write_truncate(known.unionByName(new), raw_table)


def remove_repeated_trips(spark: SparkSession, raw_table: str, fact_table: str) -> tuple[DataFrame, int]:
    """Keep one raw trip per trip id and rebuild all facts from them; returns the facts and the rows removed.

    Rows with the same id are copies of one trip; rows without an id all stay.  The
    facts change after the raw trips, so a run that fails between them leaves facts that
    the next run mends.
    """
    trips = spark.table(raw_table)
    before = trips.count()
    named = trips.where("trip_id is not null").dropDuplicates(["trip_id"])
    kept = tables.write_truncate(named.unionByName(trips.where("trip_id is null")), raw_table)
    facts = tables.write_truncate(fact_trips_all_days(kept), fact_table, ["trip_date"])
    return facts, before - kept.count()
