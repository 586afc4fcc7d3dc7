"""The full warehouse build: raw tables, dimensions, daily facts and mart views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow import DEFAULT_DAY
from spokeflow.functions.dates import as_date
from spokeflow.jobs.daily import in_parallel
from spokeflow.operators import checks, models
from spokeflow.warehouse import tables
from spokeflow.warehouse.models import create_top_stations_view, create_view


def _only_days(df: DataFrame, days: list[dt.date] | None) -> DataFrame:
    return df if days is None else df.where(F.col("trip_date").isin(days))


def warehouse_build(
    regions: DataFrame,
    stations: DataFrame,
    trips: DataFrame,
    raw: str,
    dwh: str,
    dm: str,
    days: list[str | dt.date] | None = None,
    day: str | dt.date = DEFAULT_DAY,
) -> DataFrame:
    """Load raw tables, build dimensions and daily facts, and store the marts as views.

    ``days`` limits the facts (default: every day with trips); the day-bound
    marts use ``day``.  Returns one row per written object with its row count.
    """
    spark = trips.sparkSession
    for db in (raw, dwh, dm):
        tables.ensure_database(spark, db)
    fact_days = None if days is None else [as_date(d) for d in days]
    d = as_date(day).isoformat()

    written: dict[str, DataFrame] = {}
    sources = {"regions": regions, "stations": stations, "trips": trips}
    stored = in_parallel(
        *[lambda n=n, df=df: tables.write_truncate(df, f"{raw}.{n}") for n, df in sources.items()]
    )
    written.update(zip(sources, stored))
    source_counts = in_parallel(*[lambda df=df: df.count() for df in sources.values()])
    report = checks.expected_counts(
        spark, {n: written[n] for n in sources}, dict(zip(sources, source_counts))
    )
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise checks.CheckFailed(f"raw row counts differ from their sources: {failed}", report)

    raw_regions, raw_stations, raw_trips = (spark.table(f"{raw}.{n}") for n in sources)
    models_to_write = {
        "dim_regions": (models.dim_regions(raw_regions), f"{dwh}.dim_regions", None),
        "dim_stations": (models.dim_stations(raw_stations, raw_regions), f"{dwh}.dim_stations", None),
        "dim_stations_nested": (
            models.dim_stations_nested(raw_regions, raw_stations),
            f"{dwh}.dim_stations_nested",
            None,
        ),
        "fct_daily_trips": (
            _only_days(models.fct_daily_trips_all_days(raw_trips, raw_stations), fact_days),
            f"{dwh}.fct_daily_trips",
            ["trip_date"],
        ),
        "fct_daily_by_gender_region": (
            _only_days(models.fct_daily_by_gender_region_all_days(raw_trips, raw_stations), fact_days),
            f"{dwh}.fct_daily_by_gender_region",
            ["trip_date"],
        ),
    }
    # Facts of all trips, station or not, which the mart of daily totals reads.
    totals = f"{dwh}.fact_trips_daily"
    _, *stored = in_parallel(
        lambda: tables.write_truncate(models.fact_trips_all_days(raw_trips), totals, ["trip_date"]),
        *[
            lambda df=df, target=target, parts=parts: tables.write_truncate(df, target, parts)
            for df, target, parts in models_to_write.values()
        ],
    )
    written.update(zip(models_to_write, stored))

    fact, dim = f"{dwh}.fct_daily_trips", f"{dwh}.dim_stations"
    written["bike_trips_daily"] = create_view(
        spark, f"{dm}.bike_trips_daily", "bike_trips_daily_view", fact_table=totals
    )
    written["daily_avg_trip_duration"] = create_view(
        spark, f"{dm}.daily_avg_trip_duration", "daily_avg_trip_duration_view", fact_table=fact
    )
    written["top_regions_by_capacity"] = create_view(
        spark, f"{dm}.top_regions_by_capacity", "top_regions_by_capacity_view",
        raw_stations=f"{raw}.stations", k=2,
    )
    written["top_stations_by_duration"] = create_top_stations_view(
        spark, f"{dm}.top_stations_by_duration", fact, dim, d
    )
    written["top_regions_by_shortest_duration"] = create_view(
        spark, f"{dm}.top_regions_by_shortest_duration", "top_regions_by_shortest_duration_view",
        fact_table=fact, dim_table=dim, day=d, k=3,
    )
    written["top_regions_female_riders"] = create_view(
        spark, f"{dm}.top_regions_female_riders", "top_regions_female_riders_view",
        gender_fact_table=f"{dwh}.fct_daily_by_gender_region", regions_dim_table=f"{dwh}.dim_regions",
        day=d, gender="Female", k=3,
    )

    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
        for name, df in written.items()
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
