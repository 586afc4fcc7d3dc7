"""Command line for scheduled runs, e.g. with spark-submit.

    python -m spokeflow daily --sources DIR --lake DIR --day 2025-06-02
    python -m spokeflow backfill --sources DIR --lake DIR --start 2025-06-01 --end 2025-06-07
    python -m spokeflow log-counts --logs DIR --output DIR
    python -m spokeflow query top_stations_by_duration --sources DIR

Sources are folders of Parquet tables (regions, stations, trips); the station
source can instead be a JDBC table with --stations-jdbc-url.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from spokeflow import DEFAULT_DAY
from spokeflow.jobs import daily
from spokeflow.jobs.logs import log_article_count
from spokeflow.plans import jobs as job_plans
from spokeflow.plans import logs as log_plans
from spokeflow.plans import warehouse as warehouse_plans
from spokeflow.session import build_session
from spokeflow.sources import jdbc
from spokeflow.sources.tables import read_source

NAMED_QUERIES = {
    **{
        name: getattr(warehouse_plans, name)
        for name in (
            "dim_regions", "dim_stations", "dim_stations_nested", "trips_day_slice",
            "trips_with_station", "fact_trips_daily", "fct_daily_trips", "fct_daily_by_gender_region",
            "fact_with_station", "fact_with_region", "bike_trips_daily", "daily_avg_trip_duration",
            "sum_total_trips_daily", "top_regions_by_capacity", "top_stations_by_duration",
            "top_regions_by_shortest_duration", "top_regions_female_riders", "stations_count",
            "loaded_dates", "duplicate_trip_ids", "duplicate_station_ids", "late_landed_trips",
        )
    },
    **{name: getattr(log_plans, name) for name in ("log_fields", "article_count", "fixed_size_sample")},
    **{name: getattr(job_plans, name) for name in ("check_table_not_empty", "check_expected_counts")},
}


def _warehouse(spark: SparkSession, args) -> daily.Warehouse:
    if args.stations_jdbc_url:
        stations = jdbc.read_stations(spark, args.stations_jdbc_url, args.stations_jdbc_table)
    else:
        stations = read_source(spark, args.sources, "stations")
    return daily.Warehouse(
        regions=read_source(spark, args.sources, "regions"),
        stations=stations,
        trips=read_source(spark, args.sources, "trips"),
        lake=args.lake,
        raw=args.raw,
        dwh=args.dwh,
        dm=args.dm,
    )


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spokeflow")
    sub = p.add_subparsers(dest="command", required=True)

    def warehouse_args(sp):
        sp.add_argument("--sources", required=True)
        sp.add_argument("--lake", required=True)
        sp.add_argument("--raw", default="raw_bikesharing")
        sp.add_argument("--dwh", default="dwh_bikesharing")
        sp.add_argument("--dm", default="dm_bikesharing")
        sp.add_argument("--stations-jdbc-url")
        sp.add_argument("--stations-jdbc-table", default="stations")

    d = sub.add_parser("daily", help="idempotent daily load")
    warehouse_args(d)
    d.add_argument("--day", default=DEFAULT_DAY)
    d.add_argument("--append", action="store_true", help="append instead of replacing the day")

    b = sub.add_parser("backfill", help="idempotent load of a date range")
    warehouse_args(b)
    b.add_argument("--start", required=True)
    b.add_argument("--end", required=True)

    lg = sub.add_parser("log-counts", help="article hit counts from log files")
    lg.add_argument("--logs", required=True)
    lg.add_argument("--pattern", default="*.log")
    lg.add_argument("--output")
    lg.add_argument("--table")

    q = sub.add_parser("query", help="show a named query over a source folder")
    q.add_argument("name", choices=sorted(NAMED_QUERIES))
    q.add_argument("--sources", required=True)
    q.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or build_session("spokeflow")
    if args.command == "daily":
        wh = _warehouse(spark, args)
        out = daily.daily_append(wh, args.day) if args.append else daily.daily_idempotent(wh, args.day)
    elif args.command == "backfill":
        out = daily.backfill(_warehouse(spark, args), args.start, args.end)
    elif args.command == "log-counts":
        out = log_article_count(spark, args.logs, args.pattern, args.output, args.table)
    else:
        out = NAMED_QUERIES[args.name](spark, args.sources)
        out.show(args.rows, truncate=False)
        return 0
    print(f"{args.command}: {out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
