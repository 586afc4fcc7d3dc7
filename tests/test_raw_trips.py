"""Jobs on raw trips, on landed lines and trips made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spokeflow.jobs import catch_up, raw_trips
from spokeflow.operators.models import fact_trips_all_days
from spokeflow.schemas import TRIP_COLUMNS
from spokeflow.sources import landing
from spokeflow.warehouse import tables
from tests.helpers import trips

D1, D2 = "2025-06-01", "2025-06-02"


@pytest.fixture()
def db(spark):
    return tables.work_database(spark, "t")


def line(trip_id, duration, start, station):
    return ",".join([trip_id, str(duration), f"{start} UTC" if start else "", "Name", station, *[""] * 16])


def land(base, **folders):
    """Write one file per folder below ``base``."""
    for name, lines in folders.items():
        os.makedirs(f"{base}/{name}", exist_ok=True)
        with open(f"{base}/{name}/trips.csv", "w", encoding="utf-8") as file:
            file.write("".join(f"{text}\n" for text in lines))


def facts(df):
    return sorted((str(r.trip_date), r.start_station_id, r.total_trips, r.sum_duration_sec) for r in df.collect())


def test_landed_folders_load_in_any_order_and_again(spark, db):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = [line("a", 10, f"{D1} 10:00:00", "7"), "broken", line("b", 5, f"{D2} 00:00:00", "8"), line("n", 1, "", "7")]
    two = [line("c", 20, f"{D1} 23:00:00", "7"), line("", 1, f"{D1} 23:00:00", "7"), line("d", 30, f"{D2} 01:00:00", "7")]
    land(base, one=one, two=two)
    load = lambda *folders: raw_trips.load_landed_folders(spark, base, f"{db}.raw", f"{db}.facts", f"{db}.bad", list(folders) or None)
    expected = [(D1, "7", 2, 30), (D2, "7", 1, 30), (D2, "8", 1, 5)]
    load("two")
    assert facts(load("one")) == expected
    assert facts(load("two")) == facts(load()) == expected
    assert {row.trip_id for row in spark.table(f"{db}.raw").collect()} == set("abcdn")
    bad = [(row.file_name, row.line_no, row.value) for row in spark.table(f"{db}.bad").collect()]
    assert sorted(bad) == [("one/trips.csv", 2, "broken"), ("two/trips.csv", 2, two[1])]

    # A corrected delivery replaces only what it brought before, also on days it no longer has.
    land(base, one=[line("a", 11, f"{D1} 10:00:00", "7")])
    assert facts(load("one")) == [(D1, "7", 2, 31), (D2, "7", 1, 30)]
    assert spark.table(f"{db}.bad").count() == 1


def test_csv_trips_join_json_trips_under_all_columns(spark, db):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(base, one=[line("a", 10, f"{D1} 10:00:00", "7"), "broken"])
    json = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{json}/trips.json", "w", encoding="utf-8") as file:
        file.write('{"trip_id": "j", "duration_sec": 3}\n{"trip_id"\n')
    landing.load_ndjson(spark, json, f"{db}.raw", quarantine=f"{db}.bad")
    assert len(spark.table(f"{db}.raw").columns) == 9
    merged = raw_trips.merge_trip_formats(spark, base, f"{db}.raw", f"{db}.bad")
    assert merged.columns == TRIP_COLUMNS
    assert sorted((row.trip_id, row.duration_sec, row.zip_code) for row in merged.collect()) == [("a", 10, None), ("j", 3, None)]
    assert sorted(row.file_name for row in spark.table(f"{db}.bad").collect()) == ["one/trips.csv", "trips.json"]


def test_repeated_trips_go_once(spark, db, monkeypatch):
    rows = trips(spark)
    tables.write_truncate(rows.union(rows), f"{db}.raw")
    tables.write_truncate(fact_trips_all_days(rows.union(rows)), f"{db}.facts", ["trip_date"])
    before = facts(spark.table(f"{db}.facts"))
    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_truncate", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            raw_trips.remove_repeated_trips(spark, f"{db}.raw", f"{db}.facts")
    assert facts(spark.table(f"{db}.facts")) == before and spark.table(f"{db}.raw").count() == 16
    result, removed = raw_trips.remove_repeated_trips(spark, f"{db}.raw", f"{db}.facts")
    assert removed == 9 and facts(result) == facts(fact_trips_all_days(rows.dropDuplicates(["trip_id"])))
    again, removed = raw_trips.remove_repeated_trips(spark, f"{db}.raw", f"{db}.facts")
    assert removed == 0 and facts(again) == facts(result)


def test_catching_up_loads_unmarked_days_once(spark, db):
    rows = trips(spark)
    days = [dt.date(2025, 6, n) for n in (1, 2, 3)]
    marks = [(*catch_up.FACT, days[0]), (*catch_up.FACT, days[0]), (*catch_up.MART, days[1])]
    tables.write_append(spark.createDataFrame(marks, catch_up.MARKER), f"{db}.marks")
    stand_in = fact_trips_all_days(rows).where(F.col("trip_date") == days[0]).withColumn("total_trips", F.lit(100).cast("bigint"))
    tables.write_truncate(stand_in, f"{db}.facts", ["trip_date"])
    run = lambda: sorted(map(tuple, catch_up.catch_up(rows, f"{db}.facts", f"{db}.mart", f"{db}.marks").collect()))
    fact, mart = catch_up.FACT, catch_up.MART
    assert run() == [(*mart, days[0], 100), (*mart, days[2], 1), (*fact, days[1], 5), (*fact, days[2], 1)]
    assert sorted(map(tuple, spark.table(f"{db}.mart").select("trip_date", "sum_total_trips").collect())) == [(days[0], 100), (days[2], 1)]
    assert run() == [] and spark.table(f"{db}.marks").count() == 7
