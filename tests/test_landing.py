import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spokeflow.schemas import STATION_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, trip_schema_document
from spokeflow.sources import landing
from spokeflow.session import new_name

UTC = dt.timezone.utc


def _write(root, name, text, mode="w"):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, newline="") as f:
        f.write(text)


def _trip_line(trip_id="1", duration="60", start="2025-06-02 00:00:00 UTC", **over):
    fields = dict(zip(TRIP_COLUMNS, [""] * 21))
    fields.update(trip_id=trip_id, duration_sec=duration, start_date=start, end_date=start)
    fields.update(over)
    return ",".join(fields[c] for c in TRIP_COLUMNS)


@pytest.fixture()
def db(spark):
    name = new_name("t")
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_csv_rules_nulls_quotes_cr_and_microseconds(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [
        _trip_line("1", "60", "2025-06-02 23:59:59.999999 UTC", start_station_name='"A, ""B"""'),
        _trip_line("2", "", "2025-06-02 00:00:00 UTC", zip_code='""') + "\r",
        _trip_line("", "5", start_station_latitude="45.1"),
    ]
    _write(root, "landing/trips/dt=2025-06-02/trips-000000.csv", "\n".join(lines) + "\n")
    res = landing.load_csv(spark, root, f"{db}.trips")
    rows = {r.trip_id: r for r in res.table.collect()}
    assert res.rows == 3 and res.bad_lines == 0
    assert rows["1"].start_station_name == 'A, "B"'
    first = spark.table(f"{db}.trips").where("trip_id = '1'").select(
        F.date_format("start_date", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first().t
    assert first == "2025-06-02 23:59:59.999999"
    assert rows["2"].duration_sec is None and rows["2"].zip_code == "" and rows["2"].bike_share_for_all_trip is None
    assert rows[None].start_station_latitude == "45.1"


def test_bad_lines_fail_the_load_and_keep_the_target(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = _trip_line("1")
    _write(root, "a/trips-1.csv", good + "\n")
    landing.load_csv(spark, root, f"{db}.trips")
    bad_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a header line, a fractional duration and a cut line: made up for the test
    header = ",".join(TRIP_COLUMNS)
    _write(bad_root, "a/trips-1.csv", "\n".join([header, good, _trip_line("2", "1.5"), "x,y"]) + "\n")
    with pytest.raises(landing.TooManyBadLines):
        landing.load_csv(spark, bad_root, f"{db}.trips", max_bad_lines=0)
    assert [r.trip_id for r in spark.table(f"{db}.trips").collect()] == ["1"]
    res = landing.load_csv(spark, bad_root, f"{db}.trips", max_bad_lines=3)
    assert res.rows == 1 and res.bad_lines == 3
    rejects = {r.line_no: r for r in res.rejects.collect()}
    assert set(rejects) == {1, 3, 4}
    assert rejects[3].file_name == "a/trips-1.csv" and "duration_sec" in rejects[3].reason
    assert rejects[4].value == "x,y" and "21 fields" in rejects[4].reason


def test_line_numbers_follow_files_across_splits(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [_trip_line(str(i)) for i in range(3000)]
    lines[2500] = "broken"  # a corrupted line made up for the test
    _write(root, "big/trips.csv", "\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(64 * 1024))
    try:
        rejects = landing.csv_rejects(spark, root, required=())
        assert [(r.line_no, r.value) for r in rejects.collect()] == [(2501, "broken")]
    finally:
        spark.conf.set(key, before)


def test_schema_file_load_quarantines_required_nulls(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "files/t.csv", "\n".join([_trip_line("1"), _trip_line("")]) + "\n")
    _write(root, "schema/trips.json", trip_schema_document())
    res = landing.load_csv_with_schema_file(
        spark, f"{root}/files", f"{db}.trips", f"{root}/schema/trips.json",
        max_bad_lines=5, quarantine=f"{db}.quarantine",
    )
    assert [r.trip_id for r in res.good.collect()] == ["1"]
    q = spark.table(f"{db}.quarantine").collect()
    assert [(r.file_name, r.line_no) for r in q] == [("t.csv", 2)] and "trip_id" in q[0].reason


def test_ndjson_types_by_name(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up JSON lines, some deliberately malformed for the test
    lines = [
        '{"trip_id": "1", "duration_sec": 5, "start_date": "2025-06-02 01:00:00.5 UTC", "zz": 1}',
        '{"member_gender": "Fran\\u00e7", "trip_id": "2"}',
        '{"trip_id": "3", "duration_sec": "5"}',
        '{"trip_id": "4", "start_date": "2025-06-02"}',
        '{"trip_id": "5", "duration_sec": 5',
    ]
    _write(root, "j/trips-1.json", "\n".join(lines) + "\n")
    with pytest.raises(landing.TooManyBadLines):
        landing.load_ndjson(spark, root, f"{db}.trips_json", max_bad_lines=0)
    res = landing.load_ndjson(spark, root, f"{db}.trips_json", max_bad_lines=3)
    got = {r.trip_id: r for r in res.good.collect()}
    assert set(got) == {"1", "2"} and got["2"].member_gender == "Franç"
    assert got["1"].start_date.microsecond == 500000 and got["1"].duration_sec == 5
    assert {r.line_no for r in res.rejects.collect()} == {3, 4, 5}
    assert res.rows == 2


def test_export_round_trip_keeps_nulls_empties_and_quotes(spark):
    rows = [
        ("1", 5, dt.datetime(2025, 6, 2, 0, 0, 0, 1, tzinfo=UTC), ' lead, "q"', None, "")
    ]
    df = spark.createDataFrame(rows, "trip_id string, duration_sec bigint, start_date timestamp, start_station_name string, start_station_id string, zip_code string")
    full = df
    for f in TRIP_SCHEMA.fields:
        if f.name not in df.columns:
            full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    full = full.select(*TRIP_COLUMNS)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    landing.export_csv(full, out)
    back = landing.read_csv_export(spark, out, TRIP_SCHEMA)
    assert sorted(back.collect()) == sorted(full.collect())


def test_headered_and_external_tables(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = "a;b\r\nString;Int\r\nx, y;1\r\nz;2\r\n"
    _write(root, "c/one.csv", text)
    _write(root, "c/two.csv", text)
    res = landing.load_headered_csv(spark, f"{root}/c", f"{db}.cereal")
    assert res.rows == 6 and dict(res.table.dtypes) == {"a": "string", "b": "string"}
    assert sorted(r.a for r in res.table.collect()).count("x, y") == 2
    ext = landing.declare_external_table(spark, f"{db}.ext", ["c1", "c2", "c3"], f"{root}/c")
    assert ext.count() == 6 and {r.c3 for r in ext.collect()} == {None}
    landing.declare_external_table(spark, f"{db}.ext", ["c1", "c2", "c3"], f"{root}/c")
    assert os.path.exists(f"{root}/c/one.csv")


def test_external_tables_keep_blank_lines_and_empty_fields(spark, db):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "one.csv", 'a|b\n\n1||3|4\na|b\n"x|y"\n')
    _write(root, "two.csv", "\r\n2|\r\n\r\n")
    _write(root, "empty.csv", "")
    for _ in range(2):
        table = landing.declare_external_table(spark, f"{db}.ext", ["c1", "c2", "c3"], root, "|")
        found = sorted((tuple(row) for row in table.collect()), key=repr)
        assert found == sorted([("", None, None), ("1", "", "3"), ("a", "b", None), ('"x', 'y"', None), ("2", "", None), ("", None, None)], key=repr)
    whole = landing.declare_external_table(spark, f"{db}.ext", ["c1"], root, "|", header_lines=0)
    assert whole.count() == 8
    spark.sql(f"DROP VIEW {db}.ext")
    spark.sql(f"DROP TABLE {db}.ext__lines")
    assert sorted(os.listdir(root)) == ["empty.csv", "one.csv", "two.csv"]


def test_station_export_round_trip(spark):
    rows = [("1", "A", None, 3), ("2", "", " 1", None), ("3", 'two\n"lines", \r\n\n', "", 1), (None, None, None, None)]
    df = spark.createDataFrame(rows, STATION_SCHEMA)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/s"
    landing.export_csv(df, out)
    back = landing.read_csv_export(spark, out, STATION_SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    # A cut record, made up for the test.
    _write(out, "cut.csv", "4,B\n")
    with pytest.raises(Exception, match="does not match the schema"):
        landing.read_csv_export(spark, out, STATION_SCHEMA).collect()
