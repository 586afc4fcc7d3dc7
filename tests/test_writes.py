import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokeflow.warehouse import models as sqlmodels
from spokeflow.warehouse import tables

D1, D2, D3 = dt.date(2025, 6, 1), dt.date(2025, 6, 2), dt.date(2025, 6, 3)
SCHEMA = "trip_date date, k string, v long"


@pytest.fixture()
def db(spark):
    return tables.work_database(spark, "t")


def rows(df):
    return sorted(tuple(r) for r in df.select("trip_date", "k", "v").collect())


def test_truncate_keeps_old_rows_when_query_fails(spark, db):
    target = f"{db}.t"
    tables.write_truncate(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target)
    failing = spark.range(3).select(
        F.lit(D2).alias("trip_date"), F.raise_error(F.lit("boom")).cast("string").alias("k"), F.col("id").alias("v")
    )
    with pytest.raises(Exception):
        tables.write_truncate(failing, target)
    assert rows(spark.table(target)) == [(D1, "a", 1)]


def test_truncate_matches_columns_by_name(spark, db):
    target = f"{db}.t"
    tables.write_truncate(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target)
    out = tables.write_truncate(spark.createDataFrame([(2, "b", D2)], "v long, k string, trip_date date"), target)
    assert rows(out) == [(D2, "b", 2)]


def test_append_twice_doubles_and_if_empty_refuses(spark, db):
    df = spark.createDataFrame([(D1, "a", 1), (D1, "a", 1)], SCHEMA)
    tables.write_append(df, f"{db}.a")
    assert len(rows(tables.write_append(df, f"{db}.a"))) == 4
    tables.write_if_empty(df, f"{db}.e")
    with pytest.raises(tables.WriteRefused):
        tables.write_if_empty(df, f"{db}.e")
    assert len(rows(spark.table(f"{db}.e"))) == 2
    empty = f"{db}.empty"
    tables.write_append(df.limit(0), empty)
    assert len(rows(tables.write_if_empty(df, empty))) == 2


def test_create_if_needed_leaves_other_tables(spark, db):
    tables.write_append(spark.createDataFrame([(D1, "keep", 1)], SCHEMA), f"{db}.other")
    tables.write_create_if_needed(spark.createDataFrame([(D2, "x", 2)], SCHEMA), f"{db}.new")
    assert rows(spark.table(f"{db}.other")) == [(D1, "keep", 1)]
    fresh = f"{tables.new_name('fresh')}.t"
    assert rows(tables.write_create_if_needed(spark.createDataFrame([(D2, "x", 2)], SCHEMA), fresh)) == [(D2, "x", 2)]


def test_replace_day_keeps_other_days_rejects_outside_rows_and_clears(spark, db):
    target = f"{db}.f"
    tables.write_append(spark.createDataFrame([(D1, "a", 1), (D2, "stale", 9), (D3, "c", 3)], SCHEMA), target, ["trip_date"])
    tables.replace_day(spark.createDataFrame([(D2, "new", 2)], SCHEMA), target, D2)
    assert rows(spark.table(target)) == [(D1, "a", 1), (D2, "new", 2), (D3, "c", 3)]
    with pytest.raises(tables.WriteRefused):
        tables.replace_day(spark.createDataFrame([(D1, "x", 0)], SCHEMA), target, D2)
    assert rows(spark.table(target)) == [(D1, "a", 1), (D2, "new", 2), (D3, "c", 3)]
    tables.replace_day(spark.createDataFrame([], SCHEMA), target, D2)
    assert rows(spark.table(target)) == [(D1, "a", 1), (D3, "c", 3)]


def test_replace_days_clears_empty_days_of_the_range(spark, db):
    target = f"{db}.f"
    tables.write_append(spark.createDataFrame([(D1, "a", 1), (D2, "b", 2), (D3, "c", 3)], SCHEMA), target, ["trip_date"])
    tables.replace_days(spark.createDataFrame([(D1, "n", 5)], SCHEMA), target, D1, D2)
    assert rows(spark.table(target)) == [(D1, "n", 5), (D3, "c", 3)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_replace_partitioned_keeps_only_new_rows(spark, db):
    target = f"{db}.m"
    tables.replace_partitioned(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target)
    assert rows(tables.replace_partitioned(spark.createDataFrame([(D2, "b", 2)], SCHEMA), target)) == [(D2, "b", 2)]


def test_sql_model_binds_parameters_and_view_follows_tables(spark, db):
    src = f"{db}.src"
    tables.write_append(spark.createDataFrame([(D1, "a", 1), (D2, "b", 2)], SCHEMA), src)
    out = sqlmodels.run_sql_model(
        spark, "SELECT * FROM IDENTIFIER(:t) WHERE trip_date = :d", f"{db}.out", {"t": src, "d": D2}
    )
    assert rows(out) == [(D2, "b", 2)]
    with pytest.raises(Exception):
        sqlmodels.run_sql_model(spark, "SELECT * FROM IDENTIFIER(:t) WHERE nope = 1", f"{db}.out", {"t": src})
    assert rows(spark.table(f"{db}.out")) == [(D2, "b", 2)]
    fact = spark.createDataFrame([(D2, "10", 5, 50, 10.0)], "trip_date date, start_station_id string, total_trips bigint, sum_duration_sec bigint, avg_duration_sec double")
    dim = spark.createDataFrame([("10", "Ten", "North", 3)], "station_id string, station_name string, region_name string, capacity bigint")
    tables.write_truncate(fact, f"{db}.fact")
    tables.write_truncate(dim, f"{db}.dim")
    view = sqlmodels.create_top_stations_view(spark, f"{db}.top", f"{db}.fact", f"{db}.dim", D2)
    assert [tuple(r) for r in view.collect()] == [(D2, "Ten", 50)]
    tables.write_truncate(dim.withColumn("station_name", F.lit("Renamed")), f"{db}.dim")
    assert [r.station_name for r in spark.table(f"{db}.top").collect()] == ["Renamed"]


def test_landing_snapshot_ignore_keeps_an_existing_day(spark, sf001):
    import tempfile

    from spokeflow.plans import sinks

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    first = sinks.landing_snapshot(spark, sf001, "2025-06-02", "overwrite", base).count()
    other = sinks.landing_snapshot(spark, sf001, "2025-06-03", "ignore", base).count()
    again = sinks.landing_snapshot(spark, sf001, "2025-06-02", "ignore", base).count()
    assert first == other == again == 8
    import os
    assert sorted(os.listdir(base)) == ["20250602", "20250603"]


def test_truncate_switches_to_a_new_version_and_keeps_the_old(spark, db):
    import os

    target = f"{db}.versions"

    def location():
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    tables.write_truncate(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target)
    first = location()
    tables.write_truncate(spark.createDataFrame([(D2, "b", 2)], SCHEMA), target)
    second = location()
    assert first != second and "__v" in second
    assert os.path.isdir(first.replace("file:", "", 1))
    assert rows(spark.table(target)) == [(D2, "b", 2)]


def test_truncate_replaces_columns_and_types(spark, db):
    target = f"{db}.t"
    tables.write_truncate(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target)
    grown = spark.table(target).select("k", F.col("v").cast("string").alias("v"), "trip_date", F.lit(7).alias("extra"))
    failing = grown.withColumn("v", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        tables.write_truncate(failing, target)
    assert rows(spark.table(target)) == [(D1, "a", 1)]
    out = tables.write_truncate(grown, target)
    assert out.dtypes == [("k", "string"), ("v", "string"), ("trip_date", "date"), ("extra", "int")]
    assert [tuple(row) for row in out.collect()] == [("a", "1", D1, 7)]
    assert [tuple(row) for row in tables.write_truncate(out.select("k"), target).collect()] == [("a",)]
    assert [row.tableName for row in spark.sql(f"SHOW TABLES IN {db}").collect()] == ["t"]


def test_a_failing_or_killed_switch_keeps_the_old_table(spark, db, monkeypatch):
    target = f"{db}.t"
    tables.write_truncate(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target)
    monkeypatch.setattr(tables, "write_append", lambda *args: None)  # so the successor does not exist
    with pytest.raises(Exception, match="(?i)not.found|cannot be found"):
        tables.write_truncate(spark.createDataFrame([("b",)], "k string"), target)
    assert rows(spark.table(target)) == [(D1, "a", 1)]
    spark.sql(f"ALTER TABLE {target} RENAME TO {tables._before(target)}")
    monkeypatch.undo()
    failing = spark.range(1).select(F.raise_error(F.lit("broken")).alias("k"))
    with pytest.raises(Exception, match="broken"):
        tables.write_truncate(failing, target)
    assert rows(spark.table(target)) == [(D1, "a", 1)]


def test_truncate_keeps_partitions_and_the_files_of_managed_tables(spark, db):
    target = f"{db}.t"
    spark.createDataFrame([(D1, "a", 1)], SCHEMA).write.partitionBy("trip_date").saveAsTable(target)
    tables.write_truncate(spark.createDataFrame([(D2, "b")], "trip_date date, k string"), target)
    assert [row.partition for row in spark.sql(f"SHOW PARTITIONS {target}").collect()] == [f"trip_date={D2}"]
    kept = [row.tableName for row in spark.sql(f"SHOW TABLES IN {db}").collect() if row.tableName != "t"]
    assert len(kept) == 1 and kept[0].startswith("t__v")


def test_a_range_that_fails_part_way_has_old_or_new_days_and_can_be_rerun(spark, db, monkeypatch):
    target = f"{db}.t"
    tables.replace_days(spark.createDataFrame([(D1, "old", 1), (D2, "old", 2), (D3, "old", 3)], SCHEMA), target, D1, D3)
    new = spark.createDataFrame([(D1, "new", 1), (D1, "new", 2), (D2, "new", 2)], SCHEMA)
    run, changed = type(spark).sql, []

    def sql(session, query, *args, **kwargs):
        if " SET LOCATION" in query:
            changed.append(query)
            if len(changed) == 2:
                raise RuntimeError("lost the catalog")
        return run(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)
    with pytest.raises(RuntimeError):
        tables.replace_days(new, target, D1, D3)
    monkeypatch.undo()
    spark.catalog.refreshTable(target)
    old = {D1: ["old"], D2: ["old"], D3: ["old"]}
    whole = {D1: ["new", "new"], D2: ["new"], D3: []}
    state = {day: [k for d, k, _ in rows(spark.table(target)) if d == day] for day in old}
    assert all(state[day] in (old[day], whole[day]) for day in old) and state not in (old, whole)
    tables.replace_days(new, target, D1, D3)
    assert rows(spark.table(target)) == [(D1, "new", 1), (D1, "new", 2), (D2, "new", 2)]


def test_replaced_table_can_be_dropped_and_written_again(spark, db):
    target = f"{db}.t"
    for value in (1, 2):
        tables.write_truncate(spark.createDataFrame([(D1, "a", value)], SCHEMA), target)
    spark.sql(f"DROP TABLE {target}")
    assert rows(tables.write_truncate(spark.createDataFrame([(D1, "a", 3)], SCHEMA), target)) == [(D1, "a", 3)]


def test_truncate_clears_old_partitions_in_a_dynamic_session(spark, db):
    target, key = f"{db}.t", "spark.sql.sources.partitionOverwriteMode"
    tables.write_truncate(spark.createDataFrame([(D1, "a", 1)], SCHEMA), target, partition_by=["trip_date"])
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        tables.write_truncate(spark.createDataFrame([(D2, "b", 2)], SCHEMA), target)
        assert spark.conf.get(key) == "dynamic"
    finally:
        spark.conf.set(key, before)
    assert rows(spark.table(target)) == [(D2, "b", 2)]


def test_appends_follow_the_tables_partitions(spark, db):
    target, one = f"{db}.t", spark.createDataFrame([(D1, "a", 1)], SCHEMA)
    tables.write_append(one, target, partition_by=["trip_date"])
    tables.write_append(one, target)
    assert rows(tables.write_create_if_needed(one, target)) == [(D1, "a", 1)] * 3
    tables.write_append(one.limit(0), f"{db}.empty", partition_by=["trip_date"])
    assert rows(tables.write_if_empty(one, f"{db}.empty")) == [(D1, "a", 1)]


def test_a_failing_replacement_leaves_the_day_and_later_writes_reach_a_replaced_day(spark, db):
    target = f"{db}.t"
    old = spark.createDataFrame([(D1, "a", 1), (D2, "b", 2)], SCHEMA)
    tables.replace_partitioned(old, target)
    failing = spark.createDataFrame([(D1, "a", 5)], SCHEMA).withColumn("v", F.raise_error(F.lit("broken")).cast("bigint"))
    with pytest.raises(Exception, match="broken"):
        tables.replace_day(failing, target, D1)
    assert rows(spark.table(target)) == [(D1, "a", 1), (D2, "b", 2)]
    for value in (3, 4):
        tables.replace_day(spark.createDataFrame([(D1, "a", value)], SCHEMA), target, D1)
        assert rows(spark.table(target)) == [(D1, "a", value), (D2, "b", 2)]
    tables.write_append(spark.createDataFrame([(D1, "c", 9)], SCHEMA), target)
    assert rows(spark.table(target)) == [(D1, "a", 4), (D1, "c", 9), (D2, "b", 2)]
    tables.replace_days(spark.createDataFrame([(D1, "a", 6)], SCHEMA), target, D1, D2)
    assert rows(spark.table(target)) == [(D1, "a", 6)]
    tables.replace_day(spark.createDataFrame([(D1, "a", 7)], SCHEMA), target, D1)
    tables.replace_partitioned(spark.createDataFrame([(D2, "b", 8)], SCHEMA), target)
    assert rows(spark.table(target)) == [(D2, "b", 8)]


def test_range_loads_write_one_file_per_small_day(spark, db):
    days = spark.range(0, 4000, numPartitions=16).select(
        F.date_add(F.lit(D1), (F.col("id") % 20).cast("int")).alias("trip_date"), F.lit("a").alias("k"), F.col("id").alias("v")
    )
    target = f"{db}.t"
    for _ in range(2):
        loaded = tables.replace_days(days, target, D1, D1 + dt.timedelta(days=19))
        assert loaded.count() == 4000
        assert loaded.select(F.input_file_name()).distinct().count() == 20
