"""Physical plans: pushed day filters, per-partition top-k and no Python evaluation."""

import contextlib
import io

import pytest

from spokeflow.plans import logs, warehouse


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_slice_pushes_the_range_to_parquet(spark, sf001):
    text = plan(warehouse.trips_day_slice(spark, sf001))
    assert "GreaterThanOrEqual(start_date," in text and "LessThan(start_date," in text


def test_top_k_has_no_global_sort(spark, sf001):
    text = plan(warehouse.top_stations_by_duration(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    text = plan(warehouse.fct_daily_trips(spark, sf001))
    assert "ReadSchema: struct<trip_id:string,duration_sec:bigint,start_date:timestamp,start_station_id:string>" in text
    assert "start_station_name" not in text


@pytest.mark.parametrize(
    "query",
    [warehouse.fct_daily_trips, warehouse.top_regions_female_riders, warehouse.dim_stations_nested, logs.article_count],
)
def test_no_python_in_plans(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_csv_lines_are_split_once(spark):
    from spokeflow.operators.landing_quality import late_landed_trips

    lines = spark.createDataFrame([("dt=2025-06-01/a.csv", 1, "x")], "file_name string, line_no long, value string")
    plan = late_landed_trips(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
