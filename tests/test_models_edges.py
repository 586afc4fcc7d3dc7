import datetime as dt

from spokeflow.operators import models
from tests.helpers import regions, stations, trips

D2 = dt.date(2025, 6, 2)


def test_day_slice_includes_midnight_and_last_microsecond(spark):
    ids = sorted(r.trip_id for r in models.trips_day_slice(trips(spark), D2).collect())
    assert ids == ["b", "c", "d", "d", "e"]


def test_fact_without_join_groups_unknown_stations(spark):
    got = {r.start_station_id: r for r in models.fact_trips_daily(trips(spark), D2).collect()}
    assert set(got) == {"10", "11", "99"}
    assert (got["11"].total_trips, got["11"].sum_duration_sec, got["11"].avg_duration_sec) == (3, 600, 300.0)


def test_joined_fact_multiplies_by_repeated_stations(spark):
    got = {r.start_station_id: r for r in models.fct_daily_trips(trips(spark), stations(spark), D2).collect()}
    assert set(got) == {"10", "11"}
    assert (got["11"].total_trips, got["11"].sum_duration_sec, got["11"].avg_duration_sec) == (6, 1200, 300.0)


def test_all_null_durations_give_null_sum_and_mean(spark):
    t = trips(spark, [("x", None, "2025-06-02 01:00:00", "10", None)])
    r = models.fct_daily_trips(t, stations(spark), D2).first()
    assert (r.total_trips, r.sum_duration_sec, r.avg_duration_sec) == (1, None, None)


def test_gender_region_keeps_exact_text_groups(spark):
    t = trips(spark, [
        ("1", 1, "2025-06-02 01:00:00", "10", "Female"),
        ("2", 1, "2025-06-02 01:00:00", "10", "female"),
        ("3", 1, "2025-06-02 01:00:00", "12", "Female"),
        ("4", 1, "2025-06-02 01:00:00", "13", ""),
        ("5", 1, "2025-06-02 01:00:00", "10", None),
    ])
    got = {(r.region_id, r.member_gender): r.total_trips for r in models.fct_daily_by_gender_region(t, stations(spark), D2).collect()}
    assert got == {("1", "Female"): 1, ("1", "female"): 1, (None, "Female"): 1, ("", ""): 1}


def test_dim_stations_needs_exact_region_match(spark):
    got = sorted((r.station_id, r.region_name) for r in models.dim_stations(stations(spark), regions(spark)).collect())
    assert got == [("10", "North"), ("11", "South"), ("11", "South")]
