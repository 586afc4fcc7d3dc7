import pytest

from spokeflow.plans import warehouse as w
from tests.oracle import assert_same

CASES = [
    ("dim_regions", w.dim_regions, w.DIM_REGIONS_SQL),
    ("dim_stations", w.dim_stations, w.DIM_STATIONS_SQL),
    ("trips_day_slice", w.trips_day_slice, w.TRIPS_DAY_SLICE_SQL),
    ("trips_with_station", w.trips_with_station, w.TRIPS_WITH_STATION_SQL),
    ("fact_trips_daily", w.fact_trips_daily, w.FACT_TRIPS_DAILY_SQL),
    ("fct_daily_trips", w.fct_daily_trips, w.FCT_DAILY_TRIPS_SQL),
    ("fct_daily_by_gender_region", w.fct_daily_by_gender_region, w.FCT_DAILY_BY_GENDER_REGION_SQL),
    ("fact_with_station", w.fact_with_station, w.FACT_WITH_STATION_SQL),
    ("fact_with_region", w.fact_with_region, w.FACT_WITH_REGION_SQL),
    ("bike_trips_daily", w.bike_trips_daily, w.BIKE_TRIPS_DAILY_SQL),
    ("daily_avg_trip_duration", w.daily_avg_trip_duration, w.DAILY_AVG_TRIP_DURATION_SQL),
    ("sum_total_trips_daily", w.sum_total_trips_daily, w.SUM_TOTAL_TRIPS_DAILY_SQL),
    ("top_regions_by_capacity", w.top_regions_by_capacity, w.TOP_REGIONS_BY_CAPACITY_SQL),
    ("top_stations_by_duration", w.top_stations_by_duration, w.TOP_STATIONS_BY_DURATION_SQL),
    (
        "top_regions_by_shortest_duration",
        w.top_regions_by_shortest_duration,
        w.TOP_REGIONS_BY_SHORTEST_DURATION_SQL,
    ),
    ("top_regions_female_riders", w.top_regions_female_riders, w.TOP_REGIONS_FEMALE_RIDERS_SQL),
    ("stations_count", w.stations_count, w.STATIONS_COUNT_SQL),
    ("loaded_dates", w.loaded_dates, w.LOADED_DATES_SQL),
    ("duplicate_trip_ids", w.duplicate_trip_ids, w.DUPLICATE_TRIP_IDS_SQL),
    ("duplicate_station_ids", w.duplicate_station_ids, w.DUPLICATE_STATION_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, query, sql):
    source = f"{data_dir}/{folder}"
    assert_same(query(spark, source), source, sql)
