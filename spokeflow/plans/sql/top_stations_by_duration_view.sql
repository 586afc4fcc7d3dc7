-- The five station facts of one day with the largest total riding time,
-- named by station; reads the stored fact and station dimension at query time.
SELECT f.trip_date, d.station_name, f.sum_duration_sec
FROM {fact_table} AS f
JOIN {dim_table} AS d ON f.start_station_id = d.station_id
WHERE f.trip_date = DATE '{day}'
ORDER BY f.sum_duration_sec DESC NULLS LAST, d.station_name ASC, f.start_station_id ASC
LIMIT {k}
