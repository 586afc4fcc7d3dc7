-- The regions of one day with the smallest total riding time.
SELECT DATE '{day}' AS trip_date, d.region_name, SUM(f.sum_duration_sec) AS total_sum_duration_sec
FROM {fact_table} AS f
JOIN {dim_table} AS d ON f.start_station_id = d.station_id
WHERE f.trip_date = DATE '{day}'
GROUP BY d.region_name
ORDER BY total_sum_duration_sec ASC NULLS FIRST, region_name ASC
LIMIT {k}
