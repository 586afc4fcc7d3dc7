-- Total trips per day, summed from the stored facts per station.
SELECT trip_date, SUM(total_trips) AS total_trips_daily
FROM {fact_table}
GROUP BY trip_date
