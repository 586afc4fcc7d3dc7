-- Per day, the rounded unweighted mean of the station mean durations.
SELECT trip_date, ROUND(AVG(avg_duration_sec), 0) AS daily_average_duration_sec
FROM {fact_table}
GROUP BY trip_date
