-- Daily trip fact per start station for one load date, counting only trips
-- whose start station is in the station table.  Parameters:
--   :raw_dataset  database holding the raw trips and stations tables
--   :load_date    the day, as a DATE
SELECT
  CAST(:load_date AS DATE) AS trip_date,
  t.start_station_id,
  COUNT(t.trip_id) AS total_trips,
  SUM(t.duration_sec) AS sum_duration_sec,
  AVG(t.duration_sec) AS avg_duration_sec
FROM IDENTIFIER(:raw_dataset || '.trips') AS t
JOIN IDENTIFIER(:raw_dataset || '.stations') AS s
  ON t.start_station_id = s.station_id
WHERE t.start_date >= CAST(:load_date AS TIMESTAMP)
  AND t.start_date < CAST(:load_date AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY t.start_station_id
