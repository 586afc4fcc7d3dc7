-- The regions with the most station capacity among stations with a region id.
SELECT region_id, SUM(capacity) AS total_capacity
FROM {raw_stations}
WHERE region_id <> ''
GROUP BY region_id
ORDER BY total_capacity DESC NULLS LAST, region_id ASC
LIMIT {k}
