-- The regions of one day with the most trips by members of one gender.
SELECT r.name AS region_name, g.total_trips
FROM {gender_fact_table} AS g
JOIN {regions_dim_table} AS r ON g.region_id = r.region_id
WHERE g.trip_date = DATE '{day}' AND g.member_gender = '{gender}'
ORDER BY g.total_trips DESC NULLS LAST, region_name ASC, g.region_id ASC
LIMIT {k}
