-- Station ids that appear with more than one stored name.
WITH pairs AS (
    SELECT from_station_id AS station_id, from_station_name AS name FROM trips_old
    UNION ALL SELECT to_station_id, to_station_name FROM trips_old
    UNION ALL SELECT start_station_id, start_station_name FROM trips_new
    UNION ALL SELECT end_station_id, end_station_name FROM trips_new
)
SELECT station_id, COUNT(DISTINCT name)::INT AS name_count,
       list_sort(list(DISTINCT name)) AS names, COUNT(*)::BIGINT AS rows
FROM pairs WHERE name IS NOT NULL
GROUP BY station_id HAVING COUNT(DISTINCT name) >= 2
