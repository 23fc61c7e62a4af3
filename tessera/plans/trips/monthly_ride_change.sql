-- Rides per rider type, year and month, change from the previous month of the year.
WITH mapped AS (
    SELECT CAST(trip_id AS VARCHAR) AS ride_id, start_time AS started_at, end_time AS ended_at,
           from_station_id AS start_station_id, trim(from_station_name) AS start_station_name,
           to_station_id AS end_station_id, trim(to_station_name) AS end_station_name,
           usertype AS raw_type, 'old' AS source
    FROM trips_old
    UNION ALL
    SELECT ride_id, started_at, ended_at, start_station_id, trim(start_station_name),
           end_station_id, trim(end_station_name), member_casual, 'new'
    FROM trips_new
),
typed AS (
    SELECT * EXCLUDE (raw_type),
           CASE lower(trim(raw_type)) WHEN 'subscriber' THEN 'member' WHEN 'member' THEN 'member'
                WHEN 'customer' THEN 'casual' WHEN 'casual' THEN 'casual' END AS member_casual
    FROM mapped
),
latest AS (
    SELECT * FROM typed
    WHERE member_casual IS NOT NULL AND start_station_name IS DISTINCT FROM 'HQ QR' AND ended_at >= started_at
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ended_at DESC) = 1
),
rides AS (
    SELECT ride_id, started_at, ended_at, start_station_id, start_station_name, end_station_id,
           end_station_name, member_casual,
           (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS ride_length,
           started_at::DATE AS ride_date, strftime(started_at::DATE, '%Y') AS year,
           strftime(started_at::DATE, '%b') AS month, strftime(started_at::DATE, '%d') AS day,
           strftime(started_at::DATE, '%a') AS week_day, source
    FROM latest
),
m AS (
    SELECT member_casual, year(ride_date)::INT AS year, month(ride_date)::INT AS month_number,
           COUNT(*)::BIGINT AS rides, AVG(ride_length)::DOUBLE AS mean_ride_length
    FROM rides GROUP BY ALL
)
SELECT member_casual, year, strftime(make_date(year, month_number, 1), '%b') AS month, month_number,
       rides, mean_ride_length,
       100.0 * (rides - lag(rides) OVER w) / NULLIF(lag(rides) OVER w, 0) AS rides_change_pct
FROM m WINDOW w AS (PARTITION BY member_casual, year ORDER BY month_number)
