-- Daily rides and total ride seconds per rider type from the newer export, cleaned.
WITH typed AS (
    SELECT ride_id, started_at, ended_at, trim(start_station_name) AS start_station_name,
           CASE lower(trim(member_casual)) WHEN 'subscriber' THEN 'member' WHEN 'member' THEN 'member'
                WHEN 'customer' THEN 'casual' WHEN 'casual' THEN 'casual' END AS member_casual
    FROM trips_new
),
latest AS (
    SELECT * FROM typed
    WHERE member_casual IS NOT NULL AND start_station_name IS DISTINCT FROM 'HQ QR' AND ended_at >= started_at
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ended_at DESC) = 1
)
SELECT started_at::DATE AS ride_date, member_casual, COUNT(*)::BIGINT AS rides,
       SUM((epoch_us(ended_at) - epoch_us(started_at)) // 1000000)::BIGINT AS total_ride_length
FROM latest GROUP BY ALL
