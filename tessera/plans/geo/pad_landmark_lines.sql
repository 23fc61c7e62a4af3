-- Line end points and distance label from each launch pad to its nearest landmark of each kind.
WITH d AS (
    SELECT p.launchpad_id, p.name AS pad_name, l.kind, l.landmark_id, l.name AS landmark_name,
           p.latitude AS pad_latitude, p.longitude AS pad_longitude,
           l.latitude AS landmark_latitude, l.longitude AS landmark_longitude,
           pow(sin(radians(l.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(l.latitude)) * pow(sin(radians(l.longitude - p.longitude) / 2), 2) AS a
    FROM launchpads p CROSS JOIN landmarks l
), nearest AS (
    SELECT *, 2 * 6373.0 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1))) AS distance_km
    FROM d
    QUALIFY row_number() OVER (PARTITION BY launchpad_id, kind ORDER BY a, landmark_id) = 1
)
SELECT launchpad_id, pad_name, kind, landmark_id, landmark_name, pad_latitude, pad_longitude,
       landmark_latitude, landmark_longitude, distance_km, printf('%10.2f KM', distance_km) AS distance_label
FROM nearest
