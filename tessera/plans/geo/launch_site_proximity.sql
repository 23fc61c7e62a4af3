-- Nearest landmark of each kind per launch pad, haversine distance on a 6373 km sphere.
WITH d AS (
    SELECT p.launchpad_id, p.name AS pad_name, l.kind, l.landmark_id, l.name AS landmark_name,
           pow(sin(radians(l.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(l.latitude)) * pow(sin(radians(l.longitude - p.longitude) / 2), 2) AS a
    FROM launchpads p CROSS JOIN landmarks l
)
SELECT launchpad_id, pad_name, kind, landmark_id, landmark_name,
       2 * 6373.0 * atan2(sqrt(least(greatest(a, 0), 1)), sqrt(1 - least(greatest(a, 0), 1))) AS distance_km
FROM d
QUALIFY row_number() OVER (PARTITION BY launchpad_id, kind ORDER BY a, landmark_id) = 1
