-- Launch pads ranked by closeness to the Equator.
SELECT launchpad_id, name, abs(latitude) AS abs_latitude, 6373 * abs(latitude) * pi() / 180 AS distance_km,
       (row_number() OVER (ORDER BY abs(latitude), name))::INT AS rank
FROM launchpads
