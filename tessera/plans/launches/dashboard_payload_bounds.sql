-- Smallest and largest payload mass.
WITH obj AS (
    SELECT object_id, endpoint, fetched_at, body FROM api_objects
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_extract_string(body, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetched_at DESC) = 1
),
kept AS (
    SELECT l.id, CAST(substr(l.date_utc, 1, 10) AS DATE) AS Date, r.name AS BoosterVersion,
           l.launchpad, l.payloads[1] AS payload_id, l.cores[1] AS c
    FROM launches l JOIN rockets r ON r.rocket_id = l.rocket
    WHERE len(l.cores) = 1 AND len(l.payloads) = 1
      AND CAST(substr(l.date_utc, 1, 10) AS DATE) <= DATE '2020-11-13' AND r.name = 'Kestrel 9'
),
e0 AS (
    SELECT (row_number() OVER (ORDER BY Date, id))::INT AS FlightNumber, Date, BoosterVersion,
           TRY_CAST(json_extract_string(p.body, '$.mass_kg') AS DOUBLE) AS PayloadMass,
           json_extract_string(p.body, '$.orbit') AS Orbit, lp.name AS LaunchSite,
           (CASE WHEN struct_extract(c, 'landing_success') IS NULL THEN 'None'
                 WHEN struct_extract(c, 'landing_success') THEN 'True' ELSE 'False' END)
             || ' ' || COALESCE(struct_extract(c, 'landing_type'), 'None') AS Outcome,
           struct_extract(c, 'flight') AS Flights, struct_extract(c, 'gridfins') AS GridFins,
           struct_extract(c, 'reused') AS Reused, struct_extract(c, 'legs') AS Legs,
           struct_extract(c, 'landpad') AS LandingPad,
           TRY_CAST(json_extract_string(co.body, '$.block') AS INTEGER) AS Block,
           TRY_CAST(json_extract_string(co.body, '$.reuse_count') AS INTEGER) AS ReusedCount,
           json_extract_string(co.body, '$.serial') AS Serial,
           lp.longitude AS Longitude, lp.latitude AS Latitude
    FROM kept
    LEFT JOIN launchpads lp ON lp.launchpad_id = kept.launchpad
    LEFT JOIN obj p ON p.object_id = kept.payload_id AND p.endpoint = 'payloads'
    LEFT JOIN obj co ON co.object_id = struct_extract(kept.c, 'core') AND co.endpoint = 'cores'
),
enriched AS (
    SELECT FlightNumber, Date, BoosterVersion, COALESCE(PayloadMass, AVG(PayloadMass) OVER ()) AS PayloadMass,
           Orbit, LaunchSite, Outcome, Flights, GridFins, Reused, Legs, LandingPad, Block, ReusedCount,
           Serial, Longitude, Latitude
    FROM e0
),
labelled AS (
    SELECT *, (CASE WHEN Outcome IN ('False Ocean', 'False ASDS', 'False RTLS', 'None None', 'None ASDS')
                    THEN 0 ELSE 1 END)::INT AS Class
    FROM enriched
)
SELECT MIN(PayloadMass) AS min_payload, MAX(PayloadMass) AS max_payload FROM enriched
