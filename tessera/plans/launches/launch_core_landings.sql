-- One row per core of every launch with its landing fields.
WITH c AS (SELECT id, flight_number, unnest(cores) AS c, generate_subscripts(cores, 1) AS pos FROM launches)
SELECT id, flight_number, pos::INT AS core_position, struct_extract(c, 'core') AS core,
       struct_extract(c, 'landing_attempt') AS landing_attempt, struct_extract(c, 'landing_success') AS landing_success,
       struct_extract(c, 'landing_type') AS landing_type, struct_extract(c, 'landpad') AS landpad,
       (CASE WHEN struct_extract(c, 'landing_success') IS NULL THEN 'None'
             WHEN struct_extract(c, 'landing_success') THEN 'True' ELSE 'False' END)
         || ' ' || COALESCE(struct_extract(c, 'landing_type'), 'None') AS outcome
FROM c
