-- Latest valid fetch per API object with the fields of its endpoint.
WITH obj AS (
    SELECT object_id, endpoint, fetched_at, body FROM api_objects
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
      AND json_extract_string(body, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY fetched_at DESC) = 1
)
SELECT object_id, endpoint, fetched_at,
       CASE WHEN endpoint = 'payloads' THEN TRY_CAST(json_extract_string(body, '$.mass_kg') AS DOUBLE) END AS mass_kg,
       CASE WHEN endpoint = 'payloads' THEN json_extract_string(body, '$.orbit') END AS orbit,
       CASE WHEN endpoint = 'payloads' THEN CAST(json_extract(body, '$.customers') AS VARCHAR[]) END AS customers,
       CASE WHEN endpoint = 'cores' THEN json_extract_string(body, '$.serial') END AS serial,
       CASE WHEN endpoint = 'cores' THEN TRY_CAST(json_extract_string(body, '$.block') AS INTEGER) END AS block,
       CASE WHEN endpoint = 'cores' THEN TRY_CAST(json_extract_string(body, '$.reuse_count') AS INTEGER) END AS reuse_count
FROM obj
