-- Every readable launch document with its nested fields as dotted columns.
WITH readable AS MATERIALIZED (
  SELECT object_id, fetched_at, body::JSON AS b
  FROM launch_documents
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT object_id, fetched_at,
       b->>'$.id' AS id,
       b->>'$.name' AS name,
       CAST(b->>'$.flight_number' AS BIGINT) AS flight_number,
       b->>'$.date_utc' AS date_utc,
       b->>'$.rocket' AS rocket,
       CAST(b->>'$.success' AS BOOLEAN) AS success,
       b->>'$.details' AS details,
       CAST(b->>'$.fairings.reused' AS BOOLEAN) AS "fairings.reused",
       CAST(b->>'$.fairings.recovered' AS BOOLEAN) AS "fairings.recovered",
       b->>'$.links.patch.small' AS "links.patch.small",
       b->>'$.links.patch.large' AS "links.patch.large",
       b->>'$.links.webcast' AS "links.webcast",
       from_json(b->'$.payloads', '["VARCHAR"]') AS payloads,
       from_json(b->'$.cores', '[{"core": "VARCHAR", "flight": "INTEGER", "landing_success": "BOOLEAN"}]') AS cores,
       list_sort(list_filter(json_keys(b), lambda k: k NOT IN (
         'id', 'name', 'flight_number', 'date_utc', 'rocket', 'success', 'details',
         'fairings', 'links', 'payloads', 'cores'))) AS undeclared
FROM readable
