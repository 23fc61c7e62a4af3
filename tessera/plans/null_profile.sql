-- Missing values per column of the launches table.
SELECT 'id' AS "column", 1 AS position, COUNT(*) FILTER (WHERE "id" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "id" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'flight_number' AS "column", 2 AS position, COUNT(*) FILTER (WHERE "flight_number" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "flight_number" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'name' AS "column", 3 AS position, COUNT(*) FILTER (WHERE "name" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "name" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'date_utc' AS "column", 4 AS position, COUNT(*) FILTER (WHERE "date_utc" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "date_utc" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'rocket' AS "column", 5 AS position, COUNT(*) FILTER (WHERE "rocket" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "rocket" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'launchpad' AS "column", 6 AS position, COUNT(*) FILTER (WHERE "launchpad" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "launchpad" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'success' AS "column", 7 AS position, COUNT(*) FILTER (WHERE "success" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "success" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'payloads' AS "column", 8 AS position, COUNT(*) FILTER (WHERE "payloads" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "payloads" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'cores' AS "column", 9 AS position, COUNT(*) FILTER (WHERE "cores" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "cores" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
UNION ALL
SELECT 'upcoming' AS "column", 10 AS position, COUNT(*) FILTER (WHERE "upcoming" IS NULL)::BIGINT AS null_count, 100.0 * COUNT(*) FILTER (WHERE "upcoming" IS NULL) / NULLIF(COUNT(*), 0) AS null_pct FROM launches
