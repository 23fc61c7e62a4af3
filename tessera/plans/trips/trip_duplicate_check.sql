-- Raw rows, distinct ids, repeated ids and exact repeats of each export.
SELECT 'old' AS source, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT trip_id)::BIGINT AS distinct_ids,
       (SELECT COUNT(*) FROM (SELECT trip_id FROM trips_old GROUP BY trip_id HAVING COUNT(*) > 1))::BIGINT AS repeated_ids,
       (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips_old)))::BIGINT AS exact_repeats
FROM trips_old
UNION ALL
SELECT 'new', COUNT(*)::BIGINT, COUNT(DISTINCT ride_id)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT ride_id FROM trips_new GROUP BY ride_id HAVING COUNT(*) > 1))::BIGINT,
       (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips_new)))::BIGINT
FROM trips_new
