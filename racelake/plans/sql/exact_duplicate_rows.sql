SELECT 'sessions' AS entity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows, count(DISTINCT CASE WHEN c > 1 THEN source_file END) AS affected_files
FROM (SELECT *, count(*) AS c FROM raw_sessions GROUP BY ALL)
UNION ALL
SELECT 'drivers' AS entity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows, count(DISTINCT CASE WHEN c > 1 THEN source_file END) AS affected_files
FROM (SELECT *, count(*) AS c FROM raw_drivers GROUP BY ALL)
UNION ALL
SELECT 'laps' AS entity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows, count(DISTINCT CASE WHEN c > 1 THEN source_file END) AS affected_files
FROM (SELECT *, count(*) AS c FROM raw_laps GROUP BY ALL)
UNION ALL
SELECT 'pit_stops' AS entity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows, count(DISTINCT CASE WHEN c > 1 THEN source_file END) AS affected_files
FROM (SELECT *, count(*) AS c FROM raw_pit_stops GROUP BY ALL)
UNION ALL
SELECT 'positions' AS entity, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows, count(DISTINCT CASE WHEN c > 1 THEN source_file END) AS affected_files
FROM (SELECT *, count(*) AS c FROM raw_positions GROUP BY ALL)
