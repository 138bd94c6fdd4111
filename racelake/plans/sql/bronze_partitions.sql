SELECT 'sessions' AS entity, CAST(NULLIF(regexp_extract(source_file, '(^|/)year=(\d+)(/|$)', 2), '') AS INTEGER) AS year, NULLIF(regexp_extract(source_file, '(^|/)round=([^/]+)/', 2), '') AS round, CAST(strptime(NULLIF(regexp_extract(source_file, '.*(\d{8}T\d{6})', 1), ''), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS batch_stamp, count(*) AS rows FROM raw_sessions GROUP BY ALL
UNION ALL
SELECT 'drivers' AS entity, CAST(NULLIF(regexp_extract(source_file, '(^|/)year=(\d+)(/|$)', 2), '') AS INTEGER) AS year, NULLIF(regexp_extract(source_file, '(^|/)round=([^/]+)/', 2), '') AS round, CAST(strptime(NULLIF(regexp_extract(source_file, '.*(\d{8}T\d{6})', 1), ''), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS batch_stamp, count(*) AS rows FROM raw_drivers GROUP BY ALL
UNION ALL
SELECT 'laps' AS entity, CAST(NULLIF(regexp_extract(source_file, '(^|/)year=(\d+)(/|$)', 2), '') AS INTEGER) AS year, NULLIF(regexp_extract(source_file, '(^|/)round=([^/]+)/', 2), '') AS round, CAST(strptime(NULLIF(regexp_extract(source_file, '.*(\d{8}T\d{6})', 1), ''), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS batch_stamp, count(*) AS rows FROM raw_laps GROUP BY ALL
UNION ALL
SELECT 'pit_stops' AS entity, CAST(NULLIF(regexp_extract(source_file, '(^|/)year=(\d+)(/|$)', 2), '') AS INTEGER) AS year, NULLIF(regexp_extract(source_file, '(^|/)round=([^/]+)/', 2), '') AS round, CAST(strptime(NULLIF(regexp_extract(source_file, '.*(\d{8}T\d{6})', 1), ''), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS batch_stamp, count(*) AS rows FROM raw_pit_stops GROUP BY ALL
UNION ALL
SELECT 'positions' AS entity, CAST(NULLIF(regexp_extract(source_file, '(^|/)year=(\d+)(/|$)', 2), '') AS INTEGER) AS year, NULLIF(regexp_extract(source_file, '(^|/)round=([^/]+)/', 2), '') AS round, CAST(strptime(NULLIF(regexp_extract(source_file, '.*(\d{8}T\d{6})', 1), ''), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS batch_stamp, count(*) AS rows FROM raw_positions GROUP BY ALL
