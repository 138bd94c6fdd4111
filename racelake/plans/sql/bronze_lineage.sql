SELECT session_key, driver_number, position, date, CAST(NULLIF(regexp_extract(source_file, '(^|/)year=(\d+)(/|$)', 2), '') AS INTEGER) AS year, NULLIF(regexp_extract(source_file, '(^|/)round=([^/]+)/', 2), '') AS round, CAST(strptime(NULLIF(regexp_extract(source_file, '.*(\d{8}T\d{6})', 1), ''), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS batch_stamp
FROM raw_positions
