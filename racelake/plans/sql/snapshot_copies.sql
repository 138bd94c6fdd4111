SELECT 'sessions' AS entity, count(session_key) AS keys, CAST(sum(c) AS BIGINT) AS copies, count(session_key) FILTER (WHERE b > 1) AS multi_copy_keys,
       count(session_key) FILTER (WHERE v > 1) AS changed_keys
FROM (SELECT session_key, count(*) AS c, count(DISTINCT ingested_at) AS b, count(DISTINCT row(meeting_key, session_name, session_type, circuit_key, circuit_short_name, country_name, location, year, date_start, date_end, extra)) AS v
      FROM (SELECT session_key, meeting_key, session_name, session_type, circuit_key, circuit_short_name, country_name, location, year, CASE WHEN regexp_full_match(trim(date_start), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_start), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_start) ELSE trim(date_start) || 'Z' END AS TIMESTAMPTZ)) END AS date_start, CASE WHEN regexp_full_match(trim(date_end), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_end), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_end) ELSE trim(date_end) || 'Z' END AS TIMESTAMPTZ)) END AS date_end, extra, ingested_at FROM (SELECT DISTINCT * FROM raw_sessions)) GROUP BY ALL)
UNION ALL
SELECT 'drivers' AS entity, count(*) AS keys, CAST(sum(c) AS BIGINT) AS copies, count(*) FILTER (WHERE b > 1) AS multi_copy_keys,
       count(*) FILTER (WHERE v > 1) AS changed_keys
FROM (SELECT session_key, driver_number, count(*) AS c, count(DISTINCT ingested_at) AS b, count(DISTINCT row(meeting_key, name_acronym, full_name, team_name, team_colour, country_code, headshot_url, broadcast_name, first_name, last_name)) AS v
      FROM (SELECT session_key, meeting_key, driver_number, name_acronym, full_name, team_name, team_colour, country_code, headshot_url, broadcast_name, first_name, last_name, ingested_at FROM (SELECT DISTINCT * FROM raw_drivers)) GROUP BY ALL)
UNION ALL
SELECT 'laps' AS entity, count(*) AS keys, CAST(sum(c) AS BIGINT) AS copies, count(*) FILTER (WHERE b > 1) AS multi_copy_keys,
       count(*) FILTER (WHERE v > 1) AS changed_keys
FROM (SELECT session_key, driver_number, lap_number, count(*) AS c, count(DISTINCT ingested_at) AS b, count(DISTINCT row(meeting_key, lap_duration, duration_sector_1, duration_sector_2, duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, date_start, segments_sector_1, segments_sector_2, segments_sector_3)) AS v
      FROM (SELECT session_key, meeting_key, driver_number, lap_number, lap_duration, duration_sector_1, duration_sector_2, duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, CASE WHEN regexp_full_match(trim(date_start), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_start), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_start) ELSE trim(date_start) || 'Z' END AS TIMESTAMPTZ)) END AS date_start, segments_sector_1, segments_sector_2, segments_sector_3, ingested_at FROM (SELECT DISTINCT * FROM raw_laps)) GROUP BY ALL)
UNION ALL
SELECT 'pit_stops' AS entity, count(*) AS keys, CAST(sum(c) AS BIGINT) AS copies, count(*) FILTER (WHERE b > 1) AS multi_copy_keys,
       count(*) FILTER (WHERE v > 1) AS changed_keys
FROM (SELECT session_key, driver_number, lap_number, count(*) AS c, count(DISTINCT ingested_at) AS b, count(DISTINCT row(meeting_key, pit_duration, date)) AS v
      FROM (SELECT session_key, meeting_key, driver_number, lap_number, pit_duration, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) END AS date, ingested_at FROM (SELECT DISTINCT * FROM raw_pit_stops)) GROUP BY ALL)
UNION ALL
SELECT 'positions' AS entity, count(*) AS keys, CAST(sum(c) AS BIGINT) AS copies, count(*) FILTER (WHERE b > 1) AS multi_copy_keys,
       count(*) FILTER (WHERE v > 1) AS changed_keys
FROM (SELECT session_key, driver_number, date, count(*) AS c, count(DISTINCT ingested_at) AS b, count(DISTINCT row(meeting_key, position)) AS v
      FROM (SELECT session_key, meeting_key, driver_number, position, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) END AS date, ingested_at FROM (SELECT DISTINCT * FROM raw_positions)) GROUP BY ALL)
