WITH
typed_sessions AS (
  SELECT session_key, meeting_key, session_name, session_type, circuit_key, circuit_short_name, country_name, location, year, CASE WHEN regexp_full_match(trim(date_start), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_start), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_start) ELSE trim(date_start) || 'Z' END AS TIMESTAMPTZ)) END AS date_start, CASE WHEN regexp_full_match(trim(date_end), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_end), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_end) ELSE trim(date_end) || 'Z' END AS TIMESTAMPTZ)) END AS date_end, ingested_at, source_file
  FROM raw_sessions
),
latest_sessions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, session_name DESC NULLS LAST, session_type DESC NULLS LAST, circuit_key DESC NULLS LAST, circuit_short_name DESC NULLS LAST, country_name DESC NULLS LAST, location DESC NULLS LAST, year DESC NULLS LAST, date_start DESC NULLS LAST, date_end DESC NULLS LAST) AS rn
    FROM typed_sessions
  ) WHERE rn = 1
),
silver_sessions AS (
  SELECT * FROM (SELECT session_key, meeting_key, session_name, session_type, circuit_key, circuit_short_name, country_name, location, year, date_start, date_end, ingested_at, source_file FROM latest_sessions) WHERE session_key IS NOT NULL
),
typed_laps AS (
  SELECT session_key, meeting_key, driver_number, lap_number, lap_duration, duration_sector_1, duration_sector_2, duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, CASE WHEN regexp_full_match(trim(date_start), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_start), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_start) ELSE trim(date_start) || 'Z' END AS TIMESTAMPTZ)) END AS date_start, ingested_at, source_file
  FROM raw_laps
),
latest_laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, lap_duration DESC NULLS LAST, duration_sector_1 DESC NULLS LAST, duration_sector_2 DESC NULLS LAST, duration_sector_3 DESC NULLS LAST, i1_speed DESC NULLS LAST, i2_speed DESC NULLS LAST, st_speed DESC NULLS LAST, is_pit_out_lap DESC NULLS LAST, date_start DESC NULLS LAST) AS rn
    FROM typed_laps
  ) WHERE rn = 1
),
silver_laps AS (
  SELECT * FROM (SELECT session_key, meeting_key, driver_number, lap_number, CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END AS lap_duration, CASE WHEN isnan(duration_sector_1) THEN NULL ELSE duration_sector_1 END AS duration_sector_1, CASE WHEN isnan(duration_sector_2) THEN NULL ELSE duration_sector_2 END AS duration_sector_2, CASE WHEN isnan(duration_sector_3) THEN NULL ELSE duration_sector_3 END AS duration_sector_3, CASE WHEN isnan(i1_speed) THEN NULL ELSE i1_speed END AS i1_speed, CASE WHEN isnan(i2_speed) THEN NULL ELSE i2_speed END AS i2_speed, CASE WHEN isnan(st_speed) THEN NULL ELSE st_speed END AS st_speed, is_pit_out_lap, date_start, ingested_at, source_file FROM latest_laps) WHERE lap_duration IS NOT NULL AND lap_duration > 0
),
races AS (SELECT * FROM silver_sessions WHERE session_type = 'Race')
SELECT r.circuit_short_name, count(*) AS laps, sum(CAST(round(l.lap_duration * 1000) AS BIGINT)) / count(*) / 1000.0 AS avg_lap_seconds,
       quantile_cont(l.lap_duration, 0.5) AS median_lap_seconds, min(l.lap_duration) AS fastest_lap_seconds
FROM silver_laps l JOIN races r ON r.session_key = l.session_key GROUP BY ALL
