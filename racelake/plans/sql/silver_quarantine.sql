WITH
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
typed_pit_stops AS (
  SELECT session_key, meeting_key, driver_number, lap_number, pit_duration, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) END AS date, ingested_at, source_file
  FROM raw_pit_stops
),
latest_pit_stops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, pit_duration DESC NULLS LAST, date DESC NULLS LAST) AS rn
    FROM typed_pit_stops
  ) WHERE rn = 1
),
typed_positions AS (
  SELECT session_key, meeting_key, driver_number, position, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) END AS date, ingested_at, source_file
  FROM raw_positions
),
latest_positions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, position DESC NULLS LAST) AS rn
    FROM typed_positions
  ) WHERE rn = 1
)
SELECT 'laps' AS entity, session_key, driver_number, lap_number AS lap_number,
       CASE WHEN m IS NULL THEN 'null_value' WHEN m <= 0 THEN 'non_positive' END AS reason
FROM (SELECT *, CASE WHEN isnan(lap_duration) THEN NULL ELSE lap_duration END AS m FROM latest_laps) WHERE NOT coalesce(m IS NOT NULL AND m > 0, false)
UNION ALL
SELECT 'pit_stops' AS entity, session_key, driver_number, lap_number AS lap_number,
       CASE WHEN m IS NULL THEN 'null_value' WHEN m <= 0 THEN 'non_positive' WHEN m >= 120 THEN 'too_long' END AS reason
FROM (SELECT *, CASE WHEN isnan(pit_duration) THEN NULL ELSE pit_duration END AS m FROM latest_pit_stops) WHERE NOT coalesce(m IS NOT NULL AND m > 0 AND m < 120, false)
UNION ALL
SELECT 'positions' AS entity, session_key, driver_number, CAST(NULL AS INTEGER) AS lap_number,
       CASE WHEN m IS NULL THEN 'null_value' WHEN m <= 0 THEN 'non_positive' END AS reason
FROM (SELECT *, position AS m FROM latest_positions) WHERE NOT coalesce(m IS NOT NULL, false)
