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
)
SELECT session_key, driver_number, lap_number, lap_duration, timezone('UTC', ingested_at) AS ingested_at, source_file FROM latest_laps
