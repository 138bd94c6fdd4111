WITH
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
silver_pit_stops AS (
  SELECT * FROM (SELECT session_key, meeting_key, driver_number, lap_number, CASE WHEN isnan(pit_duration) THEN NULL ELSE pit_duration END AS pit_duration, date, ingested_at, source_file FROM latest_pit_stops) WHERE pit_duration IS NOT NULL AND pit_duration > 0 AND pit_duration < 120
)
SELECT session_key, meeting_key, driver_number, lap_number, pit_duration, date FROM silver_pit_stops
