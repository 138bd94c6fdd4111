WITH
typed_positions AS (
  SELECT session_key, meeting_key, driver_number, position, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) END AS date, ingested_at, source_file
  FROM raw_positions
),
latest_positions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, position DESC NULLS LAST) AS rn
    FROM typed_positions
  ) WHERE rn = 1
),
silver_positions AS (
  SELECT * FROM (SELECT session_key, meeting_key, driver_number, position, date, ingested_at, source_file FROM latest_positions) WHERE position IS NOT NULL
)
SELECT session_key, meeting_key, driver_number, position, date FROM silver_positions
