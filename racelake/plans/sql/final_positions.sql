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
),
races AS (SELECT * FROM silver_sessions WHERE session_type = 'Race'),
final AS (
  SELECT session_key, driver_number, position AS final_position FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY date DESC NULLS LAST, position ASC) AS rn
    FROM silver_positions WHERE session_key IN (SELECT session_key FROM races)
  ) WHERE rn = 1
)
SELECT * FROM final
