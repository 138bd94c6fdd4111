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
typed_drivers AS (
  SELECT session_key, meeting_key, driver_number, name_acronym, full_name, team_name, team_colour, country_code, headshot_url, ingested_at, source_file
  FROM raw_drivers
),
latest_drivers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, name_acronym DESC NULLS LAST, full_name DESC NULLS LAST, team_name DESC NULLS LAST, team_colour DESC NULLS LAST, country_code DESC NULLS LAST, headshot_url DESC NULLS LAST) AS rn
    FROM typed_drivers
  ) WHERE rn = 1
),
silver_drivers AS (
  SELECT * FROM (SELECT session_key, meeting_key, driver_number, name_acronym, full_name, team_name, team_colour, country_code, headshot_url, ingested_at, source_file FROM latest_drivers) WHERE driver_number IS NOT NULL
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
silver_pit_stops AS (
  SELECT * FROM (SELECT session_key, meeting_key, driver_number, lap_number, CASE WHEN isnan(pit_duration) THEN NULL ELSE pit_duration END AS pit_duration, date, ingested_at, source_file FROM latest_pit_stops) WHERE pit_duration IS NOT NULL AND pit_duration > 0 AND pit_duration < 120
),
races AS (SELECT * FROM silver_sessions WHERE session_type = 'Race'),
dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY session_key DESC NULLS LAST, ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, name_acronym DESC NULLS LAST, full_name DESC NULLS LAST, team_name DESC NULLS LAST, team_colour DESC NULLS LAST, country_code DESC NULLS LAST, headshot_url DESC NULLS LAST) AS rn
    FROM silver_drivers
  ) WHERE rn = 1
),
pita AS (
  SELECT d.team_name, r.circuit_short_name, count(*) AS total_pit_stops, round(min(p.pit_duration), 3) AS fastest_pit_seconds,
         CASE WHEN count(p.pit_duration) > 0 THEN CAST((2 * CAST(sum(CAST(round(p.pit_duration * 1000) AS BIGINT)) AS BIGINT) + count(p.pit_duration)) // (2 * count(p.pit_duration)) AS DOUBLE) / 1000.0 END AS avg_pit_seconds,
         round(max(p.pit_duration), 3) AS slowest_pit_seconds
  FROM silver_pit_stops p JOIN races r ON r.session_key = p.session_key LEFT JOIN dim d ON d.driver_number = p.driver_number
  GROUP BY ALL
)
SELECT * FROM pita ORDER BY avg_pit_seconds NULLS FIRST, team_name NULLS FIRST, circuit_short_name NULLS FIRST
