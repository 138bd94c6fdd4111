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
d AS (SELECT dr.driver_number, dr.team_name, s.date_start, dr.session_key FROM silver_drivers dr JOIN silver_sessions s ON s.session_key = dr.session_key),
o AS (SELECT *, lag(team_name) OVER w AS prev, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY driver_number ORDER BY date_start NULLS FIRST, session_key NULLS FIRST)),
f AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM team_name THEN 1 ELSE 0 END)
      OVER (PARTITION BY driver_number ORDER BY date_start NULLS FIRST, session_key NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM o),
g AS (SELECT driver_number, run, any_value(team_name) AS team_name,
      first(date_start ORDER BY date_start NULLS FIRST, session_key NULLS FIRST) AS valid_from, count(*) AS sessions FROM f GROUP BY ALL)
SELECT driver_number, team_name, valid_from, lead(valid_from) OVER (PARTITION BY driver_number ORDER BY run) AS valid_to, sessions FROM g
