WITH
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
dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY session_key DESC NULLS LAST, ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, name_acronym DESC NULLS LAST, full_name DESC NULLS LAST, team_name DESC NULLS LAST, team_colour DESC NULLS LAST, country_code DESC NULLS LAST, headshot_url DESC NULLS LAST) AS rn
    FROM silver_drivers
  ) WHERE rn = 1
)
SELECT driver_number, name_acronym, full_name, team_name, team_colour, country_code, headshot_url FROM dim ORDER BY driver_number NULLS FIRST
