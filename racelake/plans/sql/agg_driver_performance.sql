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
dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY session_key DESC NULLS LAST, ingested_at DESC, source_file DESC, meeting_key DESC NULLS LAST, name_acronym DESC NULLS LAST, full_name DESC NULLS LAST, team_name DESC NULLS LAST, team_colour DESC NULLS LAST, country_code DESC NULLS LAST, headshot_url DESC NULLS LAST) AS rn
    FROM silver_drivers
  ) WHERE rn = 1
),
final AS (
  SELECT session_key, driver_number, position AS final_position FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY date DESC NULLS LAST, position ASC) AS rn
    FROM silver_positions WHERE session_key IN (SELECT session_key FROM races)
  ) WHERE rn = 1
),
lapm AS (
  SELECT session_key, driver_number, count(lap_number) AS total_laps, min(lap_duration) AS fastest,
         CAST(sum(CAST(round(lap_duration * 1000) AS BIGINT)) AS BIGINT) AS lap_ms, count(lap_duration) AS lap_n
  FROM silver_laps WHERE session_key IN (SELECT session_key FROM races) GROUP BY ALL
),
pitm AS (
  SELECT session_key, driver_number, count(lap_number) AS total_pit_stops, min(pit_duration) AS fastest,
         CAST(sum(CAST(round(pit_duration * 1000) AS BIGINT)) AS BIGINT) AS pit_ms, count(pit_duration) AS pit_n
  FROM silver_pit_stops WHERE session_key IN (SELECT session_key FROM races) GROUP BY ALL
),
results AS (
  SELECT r.session_key, r.meeting_key, r.circuit_short_name, r.country_name, r.date_start, f.driver_number,
         d.name_acronym, d.full_name, d.team_name, f.final_position, l.total_laps, round(l.fastest, 3) AS fastest_lap_seconds,
         CASE WHEN l.lap_n > 0 THEN CAST((2 * l.lap_ms + l.lap_n) // (2 * l.lap_n) AS DOUBLE) / 1000.0 END AS avg_lap_seconds, l.lap_ms / 1000.0 AS total_race_time_seconds,
         coalesce(p.total_pit_stops, 0) AS total_pit_stops, round(p.fastest, 3) AS fastest_pit_seconds,
         CASE WHEN p.pit_n > 0 THEN CAST((2 * p.pit_ms + p.pit_n) // (2 * p.pit_n) AS DOUBLE) / 1000.0 END AS avg_pit_seconds
  FROM final f JOIN races r ON r.session_key = f.session_key
  LEFT JOIN lapm l ON l.session_key = f.session_key AND l.driver_number = f.driver_number
  LEFT JOIN pitm p ON p.session_key = f.session_key AND p.driver_number = f.driver_number
  LEFT JOIN dim d ON d.driver_number = f.driver_number
),
perf AS (
  SELECT driver_number, name_acronym, full_name, team_name, count(*) AS races_completed,
         count(*) FILTER (WHERE final_position = 1) AS wins, count(*) FILTER (WHERE final_position <= 3) AS podiums,
         count(*) FILTER (WHERE final_position <= 10) AS points_finishes,
         CASE WHEN count(final_position) > 0 THEN CAST((200 * CAST(sum(final_position) AS BIGINT) + count(final_position)) // (2 * count(final_position)) AS DOUBLE) / 100.0 END AS avg_final_position,
         CASE WHEN count(fastest_lap_seconds) > 0 THEN CAST((2 * CAST(sum(CAST(round(fastest_lap_seconds * 1000) AS BIGINT)) AS BIGINT) + count(fastest_lap_seconds)) // (2 * count(fastest_lap_seconds)) AS DOUBLE) / 1000.0 END AS avg_fastest_lap,
         CASE WHEN count(total_pit_stops) > 0 THEN CAST((200 * CAST(sum(total_pit_stops) AS BIGINT) + count(total_pit_stops)) // (2 * count(total_pit_stops)) AS DOUBLE) / 100.0 END AS avg_pit_stops_per_race
  FROM results GROUP BY ALL
)
SELECT * FROM perf ORDER BY wins DESC, avg_final_position NULLS FIRST, driver_number
