WITH
typed_laps AS (
  SELECT session_key, meeting_key, driver_number, lap_number, lap_duration, duration_sector_1, duration_sector_2, duration_sector_3, i1_speed, i2_speed, st_speed, is_pit_out_lap, CASE WHEN regexp_full_match(trim(date_start), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date_start), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date_start) ELSE trim(date_start) || 'Z' END AS TIMESTAMPTZ)) END AS date_start, ingested_at, source_file
  FROM raw_laps
),
typed_positions AS (
  SELECT session_key, meeting_key, driver_number, position, CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(date), '(Z|[+-]\d{2}:\d{2})$') THEN trim(date) ELSE trim(date) || 'Z' END AS TIMESTAMPTZ)) END AS date, ingested_at, source_file
  FROM raw_positions
)
SELECT 'laps' AS entity, k.session_key, count(*) AS late_keys,
       CAST(max(epoch(k.first_at) - epoch(s.first_at)) AS BIGINT) AS max_delay_seconds
FROM (SELECT session_key, driver_number, lap_number, min(ingested_at) AS first_at FROM typed_laps GROUP BY ALL) k
JOIN (SELECT session_key, min(ingested_at) AS first_at FROM typed_laps GROUP BY ALL) s
  ON s.session_key IS NOT DISTINCT FROM k.session_key
WHERE k.first_at > s.first_at GROUP BY ALL
UNION ALL
SELECT 'positions' AS entity, k.session_key, count(*) AS late_keys,
       CAST(max(epoch(k.first_at) - epoch(s.first_at)) AS BIGINT) AS max_delay_seconds
FROM (SELECT session_key, driver_number, date, min(ingested_at) AS first_at FROM typed_positions GROUP BY ALL) k
JOIN (SELECT session_key, min(ingested_at) AS first_at FROM typed_positions GROUP BY ALL) s
  ON s.session_key IS NOT DISTINCT FROM k.session_key
WHERE k.first_at > s.first_at GROUP BY ALL
