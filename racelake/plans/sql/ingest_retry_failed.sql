SELECT session_key, endpoint AS failed_endpoint, status,
       CASE WHEN endpoint = 'sessions' THEN ['sessions', 'drivers', 'laps', 'pit', 'position']
            ELSE list_slice(['drivers', 'laps', 'pit', 'position'], greatest(coalesce(list_position(['drivers', 'laps', 'pit', 'position'], endpoint), 1), 1), 4) END AS pending
FROM (SELECT *, row_number() OVER (PARTITION BY session_key ORDER BY response_id) AS rn FROM feed_responses WHERE status <> 200)
WHERE rn = 1
