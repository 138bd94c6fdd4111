SELECT CASE WHEN NOT isnan(try_cast(json_extract_string(e, '$.session_key') AS DOUBLE)) AND floor(try_cast(json_extract_string(e, '$.session_key') AS DOUBLE)) = try_cast(json_extract_string(e, '$.session_key') AS DOUBLE) THEN CAST(try_cast(json_extract_string(e, '$.session_key') AS DOUBLE) AS BIGINT) END AS session_key, CASE WHEN NOT isnan(try_cast(json_extract_string(e, '$.driver_number') AS DOUBLE)) AND floor(try_cast(json_extract_string(e, '$.driver_number') AS DOUBLE)) = try_cast(json_extract_string(e, '$.driver_number') AS DOUBLE) THEN CAST(try_cast(json_extract_string(e, '$.driver_number') AS DOUBLE) AS BIGINT) END AS driver_number,
       CAST(CASE WHEN NOT isnan(try_cast(json_extract_string(e, '$.lap_number') AS DOUBLE)) AND floor(try_cast(json_extract_string(e, '$.lap_number') AS DOUBLE)) = try_cast(json_extract_string(e, '$.lap_number') AS DOUBLE) THEN CAST(try_cast(json_extract_string(e, '$.lap_number') AS DOUBLE) AS BIGINT) END AS INTEGER) AS lap_number, try_cast(json_extract_string(e, '$.lap_duration') AS DOUBLE) AS lap_duration,
       try_cast(lower(json_extract_string(e, '$.is_pit_out_lap')) AS BOOLEAN) AS is_pit_out_lap,
       CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.date_start')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(json_extract_string(e, '$.date_start')), '(Z|[+-]\d{2}:\d{2})$') THEN trim(json_extract_string(e, '$.date_start')) ELSE trim(json_extract_string(e, '$.date_start')) || 'Z' END AS TIMESTAMPTZ)) END AS date_start
FROM (SELECT CAST(unnest(json_extract(body, '$[*]')) AS VARCHAR) AS e FROM feed_responses WHERE endpoint = 'laps' AND status = 200)
