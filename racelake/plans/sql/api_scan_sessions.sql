SELECT response_id, CASE WHEN NOT isnan(try_cast(json_extract_string(e, '$.session_key') AS DOUBLE)) AND floor(try_cast(json_extract_string(e, '$.session_key') AS DOUBLE)) = try_cast(json_extract_string(e, '$.session_key') AS DOUBLE) THEN CAST(try_cast(json_extract_string(e, '$.session_key') AS DOUBLE) AS BIGINT) END AS session_key, CASE WHEN NOT isnan(try_cast(json_extract_string(e, '$.meeting_key') AS DOUBLE)) AND floor(try_cast(json_extract_string(e, '$.meeting_key') AS DOUBLE)) = try_cast(json_extract_string(e, '$.meeting_key') AS DOUBLE) THEN CAST(try_cast(json_extract_string(e, '$.meeting_key') AS DOUBLE) AS BIGINT) END AS meeting_key,
       json_extract_string(e, '$.session_type') AS session_type, CAST(CASE WHEN NOT isnan(try_cast(json_extract_string(e, '$.year') AS DOUBLE)) AND floor(try_cast(json_extract_string(e, '$.year') AS DOUBLE)) = try_cast(json_extract_string(e, '$.year') AS DOUBLE) THEN CAST(try_cast(json_extract_string(e, '$.year') AS DOUBLE) AS BIGINT) END AS INTEGER) AS year,
       CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.date_end')), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(trim(json_extract_string(e, '$.date_end')), '(Z|[+-]\d{2}:\d{2})$') THEN trim(json_extract_string(e, '$.date_end')) ELSE trim(json_extract_string(e, '$.date_end')) || 'Z' END AS TIMESTAMPTZ)) END AS date_end
FROM (SELECT response_id, CAST(unnest(json_extract(body, '$[*]')) AS VARCHAR) AS e FROM feed_responses WHERE endpoint = 'sessions' AND status = 200)
