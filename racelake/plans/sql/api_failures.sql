SELECT response_id, endpoint, session_key, status, body AS error FROM feed_responses WHERE status <> 200
