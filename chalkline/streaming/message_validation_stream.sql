SELECT message_id, topic,
    CASE WHEN topic NOT IN ('observation', 'survey') THEN 'unknown_topic'
        WHEN NOT is_object THEN 'malformed'
        WHEN regexp_full_match(named_id, '[0-9a-f]{24}') IS NOT TRUE THEN 'bad_id'
        WHEN s.source IS NULL THEN 'unknown_submission'
        ELSE 'ok' END AS outcome,
    CASE WHEN outcome IN ('ok', 'unknown_submission') THEN named_id END AS submission_id
FROM messages LEFT JOIN submissions s ON s.source = topic AND s.submission_id = named_id
