SELECT topic, coalesce(program_id, '') AS program_id,
    to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    count(*) AS messages, count(completed_date) AS finished_messages, max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT message_id, topic, sent_at, program_id, completed_date FROM announced)
GROUP BY ALL
