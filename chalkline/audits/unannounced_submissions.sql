SELECT source AS topic, submission_id, completed_date,
    count(DISTINCT message_id) FILTER (sent_at < completed_date) AS earlier_messages
FROM submissions LEFT JOIN messages m ON m.topic = source AND named_id = submission_id
WHERE completed_date IS NOT NULL
GROUP BY source, submission_id, completed_date
HAVING count(*) FILTER (sent_at >= completed_date) = 0
