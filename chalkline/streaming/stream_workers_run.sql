WITH written AS (
    SELECT 'observation' AS topic, 'answers' AS worker, submission_id FROM observation_answers
    UNION ALL
    SELECT topic, 'answers', submission_id
    FROM announced JOIN responses USING (source, submission_id) WHERE topic = 'survey'
    UNION ALL
    SELECT topic, 'evidence', submission_id
    FROM announced JOIN evidence USING (source, submission_id))
SELECT w.topic, w.worker,
    (SELECT count(*) FROM submission_messages m WHERE m.topic = w.topic) AS messages_read,
    count(submission_id) AS rows_written, count(DISTINCT submission_id) AS submissions_written
FROM (VALUES
    ('observation', 'answers'), ('observation', 'evidence'),
    ('survey', 'answers'), ('survey', 'evidence')) w(topic, worker)
LEFT JOIN written USING (topic, worker)
GROUP BY w.topic, w.worker
