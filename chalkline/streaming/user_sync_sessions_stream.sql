WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at))
        OVER (PARTITION BY created_by ORDER BY sent_at) > 1800000000 AS is_break
    FROM (SELECT DISTINCT message_id, topic, sent_at, created_by FROM announced)
    WHERE created_by IS NOT NULL)
SELECT created_by AS user_id, min(sent_at) AS session_start, max(sent_at) AS session_end,
    count(*) AS messages, count(*) FILTER (topic = 'observation') AS observation_messages
FROM (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY created_by ORDER BY sent_at) AS session_no
    FROM gaps)
GROUP BY created_by, session_no
