WITH lagging AS (
    SELECT topic, make_timestamp(epoch_us(sent_at))::DATE AS day,
        max(epoch_us(sent_at)) OVER (PARTITION BY topic ORDER BY message_id) - epoch_us(sent_at)
            AS micros
    FROM (SELECT DISTINCT message_id, topic, sent_at FROM submission_messages))
SELECT topic, day, count(*) AS messages, count(*) FILTER (micros > 3600000000) AS late_1_hour,
    count(*) FILTER (micros > 86400000000) AS late_1_day, max(micros) // 1000000 AS max_late_seconds
FROM lagging GROUP BY ALL
