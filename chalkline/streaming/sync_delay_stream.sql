WITH delays AS (
    SELECT submission_id, created_by AS user_id, completed_day,
        min(epoch_us(sent_at) - epoch_us(completed_date)) AS micros
    FROM announced WHERE topic = 'observation' AND completed_date IS NOT NULL GROUP BY ALL)
SELECT state, district, date_trunc('month', completed_day)::DATE AS month, count(*) AS submissions,
    count(*) FILTER (micros <= 3600000000) AS within_hour,
    count(*) FILTER (micros > 3600000000 AND micros <= 86400000000) AS within_day,
    count(*) FILTER (micros > 86400000000) AS later
FROM delays JOIN profiles USING (user_id) GROUP BY ALL
