WITH calendar AS (
    SELECT program_id,
        unnest(generate_series(min(completed_day), max(completed_day), INTERVAL 1 DAY))::DATE AS day
    FROM visits GROUP BY program_id)
SELECT program_id, day, count(*) FILTER (completed_day = day) AS finished,
    count(*) FILTER (completed_day >= day - 6) AS finished_7_days, count(*) AS finished_to_date,
    count(DISTINCT entity_id) AS entities_to_date
FROM calendar JOIN visits USING (program_id)
WHERE completed_day <= day GROUP BY ALL
