WITH steps AS (
    SELECT solution_id, result.criteria_id, lag(result.score) OVER history AS from_level,
        result.score AS to_level, completed_day - lag(completed_day) OVER history AS days
    FROM criterion_results JOIN visits USING (submission_id)
    WHERE entity_id IS NOT NULL AND solution_id IS NOT NULL AND result.score != ''
    WINDOW history AS (
        PARTITION BY entity_id, solution_id, result.criteria_id
        ORDER BY completed_date, submission_id))
SELECT * EXCLUDE (days), count(*) AS transitions, avg(days) AS mean_days
FROM steps WHERE from_level IS NOT NULL
GROUP BY ALL
