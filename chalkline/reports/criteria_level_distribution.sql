WITH latest AS (
    SELECT DISTINCT ON (entity_id, solution_id) submission_id, entity_id, solution_id
    FROM visits WHERE solution_id IS NOT NULL ORDER BY completed_date DESC, submission_id DESC)
SELECT *, entities / sum(entities) OVER (PARTITION BY solution_id, criteria_id, district_id) AS share
FROM (
    SELECT solution_id, result.criteria_id, district_id, coalesce(result.score, '') AS level,
        count(*) AS entities
    FROM latest JOIN criterion_results USING (submission_id) JOIN districts USING (entity_id)
    GROUP BY ALL)
