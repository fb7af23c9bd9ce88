WITH latest AS (
    SELECT DISTINCT ON (entity_id, solution_id) solution_id, entity_id, district_id, score
    FROM visits JOIN entities e USING (entity_id) JOIN districts USING (entity_id)
    WHERE solution_id IS NOT NULL AND isfinite(score) AND e.entity_type = 'school'
    ORDER BY completed_date DESC, submission_id DESC)
SELECT *, rank() OVER (league ORDER BY score DESC) AS district_rank, count(*) OVER league AS peers,
    avg(score) OVER league AS district_mean
FROM latest WINDOW league AS (PARTITION BY solution_id, district_id)
