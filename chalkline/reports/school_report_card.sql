WITH latest AS (
    SELECT DISTINCT ON (entity_id, solution_id) solution_id, entity_id, district_id, submission_id
    FROM visits JOIN entities e USING (entity_id) JOIN districts USING (entity_id)
    WHERE solution_id IS NOT NULL AND e.entity_type = 'school'
    ORDER BY completed_date DESC, submission_id DESC),
scores AS (
    SELECT latest.*, theme.external_id AS domain_external_id, theme.score_achieved AS score
    FROM latest JOIN domain_results USING (submission_id) WHERE isfinite(theme.score_achieved))
SELECT *, count(*) OVER alike AS peers, avg(score) OVER alike AS district_mean,
    score - avg(score) OVER alike AS gap
FROM scores WINDOW alike AS (PARTITION BY solution_id, district_id, domain_external_id)
