WITH steps AS (
    SELECT entity_id, created_by, completed_date AS visit, result.score_achieved AS score_before,
        lead(completed_date) OVER history AS next_visit,
        lead(result.score_achieved) OVER history AS score_after,
        list_distinct([p.project_template_id FOR p IN result.improvement_projects]) AS suggested
    FROM criterion_results JOIN visits USING (submission_id)
    WHERE entity_id IS NOT NULL AND solution_id IS NOT NULL AND result.score != ''
    WINDOW history AS (
        PARTITION BY entity_id, solution_id, result.criteria_id
        ORDER BY completed_date, submission_id)),
judged AS (
    SELECT c.*, coalesce((
        SELECT min(if(p.status = 'completed' AND p.updated_at <= next_visit, 'completed', 'started'))
        FROM live_projects p
        WHERE p.user_id = c.created_by AND p.project_template_id = c.project_template_id
            AND p.created_at BETWEEN visit AND next_visit), 'none') AS uptake
    FROM (SELECT *, unnest(suggested) AS project_template_id FROM steps) c
    WHERE isfinite(score_before) AND isfinite(score_after))
SELECT project_template_id, uptake, count(*) AS cases, count(DISTINCT entity_id) AS entities,
    count(*) FILTER (score_after > score_before) AS improved,
    avg(score_before) AS mean_before, avg(score_after) AS mean_after
FROM judged
GROUP BY ALL
