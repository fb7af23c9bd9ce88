WITH means AS (
    SELECT district_id, theme.external_id AS domain_external_id,
        date_trunc('quarter', completed_day)::DATE AS quarter, count(*) AS scores,
        avg(theme.score_achieved) AS mean_score
    FROM domain_results JOIN visits USING (submission_id) JOIN districts USING (entity_id)
    WHERE isfinite(theme.score_achieved) GROUP BY ALL)
SELECT m.*, m.mean_score - earlier.mean_score AS change
FROM means m
LEFT JOIN means earlier ON earlier.district_id = m.district_id
    AND earlier.domain_external_id = m.domain_external_id
    AND earlier.quarter + INTERVAL 3 MONTH = m.quarter
