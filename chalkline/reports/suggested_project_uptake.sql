WITH suggestions AS (
    SELECT created_by, completed_date,
        unnest(flatten([c.improvement_projects FOR c IN criteria])).project_template_id AS template
    FROM visits WHERE created_by IS NOT NULL)
SELECT template AS project_template_id, count(DISTINCT created_by) AS users_advised,
    count(DISTINCT user_id) AS users_started,
    count(DISTINCT user_id) FILTER (status = 'completed') AS users_completed,
    users_started / users_advised AS uptake_rate
FROM suggestions
LEFT JOIN live_projects p ON user_id = created_by AND p.project_template_id = template
    AND epoch_us(created_at) - epoch_us(completed_date) BETWEEN 0 AND 90 * 86400000000
WHERE template IS NOT NULL GROUP BY template
