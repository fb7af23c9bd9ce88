SELECT 'projects' AS dataset, count(*) AS row_count, count(DISTINCT project_id) AS document_count,
    count(DISTINCT created_by) AS user_count,
    min(left(project_updated_date, 10)::DATE) AS first_day,
    max(left(project_updated_date, 10)::DATE) AS last_day
FROM project_rows
UNION ALL
SELECT 'observation_status', count(*), count(DISTINCT submission_id), count(DISTINCT user_id),
    min(left(completed_date, 10)::DATE), max(left(completed_date, 10)::DATE)
FROM status_rows
