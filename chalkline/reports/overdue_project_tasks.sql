SELECT project_id, task.task_id, user_id, task.name AS task_name, task.assignee,
    TRY_CAST(regexp_extract(task.end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS due_date,
    (DATE '2024-12-01' - due_date)::INT AS days_overdue
FROM current_tasks JOIN live_projects p USING (project_id)
WHERE p.status IS DISTINCT FROM 'completed' AND task.status IS DISTINCT FROM 'completed'
    AND days_overdue > 0
