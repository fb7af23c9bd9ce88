WITH children AS (
    SELECT * FROM (
        SELECT project_id, task_no, generate_subscripts(task.children, 1) AS child_no,
            unnest(task.children) AS child
        FROM current_tasks)
    QUALIFY child_no = max(child_no) OVER (PARTITION BY project_id, task_no, child.sub_task_id)),
parts(project_id, kind, detail) AS (
    SELECT project_id, 'task', task.status FROM current_tasks
    UNION ALL SELECT project_id, 'file', unnest(task.attachments).source_path FROM current_tasks
    UNION ALL SELECT project_id, 'child', child.status FROM children
    WHERE child.sub_task_id IS NOT NULL AND child.is_deleted IS NOT TRUE)
SELECT *, tasks_completed / nullif(tasks, 0) AS progress FROM (
    SELECT project_id, status, count(*) FILTER (kind = 'task') AS tasks,
        count(*) FILTER (kind = 'task' AND detail = 'completed') AS tasks_completed,
        count(*) FILTER (kind = 'child') AS sub_tasks,
        count(*) FILTER (kind = 'child' AND detail = 'completed') AS sub_tasks_completed,
        count(DISTINCT detail) FILTER (kind = 'file') AS evidence_files
    FROM live_projects LEFT JOIN parts USING (project_id) GROUP BY ALL)
