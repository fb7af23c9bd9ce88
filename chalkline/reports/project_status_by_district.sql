SELECT *, completed / projects AS completion_rate FROM (
    SELECT coalesce(program_id, '') AS program_id, state, district, count(*) AS projects,
        count(*) FILTER (status = 'started') AS started,
        count(*) FILTER (status = 'inProgress') AS in_progress,
        count(*) FILTER (status = 'completed') AS completed,
        count(*) FILTER (status IN ('started', 'inProgress', 'completed') IS NOT TRUE) AS other_status,
        count(DISTINCT user_id) AS owners, count(project_template_id) AS from_library,
        count(*) FILTER (
            list_count([f.source_path FOR f IN flatten([t.attachments FOR t IN tasks])]) > 0)
            AS with_evidence
    FROM live_projects JOIN profiles USING (user_id) GROUP BY ALL)
