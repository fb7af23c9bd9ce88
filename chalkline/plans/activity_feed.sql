SELECT activity_type, activity_id, user_id, program_id, created_at, finished_at, status,
    solution_id, entity_id, project_template_id, state AS state_name, district AS district_name
FROM activities LEFT JOIN profiles USING (user_id)
