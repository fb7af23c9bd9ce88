WITH counted AS (
    SELECT *, count(DISTINCT activity_type) OVER (PARTITION BY program_id, user_id) AS kinds
    FROM activities WHERE is_deleted IS NOT TRUE)
SELECT program_id, name AS program_name,
    count(*) FILTER (activity_type = 'observation') AS observation_count,
    count(*) FILTER (activity_type = 'survey') AS survey_count,
    count(*) FILTER (activity_type = 'project') AS project_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (kinds = 3) AS users_in_all_kinds,
    max(updated_at) AS last_activity
FROM programs LEFT JOIN counted USING (program_id) GROUP BY ALL
