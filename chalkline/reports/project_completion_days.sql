SELECT coalesce(program_id, '') AS program_id,
    if(project_template_id IS NULL, 'user created project', 'project imported from library')
        AS project_created_type,
    count(*) AS projects, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days
FROM (SELECT *, (epoch_us(updated_at) - epoch_us(created_at)) / 86400e6 AS days FROM live_projects)
WHERE status = 'completed' AND days >= 0 GROUP BY ALL
