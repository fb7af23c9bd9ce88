SELECT program_id, status,
    CASE grouping(state, district, block)
        WHEN 0 THEN 'block' WHEN 1 THEN 'district' WHEN 3 THEN 'state' ELSE 'all' END AS level,
    state, district, block, count(*) AS projects, count(DISTINCT user_id) AS users,
    count(DISTINCT nullif(school, '')) AS schools
FROM (
    SELECT coalesce(program_id, '') AS program_id, coalesce(status, '') AS status, user_id
    FROM live_projects)
JOIN profiles USING (user_id)
GROUP BY program_id, status, ROLLUP (state, district, block)
