SELECT solution_id, status,
    CASE grouping(state, district, block)
        WHEN 0 THEN 'block' WHEN 1 THEN 'district' WHEN 3 THEN 'state' ELSE 'all' END AS level,
    state, district, block, count(*) AS submissions, count(DISTINCT user_id) AS users,
    count(DISTINCT entity_id) AS entities
FROM (
    SELECT coalesce(solution_id, '') AS solution_id, coalesce(status, '') AS status,
        created_by AS user_id, entity_id
    FROM observation_submissions)
JOIN profiles USING (user_id)
GROUP BY solution_id, status, ROLLUP (state, district, block)
