WITH areas AS (
    SELECT DISTINCT project_id, state, district, status,
        lower(trim(unnest(categories).name, ' ')) AS area
    FROM live_projects JOIN profiles USING (user_id))
SELECT state, district,
    row_number() OVER (PARTITION BY state, district ORDER BY count(*) DESC, area)::INT AS area_rank,
    area, count(*) AS projects, count(*) FILTER (status = 'completed') AS completed
FROM areas WHERE area != '' GROUP BY state, district, area QUALIFY area_rank <= 3
