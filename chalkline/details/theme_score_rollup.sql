WITH covered AS (
    SELECT DISTINCT solution_id, criteria_id, array_to_string(path[1:depth], '.') AS node_path,
        lineage[depth] ->> 'name' AS node_name
    FROM (SELECT *, unnest(generate_series(1, parent_depth)) AS depth FROM placements))
SELECT submission_id, node_path, node_name, count(*) AS criteria_count,
    sum(result.score_achieved) AS total_score
FROM criterion_results
JOIN visits v USING (submission_id)
JOIN covered c ON c.solution_id = v.solution_id AND c.criteria_id = result.criteria_id
WHERE isfinite(result.score_achieved)
GROUP BY ALL
