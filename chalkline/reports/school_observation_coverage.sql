WITH observed AS (
    SELECT e.entity_id, coalesce(place_id, '') AS block_id, count(submission_id) AS visit_count,
        max(completed_day) AS latest
    FROM entities e
    LEFT JOIN places p ON p.entity_id = e.entity_id AND kind = 'block'
    LEFT JOIN visits v ON v.entity_id = e.entity_id AND completed_day < DATE '2025-01-01'
    WHERE e.entity_type = 'school' GROUP BY ALL)
SELECT block_id, count(*) AS schools, count(*) FILTER (visit_count = 0) AS never_observed,
    count(*) FILTER (latest < DATE '2024-10-01') AS lapsed,
    count(*) FILTER (latest >= DATE '2024-10-01') AS recent, sum(visit_count)::BIGINT AS visits,
    count(latest) / count(*) AS coverage
FROM observed GROUP BY block_id
