SELECT solution_id, listed.name AS method, count(DISTINCT submission_id) AS submissions,
    count(DISTINCT submission_id) FILTER (listed.not_applicable) AS marked_na,
    count(DISTINCT entity_id) FILTER (listed.not_applicable) AS entities_marked,
    marked_na / count(DISTINCT submission_id) AS na_rate
FROM (SELECT *, unnest(evidences_status) AS listed FROM observation_submissions)
WHERE solution_id IS NOT NULL AND listed.name IS NOT NULL GROUP BY solution_id, listed.name
