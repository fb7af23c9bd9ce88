SELECT solution_id, question_id, label, count(*) AS votes
FROM (
    SELECT coalesce(solution_id, '') AS solution_id, qid AS question_id,
        unnest(list_distinct(leaf.payload.labels)) AS label
    FROM leaves SEMI JOIN announced USING (source, submission_id)
    WHERE source = 'survey' AND completed_date IS NOT NULL AND qid != ''
        AND leaf.response_type IN ('radio', 'multiselect'))
WHERE label != '' GROUP BY ALL
