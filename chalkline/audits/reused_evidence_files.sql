SELECT source_path, count(DISTINCT entity_id) AS entities,
    count(DISTINCT submission_id) AS submissions, count(DISTINCT created_by) AS users,
    first(submission_id ORDER BY created_at NULLS LAST, submission_id) AS first_submission_id
FROM attachments JOIN observation_submissions USING (submission_id)
WHERE source = 'observation' AND entity_id IS NOT NULL
GROUP BY source_path HAVING count(DISTINCT entity_id) > 1
