WITH contents AS (
    SELECT submission_id,
        list((answer_no, instance_no, member_no, qid, leaf.value)
            ORDER BY answer_no, instance_no, member_no) AS content
    FROM leaves WHERE source = 'observation' GROUP BY submission_id)
SELECT submission_id,
    first(submission_id) OVER (copies ORDER BY completed_date, submission_id) AS original_id,
    count(*) OVER copies AS group_size
FROM visits JOIN contents USING (submission_id)
WHERE created_by IS NOT NULL AND solution_id IS NOT NULL AND entity_id IS NOT NULL
WINDOW copies AS (PARTITION BY created_by, solution_id, entity_id, content)
QUALIFY submission_id != original_id
