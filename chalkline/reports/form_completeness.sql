WITH asked AS (
    SELECT DISTINCT solution_id, question_id FROM sequences JOIN questions USING (external_id)),
given AS (
    SELECT source, submission_id, qid AS question_id FROM leaves
    WHERE trim(plain, ' ') != '' AND NOT (value_type = 'ARRAY' AND regexp_matches(plain, '^\s*\[\s*\]'))
    UNION
    SELECT source, submission_id, entry.qid FROM leaves WHERE member_no > 0)
SELECT source, submission_id, solution_id, count(*) AS questions,
    count(given.question_id) AS answered, count(given.question_id) / count(*) AS completeness
FROM submissions JOIN asked USING (solution_id)
LEFT JOIN given USING (source, submission_id, question_id)
WHERE completed_date IS NOT NULL
GROUP BY ALL
