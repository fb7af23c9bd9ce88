WITH choices AS (
    SELECT submission_id, solution_id, entry.qid, entry.payload.labels[1] AS label
    FROM entries
    WHERE source = 'survey' AND completed_date IS NOT NULL AND solution_id IS NOT NULL
        AND entry.response_type = 'radio' AND entry.qid != '' AND label != ''
    QUALIFY answer_no = max(answer_no) OVER (PARTITION BY submission_id, entry.qid))
SELECT a.solution_id, a.qid AS question_a, b.qid AS question_b, a.label AS label_a,
    b.label AS label_b, count(*) AS submissions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.solution_id, a.qid, b.qid, a.label) AS share_of_a
FROM choices a JOIN choices b ON a.submission_id = b.submission_id AND a.qid < b.qid
GROUP BY a.solution_id, a.qid, b.qid, a.label, b.label
