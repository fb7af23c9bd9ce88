WITH picked AS (
    SELECT qid AS question_id, option_no,
        (source, submission_id, answer_no, instance_no, member_no) AS answer
    FROM picks WHERE completed_date IS NOT NULL)
SELECT *, picked / nullif(answered, 0) AS share FROM (
    SELECT question_id, o.option_no, o.label AS option_label,
        count(DISTINCT answer) FILTER (p.option_no = o.option_no) AS picked,
        count(DISTINCT answer) AS answered
    FROM options o LEFT JOIN picked p USING (question_id) GROUP BY ALL)
