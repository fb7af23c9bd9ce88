WITH ordered AS (
    SELECT *, row_number() OVER history AS visit_no, lag(score) OVER history AS score_before
    FROM visits WHERE entity_id IS NOT NULL AND solution_id IS NOT NULL AND isfinite(score)
    WINDOW history AS (PARTITION BY entity_id, solution_id ORDER BY completed_date, submission_id))
SELECT entity_id, solution_id, count(*) AS submissions,
    arg_min(submission_id, visit_no) AS first_submission_id, arg_min(score, visit_no) AS first_score,
    arg_max(submission_id, visit_no) AS latest_submission_id,
    arg_max(score, visit_no) AS latest_score, latest_score - first_score AS change,
    (max(completed_day) - min(completed_day))::INT AS days_between,
    count(*) FILTER (score > score_before) AS rises
FROM ordered GROUP BY entity_id, solution_id HAVING count(*) > 1
