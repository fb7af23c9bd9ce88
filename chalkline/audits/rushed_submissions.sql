SELECT *, median(seconds_per_answer) OVER (PARTITION BY solution_id) AS usual_seconds_per_answer
FROM (
    SELECT submission_id, solution_id, created_by AS user_id, len(answers) AS answers,
        (epoch_us(completed_date) - epoch_us(created_at)) // (len(visits.answers) * 1000000)
            AS seconds_per_answer
    FROM visits
    WHERE solution_id IS NOT NULL AND completed_date >= created_at AND len(visits.answers) > 0)
QUALIFY seconds_per_answer < usual_seconds_per_answer / 4
