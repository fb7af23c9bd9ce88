WITH totals AS (
    SELECT source, submission_id, points_based_score_achieved AS stored_score,
        points_based_max_score AS stored_max,
        coalesce(list_sum([a.score_achieved FOR a IN answers IF isfinite(a.score_achieved)]), 0)
            AS summed_score,
        coalesce(list_sum([a.max_score FOR a IN answers IF isfinite(a.max_score)]), 0) AS summed_max
    FROM submissions JOIN solutions USING (solution_id)
    WHERE completed_date IS NOT NULL AND scoring_system = 'pointsBasedScoring')
SELECT source, submission_id, CASE
        WHEN (isfinite(stored_score) AND isfinite(stored_max)) IS NOT TRUE THEN 'missing_total'
        WHEN abs(stored_score - summed_score) > 0.001 OR abs(stored_max - summed_max) > 0.001
            THEN 'mismatch' END AS finding,
    stored_score, stored_max, summed_score, summed_max
FROM totals WHERE finding IS NOT NULL
