SELECT entity_id, solution_id, submission_id, completed_date, score,
    max(score) OVER (PARTITION BY entity_id, solution_id) AS best_score
FROM visits SEMI JOIN announced USING (source, submission_id)
WHERE entity_id IS NOT NULL AND solution_id IS NOT NULL AND isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY entity_id, solution_id ORDER BY completed_date DESC, submission_id DESC) = 1
