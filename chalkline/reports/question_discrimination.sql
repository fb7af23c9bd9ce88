WITH scored AS (
    SELECT solution_id, entry.qid AS question_id, entry.score_achieved AS points,
        entry.max_score AS possible,
        sum(entry.score_achieved) OVER (PARTITION BY submission_id) - points AS rest
    FROM entries
    WHERE source = 'observation' AND completed_date IS NOT NULL AND solution_id IS NOT NULL
        AND isfinite(entry.score_achieved))
SELECT solution_id, question_id, count(*) AS answers, avg(points / possible) AS ease,
    CASE WHEN stddev_pop(points) > 1e-6 AND stddev_pop(rest) > 1e-6 THEN corr(points, rest) END
        AS discrimination
FROM scored WHERE question_id != '' AND isfinite(possible) AND possible > 0
GROUP BY ALL
