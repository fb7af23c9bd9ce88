SELECT submission_id, CASE
    WHEN f.solution_id IS NULL THEN 'unknown_solution'
    WHEN solution_kind IS DISTINCT FROM 'observation' THEN 'other_solution_kind'
    WHEN g.program_id IS NULL THEN 'unknown_program'
    WHEN u.user_id IS NULL THEN 'no_profile'
    ELSE 'other_app' END AS reason
FROM observation_submissions s
ANTI JOIN status_rows USING (submission_id)
LEFT JOIN solutions f ON f.solution_id = s.solution_id
LEFT JOIN programs g ON g.program_id = s.program_id
LEFT JOIN user_profiles u ON u.user_id = s.created_by
