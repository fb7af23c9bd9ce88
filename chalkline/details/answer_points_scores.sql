SELECT source, submission_id, answer_no, instance_no, member_no,
    if(by_points, s.points_based_max_score, NULL) AS total_score,
    if(by_points, s.points_based_score_achieved, NULL) AS score_achieved,
    if(by_points, s.points_based_percentage_score, NULL) AS total_percentage,
    if(by_points, leaf.max_score, NULL) AS max_score,
    if(by_points, leaf.score_achieved, NULL) AS min_score,
    if(by_points, leaf.percentage_score, NULL) AS percentage_score,
    if(by_points, leaf.points_based_score_in_parent, NULL) AS points_based_score_in_parent
FROM leaves
JOIN submissions s USING (source, submission_id)
LEFT JOIN (SELECT solution_id, scoring_system = 'pointsBasedScoring' AS by_points FROM solutions) f
    ON f.solution_id = s.solution_id
