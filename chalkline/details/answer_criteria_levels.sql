WITH results AS (
    SELECT *, [step.label FOR step IN result.rubric_levels IF step.level = result.score] AS matching,
        result.improvement_projects[-1] AS project
    FROM criterion_results)
SELECT l.submission_id, answer_no, instance_no, member_no, result.name AS child_name,
    result.score AS level, result.score_achieved AS criteria_score,
    CASE WHEN len(matching) > 0 THEN matching[-1] WHEN r.place IS NOT NULL THEN '' END AS label,
    project.project_template_id AS imp_project_id, project.title AS imp_project_title,
    project.goal AS imp_project_goal, project.external_id AS imp_project_external_id
FROM leaves l
LEFT JOIN results r ON r.submission_id = l.submission_id AND result.criteria_id = leaf.criteria_id
WHERE source = 'observation' AND completed_date IS NOT NULL
