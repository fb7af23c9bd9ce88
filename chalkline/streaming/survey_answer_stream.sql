SELECT a.message_id, submission_id, answer_no, instance_no, member_no, question_id,
    question_answer, label, g.name AS program_name, n.name AS survey_name, f.name AS solution_name,
    c.name AS criteria_name, u.root_org_id AS channel, u.org_name AS organisation_name
FROM announced a
JOIN responses r USING (source, submission_id)
JOIN profiles u ON u.user_id = a.created_by
LEFT JOIN (SELECT DISTINCT ON (external_id) * FROM programs ORDER BY program_id DESC) g
    ON g.external_id = a.program_external_id
LEFT JOIN named_records n ON n.collection = 'surveys' AND n.record_id = a.survey_id
LEFT JOIN solutions f ON f.solution_id = a.solution_id
LEFT JOIN criteria c ON c.criteria_id = r.criteria_id
WHERE source = 'survey'
