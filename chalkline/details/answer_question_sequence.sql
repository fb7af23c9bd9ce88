SELECT submission_id, answer_no, instance_no, member_no, c.external_id AS criteria_external_id,
    c.name AS criteria_name, q.external_id AS question_external_id, s.code AS section,
    o.place AS question_sequence
FROM leaves l
LEFT JOIN criteria c ON c.criteria_id = leaf.criteria_id
LEFT JOIN questions q ON q.question_id = l.qid
LEFT JOIN listed_sections s ON s.criteria_id = leaf.criteria_id AND s.qid = l.qid
LEFT JOIN sequences o ON o.solution_id = l.solution_id AND o.method = leaf.evidence_method
    AND o.code = s.code AND o.external_id = q.external_id
WHERE source = 'observation'
