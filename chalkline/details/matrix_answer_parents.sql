SELECT submission_id, answer_no, instance_no, member_no, leaf.qid AS question_id,
    entry.qid AS parent_id, entry.payload.question[1] AS parent_question,
    q.external_id AS parent_external_id, entry.criteria_id AS parent_criteria_id,
    c.external_id AS parent_criteria_external_id, c.name AS parent_criteria_name,
    s.code AS parent_section, o.place AS parent_sequence
FROM members m
LEFT JOIN questions q ON q.question_id = entry.qid
LEFT JOIN criteria c ON c.criteria_id = entry.criteria_id
LEFT JOIN listed_sections s ON s.criteria_id = entry.criteria_id AND s.qid = entry.qid
LEFT JOIN sequences o ON o.solution_id = m.solution_id AND o.method = leaf.evidence_method
    AND o.code = s.code AND o.external_id = q.external_id
WHERE source = 'observation' AND entry.response_type = 'matrix'
