SELECT submission_id, answer_no, instance_no, member_no, f.section,
    q.external_id AS question_external_id, o.place AS question_sequence
FROM leaves l
LEFT JOIN (SELECT solution_id, json_keys(TRY_CAST(sections AS JSON))[1] AS section FROM solutions) f
    ON f.solution_id = l.solution_id
LEFT JOIN questions q ON q.question_id = l.qid
LEFT JOIN sequences o ON o.solution_id = l.solution_id AND o.method = leaf.evidence_method
    AND o.code = f.section AND o.external_id = q.external_id
WHERE source = 'survey'
