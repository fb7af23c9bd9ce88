SELECT submission_id, answer_no, instance_no, member_no, qid AS question_id, reason
FROM judged_leaves WHERE source = 'observation' AND reason IS NOT NULL
