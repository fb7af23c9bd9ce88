SELECT source, submission_id, answer_no, instance_no, member_no,
    coalesce(array_to_string(
        ['https://files.example/' || file.source_path FOR file IN leaf.file_name], ' , '), '')
        AS evidences,
    len(leaf.file_name) AS evidence_count,
    coalesce(list_sum([len(a.file_name) FOR a IN answers]), 0)::BIGINT AS total_evidences
FROM leaves JOIN submissions USING (source, submission_id)
WHERE len(leaf.file_name) > 0
