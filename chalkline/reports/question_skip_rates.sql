SELECT source, question_id, external_id AS question_external_id, count(*) AS leaves,
    count(*) FILTER (
        coalesce(trim(plain, ' '), '') = ''
        OR (value_type = 'ARRAY' AND regexp_full_match(plain, '\s*\[\s*\]\s*'))) AS skipped,
    count(*) FILTER (trim(leaf.remarks, ' ') != '') AS with_remarks,
    count(*) FILTER (len(leaf.file_name) > 0) AS with_files, skipped / count(*) AS skip_rate
FROM leaves JOIN questions ON question_id = qid
WHERE completed_date IS NOT NULL GROUP BY source, question_id, external_id
