WITH marked AS (
    SELECT *, max(if(entry.file_name IS NULL, answer_no, 0))
        OVER (PARTITION BY source, submission_id) AS last_without_list
    FROM entry_files)
SELECT source, submission_id,
    coalesce(sum(len(entry.file_name)), 0)::BIGINT AS direct_total,
    coalesce(sum(len(files)), 0)::BIGINT AS nested_total,
    coalesce(sum(len(entry.file_name)) FILTER (answer_no > last_without_list), 0)::BIGINT
        AS legacy_total
FROM submissions LEFT JOIN marked USING (source, submission_id)
GROUP BY ALL
