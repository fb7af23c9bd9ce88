WITH mentions AS (
    SELECT source, submission_id AS document_id, created_at, source_path
    FROM attachments JOIN submissions USING (source, submission_id)
    UNION ALL
    SELECT 'project', project_id, created_at,
        unnest(flatten([task.attachments FOR task IN tasks])).source_path
    FROM unique_projects)
SELECT source_path, 'https://files.example/' || source_path AS url,
    lower(regexp_extract(source_path, '\.([^./]*)$', 1)) AS extension,
    count(*) AS reference_count, count(DISTINCT (source, document_id)) AS document_count,
    min(created_at) AS first_seen
FROM mentions WHERE source_path != '' GROUP BY source_path
