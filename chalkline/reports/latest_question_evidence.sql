WITH candidates AS (
    SELECT qid AS question_id, coalesce(place_id, '') AS state_id, submission_id, l.completed_date,
        unnest(leaf.file_name).source_path AS path
    FROM leaves l
    JOIN visits v USING (source, submission_id)
    LEFT JOIN places p ON p.entity_id = v.entity_id AND kind = 'state'
    WHERE qid != ''),
first_uses AS (
    SELECT DISTINCT ON (question_id, state_id, path) * FROM candidates WHERE path IS NOT NULL
    ORDER BY completed_date DESC, submission_id)
SELECT question_id, state_id,
    row_number() OVER (
        PARTITION BY question_id, state_id ORDER BY completed_date DESC, submission_id, path
    )::INT AS file_rank,
    submission_id, completed_date, 'https://files.example/' || path AS url
FROM first_uses QUALIFY file_rank <= 5
