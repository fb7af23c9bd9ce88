WITH ratings AS (
    SELECT DISTINCT ON (qid, entity_id, created_by) qid AS question_id, entity_id, created_by,
        value_type || plain AS choice
    FROM leaves JOIN visits v USING (source, submission_id)
    WHERE member_no = 0 AND leaf.response_type = 'radio' AND qid != '' AND plain != ''
        AND value_type IN ('VARCHAR', 'UBIGINT', 'BIGINT')
        AND entity_id IS NOT NULL AND created_by IS NOT NULL
    ORDER BY v.completed_date DESC, submission_id DESC, answer_no DESC),
shared AS (
    SELECT *, count(*) OVER (PARTITION BY question_id, entity_id) AS panel
    FROM ratings QUALIFY panel > 1),
pairs AS (
    SELECT question_id, count(DISTINCT a.entity_id) AS entities,
        count(DISTINCT (a.entity_id, a.created_by)) AS ratings,
        sum(if(a.entity_id = b.entity_id AND a.choice = b.choice, 1 / (a.panel - 1), 0)) AS agreeing,
        avg((a.choice = b.choice)::INT) AS chance
    FROM shared a JOIN shared b USING (question_id)
    WHERE (a.entity_id, a.created_by) != (b.entity_id, b.created_by)
    GROUP BY question_id)
SELECT question_id, entities, ratings, agreeing / ratings AS agreement,
    (agreement - chance) / nullif(1 - chance, 0) AS alpha
FROM pairs
