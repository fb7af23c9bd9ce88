SELECT submission_id, user_id, v.entity_id, count(DISTINCT p.entity_id) AS posted_entities
FROM visits v JOIN entities e USING (entity_id) JOIN postings p ON p.user_id = created_by
GROUP BY ALL
HAVING count(*) FILTER (
    p.entity_id = v.entity_id
    OR list_contains([r.entity_id FOR r IN related_entities], p.entity_id)) = 0
