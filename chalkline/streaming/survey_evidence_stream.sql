SELECT e.* EXCLUDE (
    source, answer_no, observation_id, entity_id, entity_external_id, entity_name, entity_type_id,
    entity_type)
FROM evidence e JOIN messages m ON m.topic = e.source AND m.named_id = e.submission_id
WHERE source = 'survey'
