SELECT * EXCLUDE (
    source, observation_id, entity_id, entity_external_id, entity_name, entity_type_id, entity_type)
FROM evidence WHERE source = 'survey'
