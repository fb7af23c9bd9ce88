SELECT * EXCLUDE (source, survey_id) FROM evidence WHERE source = 'observation'
