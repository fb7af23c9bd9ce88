SELECT e.* EXCLUDE (source, answer_no, survey_id)
FROM evidence e JOIN messages m ON m.topic = e.source AND m.named_id = e.submission_id
WHERE source = 'observation'
