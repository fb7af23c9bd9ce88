SELECT submission_id, n.name AS observation_name, coalesce(v.program_id, '') AS program_id,
    coalesce(program_external_id, '') AS program_external_id, g.name AS program_name,
    g.description AS program_description, f.name AS solution_name,
    f.description AS solution_description, scoring_system,
    if(is_rubric_driven AND criteria_level_report,
        'observation_with_rubric', 'observation_with_out_rubric') AS solution_type,
    is_a_private_program IS TRUE AS is_a_private_program, root_org_id AS channel, app AS app_name,
    entity_information.school_types, entity_information.administration_types, submission_number,
    title AS submission_title,
    replace(strftime(make_timestamp(epoch_us(COLUMNS('^(created_at|updated_at|completed_date)$'))),
        '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
FROM visits v
JOIN solutions f USING (solution_id)
JOIN profiles u ON u.user_id = created_by
LEFT JOIN programs g ON g.program_id = v.program_id
LEFT JOIN named_records n ON n.collection = 'observations' AND n.record_id = observation_id
