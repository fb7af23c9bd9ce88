WITH described AS (
    SELECT user_id, role_title, item, list_sort([
        name || '=' || (item ->> ('$."' || name || '"'))
        FOR name IN list_distinct(json_keys(item))
        IF (item ->> ('$."' || name || '"')) IS NOT NULL AND lower(name) NOT IN (
            'submission_id', 'status', 'entity_id', 'entity_external_id', 'entity_type',
            'entity_name', 'user_id', 'solution_id', 'solution_external_id', 'solution_name',
            'program_id', 'program_external_id', 'program_name', 'completed_date', 'app_name',
            'private_program', 'solution_type', 'ecm_marked_na', 'channel', 'parent_channel',
            'role_title', 'organisation_name', 'state_name', 'district_name', 'block_name',
            'cluster_name', 'school_name', 'school_id', 'school_external_id', 'school_externalid')
    ]) AS new_fields
    FROM postings JOIN telemetry USING (entity_id))
SELECT DISTINCT submission_id, status, s.user_id, app_name, s.role_title, state_name, district_name,
    block_name, cluster_name, school_name, school_id, school_external_id,
    coalesce(new_fields, []) AS new_fields
FROM status_rows s
LEFT JOIN described d ON d.user_id = s.user_id AND app_name = 'surveyapp'
    AND [s.role_title, state_name, district_name, block_name, cluster_name, school_name, school_id,
        school_external_id]
    IS NOT DISTINCT FROM [d.role_title] || (item ->> ['state_name', 'district_name', 'block_name',
        'cluster_name', 'school_name', 'school_id', 'school_externalId'])
