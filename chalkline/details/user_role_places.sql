SELECT user_id, 'surveyapp' AS app_name, role_title, entity_id AS role_entity_id,
    max(name) FILTER (kind = 'state') AS user_state_name,
    max(name) FILTER (kind = 'district') AS user_district_name,
    max(name) FILTER (kind = 'block') AS user_block_name,
    max(name) FILTER (kind = 'cluster') AS user_cluster_name,
    max(name) FILTER (kind = 'school') AS user_school_name,
    max(id) FILTER (kind = 'school') AS user_school_id,
    max(external_id) FILTER (kind = 'school') AS user_school_udise_code,
    org_name AS organisation_name
FROM postings JOIN profiles USING (user_id) LEFT JOIN places USING (entity_id)
GROUP BY user_id, role_title, entity_id, org_name
UNION ALL
SELECT user_id, 'integratedapp', user_sub_type, NULL, state, district, block, cluster, school_name,
    school, school_udise_code, org_name
FROM profiles
