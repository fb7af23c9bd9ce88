WITH registered AS (
    SELECT * FROM user_profiles JOIN places ON entity_id = school),
compared AS (
    SELECT user_id, entity_id, if(kind = 'school', 'school_name', kind) AS field,
        CASE kind WHEN 'state' THEN state WHEN 'district' THEN district WHEN 'block' THEN block
            WHEN 'cluster' THEN cluster ELSE school_name END AS in_profile,
        name AS in_register
    FROM registered WHERE kind IN ('state', 'district', 'block', 'cluster', 'school')
    UNION ALL
    SELECT user_id, entity_id, 'school_udise_code', school_udise_code, external_id
    FROM registered WHERE kind = 'school')
SELECT *, CASE
    WHEN coalesce(in_profile, '') = '' THEN 'missing'
    WHEN lower(trim(in_profile, ' ')) = lower(trim(in_register, ' ')) THEN 'spelling'
    ELSE 'different' END AS finding
FROM compared WHERE in_register != '' AND in_profile IS DISTINCT FROM in_register
