SELECT entity_id, object_no, item ->> 'state_name' AS state_name,
    item ->> 'district_name' AS district_name, item ->> 'block_name' AS block_name,
    item ->> 'cluster_name' AS cluster_name, item ->> 'school_name' AS school_name,
    item ->> 'school_id' AS school_id, item ->> 'school_externalId' AS school_external_id,
    item ->> 'zone_name' AS zone_name, item ->> 'region_name' AS region_name,
    list_sort([k FOR k IN json_keys(item) IF k NOT IN (
        'state_name', 'district_name', 'block_name', 'cluster_name', 'school_name', 'school_id',
        'school_externalId', 'zone_name', 'region_name')]) AS dropped_keys
FROM telemetry
