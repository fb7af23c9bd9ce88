SELECT submission_id,
    max(place_id) FILTER (kind = 'state') AS state_id,
    max(name) FILTER (kind = 'state') AS state_name,
    max(external_id) FILTER (kind = 'state') AS state_external_id,
    max(place_id) FILTER (kind = 'district') AS district_id,
    max(name) FILTER (kind = 'district') AS district_name,
    max(external_id) FILTER (kind = 'district') AS district_external_id,
    max(place_id) FILTER (kind = 'block') AS block_id,
    max(name) FILTER (kind = 'block') AS block_name,
    max(external_id) FILTER (kind = 'block') AS block_external_id,
    max(place_id) FILTER (kind = 'cluster') AS cluster_id,
    max(name) FILTER (kind = 'cluster') AS cluster_name,
    max(external_id) FILTER (kind = 'cluster') AS cluster_external_id,
    max(place_id) FILTER (kind = 'school') AS school_id,
    max(name) FILTER (kind = 'school') AS school_name,
    max(external_id) FILTER (kind = 'school') AS school_external_id,
    coalesce(list_sort(list(kind || '=' || coalesce(name, '')) FILTER (
        kind NOT IN ('', 'state', 'district', 'block', 'cluster', 'school'))), []) AS other_places
FROM observation_submissions LEFT JOIN places USING (entity_id)
GROUP BY submission_id
