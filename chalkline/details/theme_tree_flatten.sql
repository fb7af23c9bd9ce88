SELECT solution_id, placement_no, criteria_id, lineage[1] ->> 'externalId' AS domain_external_id,
    lineage[1] ->> 'name' AS domain_name, lineage[parent_depth] ->> 'name' AS ancestor_name,
    parent_depth::INT AS parent_depth
FROM placements
