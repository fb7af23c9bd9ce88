WITH placed AS (
    SELECT solution_id, criteria_id, lineage[1] ->> 'name' AS domain_name,
        lineage[1] ->> 'externalId' AS domain_external_id,
        lineage[parent_depth] ->> 'name' AS ancestor_name
    FROM placements
    QUALIFY placement_no = max(placement_no) OVER (PARTITION BY solution_id, criteria_id))
SELECT l.submission_id, answer_no, instance_no, member_no, leaf.criteria_id, domain_name,
    domain_external_id, ancestor_name, theme.points_based_level AS domain_level,
    theme.score_achieved AS domain_score
FROM leaves l
LEFT JOIN placed p ON p.solution_id = l.solution_id AND p.criteria_id = leaf.criteria_id
LEFT JOIN domain_results d
    ON d.submission_id = l.submission_id AND theme.external_id = domain_external_id
WHERE source = 'observation' AND completed_date IS NOT NULL
