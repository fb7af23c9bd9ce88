SELECT submission_id, result.criteria_id, entity_id, result.score AS level,
    [p.project_template_id FOR p IN result.improvement_projects] AS project_ids,
    [p.title FOR p IN result.improvement_projects] AS titles,
    [p.goal FOR p IN result.improvement_projects] AS goals,
    [p.external_id FOR p IN result.improvement_projects] AS external_ids
FROM criterion_results JOIN visits USING (submission_id)
WHERE len(result.improvement_projects) > 0
