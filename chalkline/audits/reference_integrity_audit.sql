WITH links(source, field, target) AS (VALUES
    ('observation', 'solution_id', 'solutions'), ('observation', 'program_id', 'programs'),
    ('observation', 'entity_id', 'entities'), ('observation', 'observation_id', 'observations'),
    ('observation', 'created_by', 'users'), ('observation', 'qid', 'questions'),
    ('survey', 'solution_id', 'solutions'), ('survey', 'survey_id', 'surveys'),
    ('survey', 'created_by', 'users'), ('survey', 'qid', 'questions'),
    ('project', 'program_id', 'programs'), ('project', 'user_id', 'users')),
uses(source, field, id) AS (
    SELECT source,
        unnest(['solution_id', 'program_id', 'entity_id', 'observation_id', 'survey_id', 'created_by']),
        unnest([solution_id, program_id, entity_id, observation_id, survey_id, created_by])
    FROM submissions
    UNION ALL SELECT source, 'qid', qid FROM leaves
    UNION ALL SELECT 'project', unnest(['program_id', 'user_id']), unnest([program_id, user_id])
    FROM unique_projects),
known(target, id) AS (
    SELECT 'solutions', solution_id FROM solutions
    UNION ALL SELECT 'programs', program_id FROM programs
    UNION ALL SELECT 'entities', entity_id FROM entities
    UNION ALL SELECT 'users', user_id FROM user_profiles
    UNION ALL SELECT 'questions', question_id FROM questions
    UNION ALL SELECT collection, record_id FROM named_records
    WHERE collection IN ('observations', 'surveys'))
SELECT l.source, l.field, count(u.source) AS total,
    count(u.source) FILTER (u.id IS NULL) AS null_count,
    count(u.id) FILTER (k.id IS NULL) AS dangling_count,
    count(DISTINCT u.id) FILTER (k.id IS NULL) AS distinct_dangling
FROM links l
LEFT JOIN uses u ON u.source = l.source AND u.field = l.field
LEFT JOIN known k ON k.target = l.target AND k.id = u.id
GROUP BY ALL
