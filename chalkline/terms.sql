-- Terms that the statements of expected results share. Each may use those above it.

submissions AS (
    SELECT *,
        coalesce(lower(app_information.app_name), 'surveyapp') AS app,
        make_timestamp(epoch_us(completed_date))::DATE AS completed_day,
        replace(strftime(make_timestamp(epoch_us(completed_date)), '%Y-%m-%dT%H:%M:%S.%fZ'),
            '.000000', '') AS completed_text
    FROM (
        SELECT 'observation' AS source, * FROM observation_submissions
        UNION ALL BY NAME
        SELECT 'survey' AS source, * FROM survey_submissions)
)

visits AS (
    SELECT *, points_based_percentage_score AS score
    FROM submissions WHERE source = 'observation' AND completed_date IS NOT NULL
)

entries AS (
    SELECT source, submission_id, solution_id, completed_date,
        generate_subscripts(answers, 1)::INT AS answer_no, unnest(answers) AS entry
    FROM submissions
)

members AS (
    SELECT * EXCLUDE (instance),
        generate_subscripts(instance, 1)::INT AS member_no, unnest(instance) AS leaf
    FROM (
        SELECT *, generate_subscripts(entry.instances, 1)::INT AS instance_no,
            unnest(entry.instances) AS instance
        FROM entries)
)

leaves AS (
    SELECT *, leaf.qid AS qid,
        CASE WHEN json_valid(leaf.value) THEN json_type(leaf.value) END AS value_type,
        CASE WHEN value_type = 'VARCHAR' THEN leaf.value ->> '$'
            WHEN value_type != 'NULL' THEN leaf.value END AS plain
    FROM (
        SELECT *, 0 AS instance_no, 0 AS member_no, entry AS leaf FROM entries
        WHERE entry.response_type IN ('text', 'radio', 'multiselect', 'slider', 'number', 'date')
        UNION ALL BY NAME
        SELECT * FROM members WHERE entry.response_type = 'matrix')
)

entry_files AS (
    SELECT *, sum(coalesce(len(files), 0)) OVER (PARTITION BY source, submission_id)::BIGINT AS total
    FROM (
        SELECT *, coalesce(entry.file_name, flatten(entry.instance_file_name)) AS files
        FROM entries)
)

attachments AS (
    SELECT source, submission_id, file.source_path FROM (
        SELECT source, submission_id, unnest(entry.file_name) AS file FROM entries
        UNION ALL
        SELECT source, submission_id, unnest(leaf.file_name) FROM members)
    WHERE file.source_path != ''
)

messages AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
        CASE WHEN is_object THEN
            CASE WHEN json_type(body, '$._id') = 'VARCHAR' THEN body ->> '$._id' END
        END AS named_id
    FROM submission_messages
)

announced AS (
    SELECT m.message_id, m.topic, m.sent_at, s.*
    FROM messages m JOIN submissions s ON s.source = m.topic AND s.submission_id = m.named_id
)

unique_projects AS (
    SELECT DISTINCT ON (project_id) *, make_timestamp(epoch_us(updated_at))::DATE AS updated_day
    FROM projects
)

live_projects AS (
    SELECT * FROM unique_projects WHERE is_deleted IS NOT TRUE
)

current_tasks AS (
    SELECT * FROM (
        SELECT * FROM (
            SELECT project_id, generate_subscripts(tasks, 1) AS task_no, unnest(tasks) AS task
            FROM live_projects)
        QUALIFY task_no = max(task_no) OVER (PARTITION BY project_id, task.task_id))
    WHERE task.task_id IS NOT NULL AND task.is_deleted IS NOT TRUE
)

activities AS (
    SELECT source AS activity_type, submission_id AS activity_id, created_by AS user_id, program_id,
        created_at, updated_at, completed_date AS finished_at, status, solution_id, entity_id
    FROM submissions
    UNION ALL BY NAME
    SELECT 'project' AS activity_type, project_id AS activity_id, user_id, program_id, created_at,
        updated_at, CASE WHEN status = 'completed' THEN updated_at END AS finished_at, status,
        project_template_id, is_deleted
    FROM unique_projects
)

profiles AS (
    SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), '') FROM user_profiles
)

postings AS (
    SELECT DISTINCT user_id, n.name AS role_title, entity_id
    FROM (
        SELECT user_id, held.role_id, unnest(held.entities) AS entity_id
        FROM (SELECT user_id, unnest(roles) AS held FROM user_roles))
    JOIN named_records n ON n.collection = 'roles' AND n.record_id = role_id
    WHERE entity_id IS NOT NULL
)

places AS (
    SELECT * FROM (
        SELECT entity_id, 0 AS place_no, entity_type AS kind, entity_id AS place_id,
            meta_information.name, meta_information.id, meta_information.external_id
        FROM entities
        UNION ALL
        SELECT entity_id, place_no, r.entity_type, r.entity_id,
            r.meta_information.name, r.meta_information.id, r.meta_information.external_id
        FROM (
            SELECT entity_id, generate_subscripts(related_entities, 1) AS place_no,
                unnest(related_entities) AS r
            FROM entities))
    QUALIFY place_no = max(place_no) OVER (PARTITION BY entity_id, kind)
)

districts AS (
    SELECT entity_id, place_id AS district_id
    FROM places WHERE kind = 'district' AND place_id IS NOT NULL
)

telemetry AS (
    SELECT * FROM (
        SELECT entity_id, generate_subscripts(items, 1)::INT AS object_no, unnest(items) AS item
        FROM (
            SELECT entity_id,
                CASE WHEN json_valid(telemetry_entities) THEN telemetry_entities -> '$[*]' END AS items
            FROM entities))
    WHERE json_type(item) = 'OBJECT'
)

options AS (
    SELECT question_id, option_no, choice.label,
        CASE WHEN json_valid(choice.value) THEN json_type(choice.value) END AS value_type,
        CASE WHEN value_type IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN choice.value ->> '$' END AS plain
    FROM (
        SELECT question_id, generate_subscripts(q.options, 1)::INT AS option_no,
            unnest(q.options) AS choice
        FROM questions q)
)

picks AS (
    SELECT l.* EXCLUDE (item), o.option_no, o.label AS option_label, o.plain AS option_plain
    FROM (
        SELECT *, unnest(CASE WHEN value_type = 'ARRAY' THEN leaf.value -> '$[*]'
            WHEN value_type IS NOT NULL THEN [leaf.value::JSON] END) AS item
        FROM leaves) l
    JOIN options o ON o.question_id = l.qid AND o.value_type = json_type(item)
        AND o.plain = (item ->> '$')
)

listed_sections AS (
    SELECT DISTINCT criteria_id, qid, code FROM (
        SELECT criteria_id, section_no, section.code, unnest(section.question_ids) AS qid
        FROM (
            SELECT criteria_id, generate_subscripts(listed, 1) AS section_no, unnest(listed) AS section
            FROM (SELECT criteria_id, flatten([e.sections FOR e IN evidences]) AS listed FROM criteria)))
    QUALIFY section_no = max(section_no) OVER (PARTITION BY criteria_id, qid)
)

sequences AS (
    SELECT solution_id, method, code, id ->> '$' AS external_id, min(place)::INT AS place
    FROM (
        SELECT *, generate_subscripts(by_code -> code -> '$[*]', 1) AS place,
            unnest(by_code -> code -> '$[*]') AS id
        FROM (
            SELECT *, form -> method AS by_code, unnest(json_keys(form -> method)) AS code
            FROM (
                SELECT solution_id, form, unnest(json_keys(form)) AS method
                FROM (
                    SELECT solution_id, TRY_CAST(question_sequence_by_ecm AS JSON) AS form
                    FROM solutions))))
    WHERE json_type(id) = 'VARCHAR'
    GROUP BY ALL
)

judged_leaves AS (
    SELECT l.*, CASE
        WHEN p.user_id IS NULL THEN 'no_profile'
        WHEN l.source = 'observation' AND f.solution_id IS NULL THEN 'unknown_solution'
        WHEN q.question_id IS NULL THEN 'unknown_question'
        WHEN l.source = 'observation' AND c.qid IS NULL THEN 'no_section'
        WHEN leaf.remarks IS NULL THEN 'missing_remarks'
        WHEN leaf.file_name IS NULL THEN 'missing_file_name'
        WHEN leaf.payload.labels IS NULL THEN 'missing_labels' END AS reason
    FROM leaves l
    JOIN submissions s USING (source, submission_id)
    LEFT JOIN user_profiles p ON p.user_id = s.created_by
    LEFT JOIN solutions f ON f.solution_id = l.solution_id
    LEFT JOIN questions q ON q.question_id = l.qid
    LEFT JOIN listed_sections c ON c.criteria_id = leaf.criteria_id AND c.qid = l.qid
    WHERE l.source = 'survey' OR l.completed_date IS NOT NULL
)

responses AS (
    SELECT source, submission_id, answer_no, instance_no, member_no, r.qid AS question_id,
        r.leaf.criteria_id, question_answer,
        CASE WHEN len(r.leaf.payload.labels) = 0 THEN '' ELSE shown END AS label
    FROM (
        SELECT l.*, plain AS question_answer, leaf.payload.labels[1] AS shown
        FROM leaves l JOIN questions q ON q.question_id = l.qid
        WHERE coalesce(len(q.options), 0) = 0 AND len(leaf.payload.labels) > 0
        UNION ALL BY NAME
        SELECT *, if(value_type = 'ARRAY', option_plain, plain) AS question_answer,
            if(value_type = 'ARRAY', option_label, leaf.payload.labels[1]) AS shown
        FROM picks
        UNION ALL BY NAME
        SELECT *, '' AS question_answer FROM leaves WHERE plain = '') r
    JOIN judged_leaves j USING (source, submission_id, answer_no, instance_no, member_no)
    WHERE j.reason IS NULL
)

observation_answers AS (
    SELECT a.message_id, submission_id, answer_no, instance_no, member_no, question_id,
        question_answer, label,
        if(a.app = 'integratedapp', u.user_sub_type, p.role_title) AS role_title,
        p.entity_id AS role_entity_id
    FROM announced a
    JOIN responses USING (source, submission_id)
    JOIN profiles u ON u.user_id = a.created_by
    LEFT JOIN postings p ON p.user_id = if(a.app = 'surveyapp', a.created_by, NULL)
    WHERE source = 'observation'
)

evidence AS (
    SELECT source, submission_id, answer_no, s.completed_text AS completed_date,
        total AS total_evidences, s.entity_id, s.entity_external_id,
        s.entity_information.name AS entity_name, s.entity_type_id, s.entity_type, s.created_by,
        s.solution_external_id, s.solution_id, s.observation_id, s.survey_id, s.app AS app_name,
        coalesce(entry.remarks, '') AS remarks, entry.qid AS question_id,
        q.external_id AS question_external_id, q.question[1] AS question_name,
        entry.response_type AS question_response_type, len(files) AS evidence_count,
        coalesce(array_to_string([f.name FOR f IN files], ','), '') AS file_name,
        coalesce(array_to_string([f.source_path FOR f IN files], ','), '') AS file_source_path
    FROM entry_files
    JOIN submissions s USING (source, submission_id)
    LEFT JOIN questions q ON q.question_id = entry.qid
    WHERE len(files) > 0
        AND (source = 'survey' OR (s.completed_date IS NOT NULL AND entry.qid != ''))
)

nodes AS (
    SELECT solution_id, [generate_subscripts(tops, 1)] AS path, [unnest(tops)] AS lineage
    FROM (SELECT solution_id, TRY_CAST(themes AS JSON) -> '$[*]' AS tops FROM solutions)
    UNION ALL
    SELECT solution_id, list_append(path, generate_subscripts(below, 1)),
        list_append(lineage, unnest(below))
    FROM (SELECT *, lineage[-1] -> '$.children[*]' AS below FROM nodes)
)

placements AS (
    SELECT *, row_number() OVER (PARTITION BY solution_id ORDER BY place)::INT AS placement_no
    FROM (
        SELECT *, path AS place, lineage[-1] ->> 'externalId' AS criteria_id,
            greatest(len(path) - 1, 1) AS parent_depth
        FROM nodes WHERE (lineage[-1] ->> 'type') = 'criteria'
        UNION ALL
        SELECT *, list_append(path, generate_subscripts(lineage[-1] -> '$.criteria[*]', 1)),
            unnest(lineage[-1] -> '$.criteria[*]') ->> 'criteriaId', len(path)
        FROM nodes WHERE NOT list_contains(json_keys(lineage[-1]), 'children'))
    WHERE criteria_id IS NOT NULL
)

criterion_results AS (
    SELECT * FROM (
        SELECT submission_id, generate_subscripts(criteria, 1) AS place, unnest(criteria) AS result
        FROM visits)
    WHERE result.criteria_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY submission_id, result.criteria_id)
)

domain_results AS (
    SELECT * FROM (
        SELECT submission_id, generate_subscripts(themes, 1) AS place, unnest(themes) AS theme
        FROM visits)
    WHERE theme.external_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY submission_id, theme.external_id)
)

project_rows AS (
    SELECT DISTINCT project_id,
        if(project_template_id IS NULL, 'user created project', 'project imported from library')
            AS project_created_type,
        coalesce(solution_information.name, title) AS project_title,
        title AS project_title_editable, program_id, program_external_id,
        program_information.name AS program_name, meta_information.duration AS project_duration,
        synced_at AS project_last_sync,
        strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S.000Z')
            AS project_updated_date,
        (is_deleted IS TRUE)::VARCHAR AS project_deleted_flag, category.name AS area_of_improvement,
        status AS status_of_project, user_id AS created_by, description AS project_description,
        meta_information.goal AS project_goal, 'PARENT' AS parent_channel,
        created_at AS project_created_date, task.task_id, task.name AS tasks,
        task.assignee AS task_assigned_to, task.start_date AS task_start_date,
        task.end_date AS task_end_date, task.synced_at AS tasks_date, task.status AS tasks_status,
        'https://files.example/' || file.source_path AS task_evidence,
        file.source_path IS NOT NULL AS task_evidence_status, child.sub_task_id,
        child.name AS sub_task, child.status AS sub_task_status, child.synced_at AS sub_task_date,
        child.start_date AS sub_task_start_date, child.end_date AS sub_task_end_date,
        (is_a_private_program IS TRUE)::VARCHAR AS private_program,
        (task.is_deleted IS TRUE)::VARCHAR AS task_deleted_flag,
        (child.is_deleted IS TRUE)::VARCHAR AS sub_task_deleted_flag,
        (has_accepted_t_and_c IS TRUE)::VARCHAR AS project_terms_and_condition,
        task.remarks AS task_remarks,
        CASE WHEN status = 'completed' THEN updated_at END AS project_completed_date,
        school_name, school AS school_id, school_udise_code AS school_external_id,
        district AS district_name, block AS block_name, cluster AS cluster_name, state AS state_name,
        root_org_id AS channel, nullif(user_sub_type, '') AS designation,
        org_name AS organisation_name
    FROM (
        SELECT *, unnest(if(len(task.children) > 0, task.children, [NULL])) AS child FROM (
        SELECT *, unnest(if(len(task.attachments) > 0, task.attachments, [NULL])) AS file FROM (
        SELECT * EXCLUDE (tasks), unnest(if(len(tasks) > 0, tasks, [NULL])) AS task FROM (
        SELECT *, unnest(if(len(categories) > 0, categories, [NULL])) AS category FROM projects))))
    JOIN profiles USING (user_id)
)

status_rows AS (
    SELECT DISTINCT s.submission_id, s.status, s.entity_id, s.entity_external_id, s.entity_type,
        s.entity_information.name AS entity_name, u.user_id, s.solution_id, s.solution_external_id,
        f.name AS solution_name, s.program_id, s.program_external_id, g.name AS program_name,
        strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S.000Z') AS completed_date,
        app AS app_name, (is_a_private_program IS TRUE)::VARCHAR AS private_program,
        if(is_rubric_driven AND criteria_level_report,
            'observation_with_rubric', 'observation_with_out_rubric') AS solution_type,
        CASE WHEN len([m FOR m IN evidences_status IF m.not_applicable AND m.name IS NULL]) = 0
            THEN coalesce(array_to_string(
                [m.name || ';' FOR m IN evidences_status IF m.not_applicable], ''), '')
        END AS ecm_marked_na,
        u.root_org_id AS channel, 'PARENT' AS parent_channel,
        if(app = 'surveyapp', p.role_title, u.user_sub_type) AS role_title,
        if(app = 'surveyapp', NULL, u.org_name) AS organisation_name,
        if(app = 'surveyapp', p.item ->> 'state_name', u.state) AS state_name,
        if(app = 'surveyapp', p.item ->> 'district_name', u.district) AS district_name,
        if(app = 'surveyapp', p.item ->> 'block_name', u.block) AS block_name,
        if(app = 'surveyapp', p.item ->> 'cluster_name', u.cluster) AS cluster_name,
        if(app = 'surveyapp', p.item ->> 'school_name', u.school_name) AS school_name,
        if(app = 'surveyapp', p.item ->> 'school_id', u.school) AS school_id,
        if(app = 'surveyapp', p.item ->> 'school_externalId', u.school_udise_code)
            AS school_external_id
    FROM submissions s
    JOIN solutions f ON f.solution_id = s.solution_id AND f.solution_kind = 'observation'
    JOIN programs g ON g.program_id = s.program_id
    JOIN profiles u ON u.user_id = s.created_by
    LEFT JOIN (SELECT * FROM postings JOIN telemetry USING (entity_id)) p ON p.user_id = u.user_id
    WHERE source = 'observation' AND app IN ('surveyapp', 'integratedapp')
)
