"""Schema definitions for the input tables."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

_FILES = "array<struct<name string, source_path string>>"

_MEMBER_FIELDS = f"""
    qid string, response_type string, value string, criteria_id string, evidence_method string,
    remarks string, gps_location string,
    payload struct<question array<string>, labels array<string>>,
    file_name {_FILES},
    max_score double, score_achieved double, percentage_score double,
    points_based_score_in_parent double"""

_SUBMISSION_FIELDS = f"""
    created_by string, solution_id string, solution_external_id string,
    program_id string, program_external_id string, is_a_private_program boolean,
    app_information struct<app_name string>,
    created_at timestamp, updated_at timestamp, completed_date timestamp,
    points_based_max_score double, points_based_score_achieved double,
    points_based_percentage_score double,
    answers array<struct<
        {_MEMBER_FIELDS},
        instance_file_name array<{_FILES}>,
        instances array<array<struct<{_MEMBER_FIELDS}>>>>>"""

TABLES = {
    "observation_submissions": f"""
        submission_id string, observation_id string, submission_number int, title string,
        status string, entity_id string, entity_external_id string, entity_type string,
        entity_type_id string,
        entity_information struct<
            name string, school_types array<string>, administration_types array<string>>,
        {_SUBMISSION_FIELDS},
        is_rubric_driven boolean, criteria_level_report boolean,
        evidences_status array<struct<name string, not_applicable boolean>>,
        criteria array<struct<
            criteria_id string, name string, description string, score string,
            score_achieved double,
            rubric_levels array<struct<level string, label string>>,
            improvement_projects array<struct<
                project_template_id string, title string, goal string, external_id string>>>>,
        themes array<struct<
            external_id string, points_based_level string, score_achieved double>>""",
    "survey_submissions": f"submission_id string, survey_id string, {_SUBMISSION_FIELDS}",
    "submission_messages": "message_id bigint, topic string, sent_at timestamp, body string",
    "projects": """
        project_id string, project_template_id string, user_id string, title string,
        description string, status string, solution_information struct<name string>,
        program_id string, program_external_id string, program_information struct<name string>,
        meta_information struct<duration string, goal string>,
        is_deleted boolean, is_a_private_program boolean, has_accepted_t_and_c boolean,
        created_at timestamp, updated_at timestamp, synced_at timestamp,
        categories array<struct<name string>>,
        tasks array<struct<
            task_id string, name string, assignee string, status string, start_date string,
            end_date string, synced_at timestamp, is_deleted boolean, remarks string,
            attachments array<struct<source_path string>>,
            children array<struct<
                sub_task_id string, name string, status string, start_date string,
                end_date string, synced_at timestamp, is_deleted boolean>>>>""",
    "user_profiles": """
        user_id string, user_sub_type string, state string, district string, block string,
        cluster string, school string, school_name string, school_udise_code string,
        root_org_id string, org_name string""",
    "user_roles": """
        user_id string,
        roles array<struct<role_id string, code string, entities array<string>>>""",
    "entities": """
        entity_id string, entity_type string,
        meta_information struct<name string, id string, external_id string, gps_location string>,
        related_entities array<struct<
            entity_id string, entity_type string,
            meta_information struct<name string, id string, external_id string>>>,
        telemetry_entities string""",
    "named_records": "record_id string, collection string, name string",
    "solutions": """
        solution_id string, external_id string, solution_kind string, name string,
        description string, scoring_system string, sections string,
        question_sequence_by_ecm string, themes string""",
    "questions": """
        question_id string, external_id string, question array<string>,
        options array<struct<value string, label string>>""",
    "criteria": """
        criteria_id string, external_id string, name string, description string,
        evidences array<struct<sections array<struct<code string, question_ids array<string>>>>>""",
    "programs": "program_id string, external_id string, name string, description string",
}


def table_schema(
    table: str, nested_fields: Mapping[str, Iterable[str]] | None = None
) -> StructType:
    """Return a table's schema, pruning each column in `nested_fields` to the given dotted paths."""
    full_schema, nested_fields = _declared_schema(table), nested_fields or {}
    unpruned_columns = [name for name in full_schema.names if name not in nested_fields]
    nested_paths = [
        f"{name}.{path}" for name, paths in nested_fields.items() for path in paths
    ]
    return _prune_schema(full_schema, unpruned_columns + nested_paths)


def table_key(table: str) -> list[str]:
    """Return the primary key: the first column, plus `collection` for `named_records`."""
    id_column = _declared_schema(table).names[0]
    return ["collection", id_column] if table == "named_records" else [id_column]


@cache
def _declared_schema(table: str) -> StructType:
    return StructType.fromDDL(TABLES[table])


def _prune_schema(data_type: DataType, paths: list[str]) -> DataType:
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths.setdefault(name, []).append(subpath)
    if unknown := subpaths.keys() - set(data_type.names):
        raise ValueError(f"no field {sorted(unknown)} among {data_type.names}")
    selected = [field for field in data_type if field.name in subpaths]
    return StructType(
        [
            StructField(f.name, _prune_schema(f.dataType, subpaths[f.name]))
            for f in selected
        ]
    )
