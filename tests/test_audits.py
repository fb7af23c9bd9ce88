"""Tests for audits and inventories against hand-computed results."""

import math

from chalkline.audits import conduct, consistency, losses, register
from chalkline.details.submissions import improvement_project_suggestions
from chalkline.details.telemetry import (
    entity_telemetry_conform,
    telemetry_key_inventory,
)
from chalkline.plans.exports import evidence_file_manifest
from tests.support.by_hand import entity, files, matrix, project, rating, visit
from tests.support.tables import make_answer, utc

# Synthetic data: the last entity's telemetry JSON is deliberately truncated.
TELEMETRY = [
    {
        "entity_id": "a",
        "telemetry_entities": """[
            {"zone_name": "x"}, 7, {"zone_name": "x", "entity_id": "z", "Zone_name": 1}]""",
    },
    {"entity_id": "b", "telemetry_entities": '[{"zone_name":null},{"zone_name":"X"}]'},
    {"entity_id": "c", "telemetry_entities": '[{"zone_name":"y"}'},
]


def test_reference_audit_counts_null_and_dangling_keys_per_collection(result_of):
    answers = [
        make_answer("q", 1),
        make_answer("", 1),
        matrix(make_answer("Q", 1), make_answer("Q", 1), make_answer(None, 1)),
    ]
    rows = result_of(
        losses.reference_integrity_audit,
        "source field total null_count dangling_count distinct_dangling",
        observation_submissions=[visit(observation_id="n", answers=answers)],
        projects=[project()] * 2,
        questions=[{"question_id": "q"}],
        named_records=[{"record_id": "n", "collection": "surveys"}],
        user_profiles=[{"user_id": "u"}],
    )
    assert len(rows) == 12 and {
        ("observation", "qid", 5, 1, 3, 2),
        ("observation", "observation_id", 1, 0, 1, 1),
        ("project", "user_id", 1, 0, 0, 0),
        ("project", "program_id", 1, 1, 0, 0),
        ("survey", "qid", 0, 0, 0, 0),
    } <= set(rows)


def test_points_total_audit_flags_missing_and_out_of_tolerance_totals(result_of):
    entries = [
        {"score_achieved": 2.0, "max_score": 4.0},
        {"score_achieved": math.nan},
        None,
    ]
    answers = [*entries, matrix({"score_achieved": 9.0}, max_score=1.0)]
    stored_totals = {
        "close": (2.0009, 5.0),
        "max": (2.0, 4.998),
        "null": (None, 5.0),
        "inf": (2.0, math.inf),
    }
    submissions = [
        visit(
            submission_id=name,
            answers=answers,
            points_based_score_achieved=score,
            points_based_max_score=max_score,
        )
        for name, (score, max_score) in stored_totals.items()
    ]
    assert result_of(
        consistency.points_total_audit,
        "submission_id finding summed_score summed_max",
        survey_submissions=[*submissions, visit(None), visit(solution_id="manual")],
        solutions=[
            {"solution_id": "f", "scoring_system": "pointsBasedScoring"},
            {"solution_id": "manual"},
        ],
    ) == [
        ("inf", "missing_total", 2, 5),
        ("max", "mismatch", 2, 5),
        ("null", "missing_total", 2, 5),
    ]


def test_jurisdiction_covers_assigned_and_directly_related_entities(result_of):
    roles = [
        {"role_id": "r", "entities": ["own", "d", "d"]},
        {"role_id": "gone", "entities": ["indirect"]},
    ]
    entities = [
        entity("own"),
        entity("k", "block", zone="d"),
        entity("indirect", block="k"),
    ]
    observed_ids = ("own", "k", "indirect", "unknown")
    assert result_of(
        conduct.observer_jurisdiction_check,
        "user_id entity_id posted_entities",
        observation_submissions=[
            visit(created_by=user, entity_id=id_)
            for user in "uv"
            for id_ in observed_ids
        ],
        user_roles=[{"user_id": "u", "roles": roles}] * 2,
        named_records=[{"record_id": "r", "collection": "roles"}],
        entities=entities,
    ) == [("u", "indirect", 2)]


def test_duplicates_distinguish_null_from_empty_and_use_earliest_as_original(result_of):
    def make_row(name, *values, day="2024-05-02", entity_id="e"):
        answers = [
            make_answer("q", 0, remarks=name) | {"value": value} for value in values
        ]
        return visit(
            day,
            submission_id=name,
            created_by="u",
            entity_id=entity_id,
            answers=answers,
        )

    rows = [
        make_row("a", None, "1"),
        make_row("b", None, "1"),
        make_row("z", None, "1", day="2024-05-01"),
    ]
    rows += [
        make_row("empty", "", "1"),
        make_row("swapped", "1", None),
        make_row("bare"),
        make_row("bare too"),
    ]
    rows += [
        make_row("y", "2"),
        make_row("x", "2"),
        make_row("elsewhere", "2", entity_id="other"),
    ]
    assert result_of(
        conduct.duplicate_submissions,
        "submission_id original_id group_size",
        observation_submissions=rows,
    ) == [("a", "z", 3), ("b", "z", 3), ("y", "x", 2)]


def test_file_reuse_is_flagged_only_across_entities(result_of):
    direct = [{"file_name": files("p", "p", "", "own")}]
    nested = [
        matrix({"file_name": files("p", "", "OWN")}, instance_file_name=[files("own")])
    ]
    submissions = [
        visit(submission_id="1", entity_id="a", created_by="u", answers=direct),
        visit(
            submission_id="3", entity_id="a", created_at="2024-05-01", answers=direct
        ),
        visit(
            None,
            submission_id="2",
            entity_id="b",
            created_at="2024-05-01",
            answers=nested,
        ),
        visit(submission_id="0", created_at="2024-01-01", answers=direct),
    ]
    assert result_of(
        conduct.reused_evidence_files,
        "source_path entities submissions users first_submission_id",
        observation_submissions=submissions,
    ) == [("p", 2, 3, 1, "2")]


def test_reports_first_matching_exclusion_reason(result_of):
    cumulative_overrides = {
        "unknown_solution": {
            "solution_id": None,
            "app_information": {"app_name": " surveyapp"},
        },
        "other_solution_kind": {"solution_id": "kindless"},
        "unknown_program": {"solution_id": "f"},
        "no_profile": {"program_id": "p"},
        "other_app": {"created_by": "u"},
        "included": {"app_information": {"app_name": "IntegratedApp"}},
    }
    submissions = [{}]
    for name, overrides in cumulative_overrides.items():
        submissions.append(submissions[-1] | overrides | {"submission_id": name})
    assert result_of(
        losses.status_exclusion_reasons,
        "submission_id reason",
        observation_submissions=submissions[1:],
        solutions=[
            {"solution_id": "f", "solution_kind": "observation"},
            {"solution_id": "kindless"},
        ],
        programs=[{"program_id": "p"}],
        user_profiles=[{"user_id": "u"}],
    ) == sorted((name, name) for name in cumulative_overrides if name != "included")


def test_register_faults_check_only_ancestor_levels(result_of):
    state = entity("north", "state") | {"telemetry_entities": "[{}]"}
    school = entity("school", state="north", district="d", block="k") | {
        "telemetry_entities": "[1]"
    }
    school["related_entities"].append({"entity_type": "block", "entity_id": "other"})
    school["meta_information"] = {"gps_location": "91,0"}
    faults = result_of(
        register.entity_register_faults, "entity_id fault", entities=[state, school]
    )
    assert faults == [
        ("school", fault)
        for fault in ("no_cluster", "no_location", "no_telemetry", "several_blocks")
    ]


def test_classifies_profile_place_mismatches(result_of):
    names = {"state": "North", "district": "Hill", "block": "East", "cluster": "One"}
    related = [
        {"entity_type": level, "meta_information": {"name": name}}
        for level, name in names.items()
    ]
    profile = {
        "state": "North",
        "district": " hill",
        "block": "West",
        "school_name": "Unregistered",
    }
    assert result_of(
        register.profile_place_mismatches,
        "user_id field finding",
        user_profiles=[
            {"user_id": "u", "school": "e", **profile},
            {"user_id": "v", **profile},
        ],
        entities=[entity("e") | {"related_entities": related}],
    ) == [
        ("u", "block", "different"),
        ("u", "cluster", "missing"),
        ("u", "district", "spelling"),
    ]


def test_null_telemetry_value_counts_as_present_key_but_not_distinct_value(result_of):
    assert result_of(
        telemetry_key_inventory,
        "key_name object_count entity_count distinct_values missing_count",
        entities=TELEMETRY,
    ) == [
        ("Zone_name", 1, 1, 1, 3),
        ("entity_id", 1, 1, 1, 3),
        ("zone_name", 4, 2, 2, 0),
    ]


def test_conformed_telemetry_preserves_position_and_entity_id(result_of):
    assert result_of(
        entity_telemetry_conform,
        "entity_id object_no zone_name region_name dropped_keys",
        entities=TELEMETRY,
    ) == [
        ("a", 1, "x", None, []),
        ("a", 3, "x", None, ["Zone_name", "entity_id"]),
        ("b", 1, None, None, []),
        ("b", 2, "X", None, []),
    ]


def test_lists_suggestions_from_last_criterion_result_in_order(result_of):
    criteria = [
        *[rating("L1", "overtaken"), rating("L2", "b", None, "b", "a")],
        *[rating("L1", "t", criteria_id="other"), rating("L1", criteria_id="other")],
        rating("L1", "t", criteria_id=None),
    ]
    assert result_of(
        improvement_project_suggestions,
        "criteria_id level project_ids titles",
        observation_submissions=[
            visit(criteria=criteria),
            visit(None, criteria=criteria),
        ],
    ) == [("c", "L2", ["b", None, "b", "a"], [None] * 4)]


def test_manifest_counts_references_and_documents_separately(result_of):
    deleted_project = project(
        is_deleted=True,
        created_at="2024-02-01",
        tasks=[{"attachments": files("a.b.JPG")}],
    )
    matrix_answer = matrix(
        {"file_name": files("a.b.JPG", "v1.0/plain", "")},
        instance_file_name=[files("x")],
    )
    assert result_of(
        evidence_file_manifest,
        "url extension reference_count document_count first_seen",
        survey_submissions=[
            visit(answers=[{"file_name": files("a.b.JPG", None)}, matrix_answer])
        ],
        projects=[deleted_project, deleted_project],
    ) == [
        ("https://files.example/a.b.JPG", "jpg", 3, 2, utc("2024-02-01")),
        ("https://files.example/v1.0/plain", "", 1, 1, None),
    ]
