import json
from functools import partial

import pytest

from chalkline.details import answers as details
from chalkline.operators.answers import LEAF_KEY
from chalkline.operators.forms import POINTS_COLUMNS
from chalkline.plans.backfill import (
    ANSWERS,
    all_answer_records,
    all_messages,
    answer_consumer_blanks,
    find_empty_keys,
    observation_answer_backfill,
    survey_answer_backfill,
)
from chalkline.plans.exports import answer_message_encoding
from chalkline.plans.lookups import BatchLookups, Lookups
from chalkline.plans.message_format import MessageFormat
from chalkline.plans.submission_context import observation_context_by_role
from chalkline.settings import SiteSettings, StreamSettings
from chalkline.sources.tables import Tables
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_answer, read_rows, utc


def place(entity_id, entity_type, **metadata):
    defaults = {
        "name": f"{entity_id} name",
        "id": f"{entity_id} no",
        "external_id": f"{entity_id} ext",
    }
    return {
        "entity_id": entity_id,
        "entity_type": entity_type,
        "meta_information": {**defaults, **metadata},
    }


@pytest.fixture
def one_matrix_answer(make_tables):
    """Write tables for a submission whose only valid leaf answer has all record details set."""
    member = make_answer(
        "q",
        7,
        "number",
        labels=["7"],
        criteria_id="c",
        evidence_method="OB",
        remarks="fine",
        gps_location="18.251,77.5",
        file_name=[{"source_path": "a.jpg"}, {"source_path": "b.jpg"}],
        max_score=4.0,
        score_achieved=3.0,
        percentage_score=75.0,
        points_based_score_in_parent=1.5,
    )
    matrix = make_answer(
        "m", None, "matrix", criteria_id="c", file_name=None, instances=[[], [member]]
    )
    improvement_projects = [
        {"project_template_id": "first"},
        {"project_template_id": "t", "title": "T", "goal": "G", "external_id": "T1"},
    ]
    common_fields = {
        "submission_id": "s",
        "created_by": "u",
        "solution_id": "f",
        "solution_external_id": "F",
        "program_id": "p",
        "program_external_id": "P",
        "created_at": utc("2024-03-01"),
        "updated_at": utc("2024-03-06"),
        "completed_date": utc("2024-03-05T06:07:08.120"),
        "points_based_max_score": 10.0,
        "points_based_score_achieved": 5.0,
        "points_based_percentage_score": 50.0,
        "answers": [make_answer("signed", "x", "signature", file_name=[{}]), matrix],
    }
    observation = {
        **common_fields,
        "observation_id": "o",
        "submission_number": 2,
        "title": "Visit 2",
        "entity_id": "school",
        "entity_external_id": "E",
        "entity_type": "school",
        "entity_type_id": "et",
        "entity_information": {"name": "Hill School", "school_types": ["primary"]},
        "is_rubric_driven": True,
        "criteria_level_report": True,
        "criteria": [
            {
                "criteria_id": "c",
                "name": "Rated",
                "score": "L2",
                "score_achieved": 2.5,
                "rubric_levels": [{"level": "L2", "label": "Good"}],
                "improvement_projects": improvement_projects,
            }
        ],
        "themes": [
            {"external_id": "D", "points_based_level": "L3", "score_achieved": 60.0}
        ],
    }
    themes = [
        {
            "name": "Domain",
            "externalId": "D",
            "children": [{"name": "Branch", "criteria": [{"criteriaId": "c"}]}],
        }
    ]
    sections = [
        {"code": "S1", "question_ids": ["q", "m"]},
        {"code": "S2", "question_ids": ["q"]},
    ]
    return make_tables(
        observation_submissions=[observation],
        survey_submissions=[{**common_fields, "survey_id": "o"}],
        solutions=[
            {
                "solution_id": "f",
                "name": "Form",
                "description": "About the form",
                "scoring_system": "pointsBasedScoring",
                "sections": '{"S2":"b","S1":"a"}',
                "question_sequence_by_ecm": '{"OB":{"S1":["M"],"S2":["X","Q","M"]}}',
                "themes": json.dumps(themes),
            }
        ],
        questions=[
            {"question_id": "q", "external_id": "Q"},
            {"question_id": "m", "external_id": "M"},
        ],
        criteria=[
            {
                "criteria_id": "c",
                "external_id": "C",
                "name": "Criterion",
                "description": "About the criterion",
                "evidences": [{"sections": sections}],
            }
        ],
        programs=[
            {
                "program_id": "p",
                "external_id": "P",
                "name": "Program",
                "description": "About",
            }
        ],
        user_profiles=[{"user_id": "u", "root_org_id": "org", "org_name": "Org"}],
        user_roles=[
            {
                "user_id": "u",
                "roles": [{"role_id": "o", "entities": ["school", "school"]}],
            }
        ],
        entities=[
            {
                **place("school", "school", gps_location="18.25,77.5"),
                "related_entities": [
                    place("north", "state"),
                    place("z", "zone"),
                    place("clash", "program"),
                ],
            }
        ],
        named_records=[
            {"record_id": "o", "collection": name, "name": f"in {name}"}
            for name in ("observations", "surveys", "roles")
        ],
    )


COMMON_MESSAGE_FIELDS = {
    "answerNo": 2,
    "instanceId": 2,
    "memberNo": 1,
    "appName": "surveyapp",
    "createdBy": "u",
    "channel": "org",
    "parent_channel": "PARENT",
    "organisation_name": "Org",
    "createdAt": "2024-03-01T00:00:00Z",
    "updatedAt": "2024-03-06T00:00:00Z",
    "completedDate": "2024-03-05T06:07:08.120000Z",
    "programId": "p",
    "programExternalId": "P",
    "programName": "Program",
    "isAPrivateProgram": False,
    "solutionId": "f",
    "solutionExternalId": "F",
    "solutionName": "Form",
    "questionId": "q",
    "questionExternalId": "Q",
    "questionName": "text of q",
    "questionResponseType": "number",
    "questionECM": "OB",
    "section": "S2",
    "questionSequenceByEcm": 2,
    "questionAnswer": 7,
    "questionResponseLabel": "7",
    "questionResponseLabel_number": "7",
    "remarks": "fine",
    "criteriaId": "c",
    "criteriaExternalId": "C",
    "criteriaName": "Criterion",
    "evidences": "https://files.example/a.jpg , https://files.example/b.jpg",
    "evidence_count": 2,
    "total_evidences": 1,
    "totalScore": 10.0,
    "scoreAchieved": 5.0,
    "totalpercentage": 50.0,
    "maxScore": 4.0,
    "minScore": 3.0,
    "percentageScore": 75.0,
    "pointsBasedScoreInParent": 1.5,
    "instanceParentId": "m",
    "instanceParentExternalId": "M",
    "instanceParentQuestion": "text of m",
    "instanceParentResponsetype": "matrix",
    "instanceParentCriteriaId": "c",
    "instanceParentCriteriaExternalId": "C",
    "instanceParentCriteriaName": "Criterion",
}


def collect_messages(
    spark, data_dir, topic, site_settings=SiteSettings(), **stream_options
):
    messages_df = all_messages(
        Tables(spark, data_dir),
        topic,
        ANSWERS,
        site_settings,
        StreamSettings(**stream_options),
    )
    return [
        json.loads(line, object_pairs_hook=without_repeated_keys)
        for (line,) in messages_df.collect()
    ]


def without_repeated_keys(members):
    assert len(dict(members)) == len(members)
    return dict(members)


def test_observation_message_has_all_expected_fields(spark, one_matrix_answer):
    (message,) = collect_messages(spark, one_matrix_answer, "observation")
    missing_levels = ("district", "block", "cluster")
    assert message == {
        **COMMON_MESSAGE_FIELDS,
        "observationSubmissionId": "s",
        "observationId": "o",
        "observationName": "in observations",
        "submissionNumber": 2,
        "submissionTitle": "Visit 2",
        "solution_type": "observation_with_rubric",
        "criteriaLevelReport": True,
        "programDescription": "About",
        "solutionDescription": "About the form",
        "scoringSystem": "pointsBasedScoring",
        "criteriaDescription": "About the criterion",
        "instanceParentSection": "S1",
        "instanceParentEcmSequence": 1,
        "entity": "school",
        "entityExternalId": "E",
        "entityName": "Hill School",
        "entityType": "school",
        "entityTypeId": "et",
        "schoolTypes": ["primary"],
        "administrationTypes": None,
        "state": "north",
        "stateName": "north name",
        "stateExternalId": "north ext",
        "school": "school",
        "schoolName": "school name",
        "schoolExternalId": "school ext",
        **{
            f"{level}{suffix}": None
            for level in missing_levels
            for suffix in ("", "Name", "ExternalId")
        },
        "zone": "z",
        "zoneName": "z name",
        "zoneExternalId": "z ext",
        "otherPlaces": ["program=clash name", "zone=z name"],
        "location_validated_with_geotag": "verified",
        "distance_in_meters": 110,
        "role_title": "in roles",
        "role_entity_id": "school",
        "user_stateName": "north name",
        **{f"user_{level}Name": None for level in missing_levels},
        "user_schoolName": "school name",
        "user_schoolId": "school no",
        "user_schoolUDISE_code": "school ext",
        "domainName": "Domain",
        "domainExternalId": "D",
        "domainLevel": "L3",
        "domainScore": 60.0,
        "ancestorName": "Branch",
        "childName": "Rated",
        "childType": "criteria",
        "childExternalid": "c",
        "level": "L2",
        "label": "Good",
        "criteriaScore": 2.5,
        "imp_project_id": "t",
        "imp_project_title": "T",
        "imp_project_goal": "G",
        "imp_project_externalId": "T1",
    }


def test_survey_message_has_all_expected_fields(spark, one_matrix_answer):
    (message,) = collect_messages(spark, one_matrix_answer, "survey")
    survey_fields = {
        "surveySubmissionId": "s",
        "surveyId": "o",
        "surveyName": "in surveys",
    }
    assert message == {
        **COMMON_MESSAGE_FIELDS,
        **survey_fields,
        "instanceParentEcmSequence": 3,
    }


def test_settings_are_applied_to_message(spark, one_matrix_answer):
    site_settings = SiteSettings(
        survey_app="fieldapp", geotag_radius_m=100, legacy_evidence_total=True
    )
    (message,) = collect_messages(
        spark, one_matrix_answer, "observation", site_settings, blank_missing=True
    )
    expected = {
        "appName": "fieldapp",
        "role_title": "in roles",
        "location_validated_with_geotag": "not verified",
        "total_evidences": 0,
        "administrationTypes": "",
        "schoolTypes": ["primary"],
        "criteriaScore": 2.5,
    }
    assert expected.items() <= message.items() and None not in message.values()


@pytest.mark.parametrize("topic", ["observation", "survey"])
def test_messages_match_encoded_answer_records(spark, hostile_dir, topic):
    records_df = all_answer_records(Tables(spark, hostile_dir), topic, SiteSettings())
    encoded_df = records_df.select(MessageFormat(topic).message(records_df.columns))
    expected = [json.loads(line) for (line,) in encoded_df.collect()]
    actual = collect_messages(spark, hostile_dir, topic)
    assert topic == "survey" or any("zoneExternalId" in message for message in actual)
    canonicalize = partial(json.dumps, sort_keys=True)
    assert expected and sorted(map(canonicalize, actual)) == sorted(
        map(canonicalize, expected)
    )


def expected_blanks(topic, record, solution, program_is_unknown):
    """Return a row listing the message keys expected to be blank, null or absent for a record."""
    to_message_key = MessageFormat(topic).key
    is_points_based = solution is not None and solution["scoring_system"] in (
        "pointsBasedScoring",
        None,
    )
    null_defaults = dict.fromkeys(POINTS_COLUMNS, "" if is_points_based else "absent")
    null_defaults |= dict.fromkeys(("evidences", "evidence_count"), "absent")
    null_defaults |= dict.fromkeys(("program_id", "program_external_id"))
    program_columns = ["program_name"]
    if topic == "observation":
        column_names = (
            "school_types administration_types criteria_level_report distance_in_meters"
        )
        null_defaults |= dict.fromkeys(column_names.split(), "")
        program_columns.append("program_description")
    values = {
        name: default if record[name] is None else record[name]
        for name, default in null_defaults.items()
    }
    for name in program_columns:
        is_blank = topic == "observation" and None in map(record.get, program_columns)
        values[name] = (
            "absent" if program_is_unknown else "" if is_blank else record[name]
        )
    parent_fields = ("id", "question", "response_type", "external_id", "sequence")
    for name in ("instance_no", *(f"parent_{field}" for field in parent_fields)):
        values[name] = record[name] if record["instance_no"] else ""
    markers_by_category = {"blank_keys": "", "null_keys": None, "absent_keys": "absent"}
    keys_by_category = {
        category: sorted(
            to_message_key(name) for name, value in values.items() if value == marker
        )
        for category, marker in markers_by_category.items()
    }
    return {
        "source": topic,
        **{name: record[name] for name in LEAF_KEY},
        **keys_by_category,
    }


def test_consumer_blanks_apply_per_field_missing_value_rules(spark, hostile_dir):
    solutions = {row["solution_id"]: row for row in read_rows(hostile_dir, "solutions")}
    expected = []
    for topic, foreign_key, program_key in (
        ("observation", "program_id", "program_id"),
        ("survey", "program_external_id", "external_id"),
    ):
        program_ids = {
            None,
            *(row[program_key] for row in read_rows(hostile_dir, "programs")),
        }
        submissions = {
            row["submission_id"]: row
            for row in read_rows(hostile_dir, f"{topic}_submissions")
        }
        for record in collect_rows(
            all_answer_records(Tables(spark, hostile_dir), topic, SiteSettings())
        ):
            submission = submissions[record["submission_id"]]
            solution = solutions.get(submission["solution_id"])
            is_unknown = submission[foreign_key] not in program_ids
            expected.append(expected_blanks(topic, record, solution, is_unknown))
    assert_same_rows(collect_rows(answer_consumer_blanks(spark, hostile_dir)), expected)
    assert {"programName", "minScore"} <= {
        key for row in expected for key in row["absent_keys"]
    }


def test_consumer_blanks_preserve_populated_values(spark, one_matrix_answer):
    (default_message,) = collect_messages(spark, one_matrix_answer, "observation")
    (message,) = collect_messages(
        spark, one_matrix_answer, "observation", consumer_blanks=True
    )
    assert message == default_message | {"administrationTypes": ""}


def test_find_empty_keys_ignores_nested_keys(spark, tmp_path):
    message = {
        "surveySubmissionId": "s",
        "answerNo": 2,
        "instanceId": 3,
        "memberNo": 4,
        "questionAnswer": {"evidences": "", "evidence_count": None},
        "programId": "",
        "programExternalId": None,
        "programName": "null",
        "minScore": 0.5,
    }
    (tmp_path / "messages.txt").write_text(json.dumps(message))
    ((*actual, absent_keys),) = find_empty_keys(
        spark, str(tmp_path), "survey"
    ).collect()
    assert actual == ["survey", "s", 2, 3, 4, ["programId"], ["programExternalId"]]
    assert {"evidences", "evidence_count"} <= set(
        absent_keys
    ) and not message.keys() & absent_keys


FAN_OUT_CASES = [
    (make_answer("free", "hello"), [("hello", "shown")]),
    (make_answer("free", "hello", labels=[]), []),
    (make_answer("free", ["a", 1]), [('["a", 1]', "shown")]),
    (make_answer("free", None), [(None, "shown")]),
    (make_answer("free", ""), [("", "shown"), ("", None)]),
    (make_answer("free", "", labels=[]), [("", "")]),
    (make_answer("choice", "R1"), [("R1", "shown"), ("R1", "shown")]),
    (make_answer("choice", 1), [("1", "shown")]),
    (make_answer("choice", 1, labels=[]), [("1", "")]),
    (make_answer("choice", "1"), []),
    (make_answer("choice", 1.0), []),
    (make_answer("choice", True), []),
    (make_answer("choice", "r1"), []),
    (make_answer("choice", ""), [("", None)]),
    (
        make_answer("choice", [1, "1", 1, None, "R1"]),
        [("1", "one"), ("1", "one"), ("R1", "again"), ("R1", "yes")],
    ),
    (make_answer("choice", 1, remarks=None), []),
    (make_answer("choice", 1, file_name=None), []),
    (make_answer("choice", 1, labels=None), []),
    (make_answer("choice", 1, "RADIO"), []),
    (make_answer("unknown", 1), []),
]


def test_each_value_type_fans_out_to_expected_records(spark, make_tables):
    options = [
        {"value": '"R1"', "label": "yes"},
        {"value": "1", "label": "one"},
        None,
        {"value": '"\\u00521"', "label": "again"},
    ]
    data_dir = make_tables(
        survey_submissions=[
            {
                "submission_id": "s",
                "created_by": "u",
                "answers": [answer for answer, _ in FAN_OUT_CASES],
            }
        ],
        questions=[
            {"question_id": "free", "options": []},
            {"question_id": "choice", "options": options},
        ],
        user_profiles=[{"user_id": "u"}],
    )
    records = (
        survey_answer_backfill(spark, data_dir)
        .select("answer_no", "question_answer", "response_label")
        .collect()
    )
    for answer_no, (answer, expected) in enumerate(FAN_OUT_CASES, start=1):
        assert (
            sorted(
                (tuple(row)[1:] for row in records if row.answer_no == answer_no),
                key=str,
            )
            == expected
        ), answer


def test_backfill_records_match_detail_queries(spark, hostile_dir):
    records = collect_rows(observation_answer_backfill(spark, hostile_dir))
    for query in (
        details.answer_geo_validation,
        details.answer_question_sequence,
        details.matrix_answer_parents,
        details.answer_points_scores,
        details.answer_evidence_links,
        details.answer_domain_scores,
        details.answer_criteria_levels,
    ):
        detail_df = query(spark, hostile_dir).withColumnRenamed("label", "level_label")
        details_by_key = {
            plain.leaf_key(row): row
            for row in collect_rows(detail_df)
            if row.pop("source", None) != "survey"
        }
        value_columns = [
            name for name in detail_df.columns if name not in ("source", *LEAF_KEY)
        ]
        matched = [
            record for record in records if plain.leaf_key(record) in details_by_key
        ]
        assert matched
        assert_same_rows(
            [
                {name: record[name] for name in (*LEAF_KEY, *value_columns)}
                for record in matched
            ],
            [details_by_key[plain.leaf_key(record)] for record in matched],
        )


def test_batch_filtered_lookups_produce_same_context_as_full_lookups(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    batch_df = tables.observations().filter("month(created_at) = 5")
    full_lookups = Lookups(tables, "observation")
    batch_lookups = BatchLookups(tables, "observation", batch_df, narrow_above_bytes=0)
    for name in ("profiles", "user_roles", "entities", "record_names"):
        assert (
            0
            < getattr(batch_lookups, name).count()
            < getattr(full_lookups, name).count()
        )
    assert_same_rows(
        *(
            collect_rows(observation_context_by_role(batch_df, lookups, SiteSettings()))
            for lookups in (batch_lookups, full_lookups)
        )
    )


def test_answer_message_encoding_round_trips(spark, data_dir):
    rows = collect_rows(answer_message_encoding(spark, data_dir))
    assert all("\n" not in row["message"] for row in rows)
    expected = {}
    for survey in read_rows(data_dir, "survey_submissions"):
        for position, leaf in plain.iter_leaf_answers(survey):
            value = plain.parse_json(leaf.get("value"))
            label = ((leaf.get("payload") or {}).get("labels") or [""])[0]
            expected[survey["submission_id"], position] = {
                "surveySubmissionId": survey["submission_id"],
                "questionId": leaf.get("qid"),
                "programId": survey["program_id"],
                "remarks": leaf.get("remarks"),
                "questionAnswer": None if value is plain.INVALID_JSON else value,
                "instanceId": position[1] or "",
                "isAPrivateProgram": bool(survey["is_a_private_program"]),
                "questionResponseLabel": label,
                **(
                    {"questionResponseLabel_number": label}
                    if leaf.get("response_type") == "number"
                    else {}
                ),
            }
    assert len(rows) == len(expected)
    for row in rows:
        assert json.dumps(json.loads(row["message"]), sort_keys=True) == json.dumps(
            expected[plain.leaf_key(row)], sort_keys=True
        )
