import json

import pytest
from py4j.protocol import Py4JJavaError

from chalkline.details.telemetry import (
    entity_telemetry_conform,
    telemetry_key_inventory,
)
from chalkline.plans.backfill import survey_answer_backfill
from chalkline.plans.ingest import (
    import_collection,
    import_documents,
    ingest_entity_pages,
    ingest_projects,
    ingest_user_pages,
)
from chalkline.settings import Settings
from chalkline.sinks.published import Export
from chalkline.sources.json_exports import read_user_pages
from chalkline.sources.tables import Tables
from tests.support.compare import collect_rows
from tests.support.tables import utc

ID = "0123456789abcdef01234567"


@pytest.fixture
def imported(spark, tmp_path):
    def import_document(table, document):
        (tmp_path / f"{table}.json").write_text(json.dumps(document))
        valid_df, malformed_df = import_documents(
            spark, table, f"{tmp_path}/{table}.json", f"{tmp_path}/{table}"
        )
        assert malformed_df.collect() == []
        (row,) = collect_rows(valid_df)
        return row

    return import_document


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    tasks = [{"children": [{}, None], "attachments": [{}]}, None]
    valid_line = json.dumps(
        {
            "project_id": "p",
            "title": 'é "x"\n',
            "updated_at": "2024-03-10T02:30:00.000001",
            "extra": [1],
            "tasks": tasks,
        }
    )
    # Synthetic lines, each malformed in a different way.
    malformed_lines = [
        valid_line[:60],
        f"{valid_line} x",
        f"[{valid_line}]",
        "null",
        '{"project_id": "p", "tasks": 3}',
        "{'project_id': 'p'}",
    ]
    (tmp_path / "lines.json").write_text("\n".join([valid_line, "", *malformed_lines]))

    rows = collect_rows(
        ingest_projects(spark, f"{tmp_path}/lines.json", f"{tmp_path}/landing")
    )

    assert [tuple(row.values()) for row in rows] == [
        ("p", 'é "x"\n', None, utc("2024-03-10T02:30:00.000001"), 2, 2, 1)
    ]
    quarantine_df = (
        Export(spark, f"{tmp_path}/landing").read().filter("part = 'quarantine'")
    )
    assert sorted(row.damaged_line for row in quarantine_df.collect()) == sorted(
        malformed_lines
    )


def test_search_pages_are_flattened(spark, tmp_path):
    def make_page(*users):
        return json.dumps(
            {
                "took": 3,
                "hits": {"hits": [{"_source": {"data": user}} for user in users]},
            }
        )

    roles = [{"roleId": "r", "code": "HM", "entities": ["e", "e"]}, {"roleId": "other"}]
    (tmp_path / "1.json").write_text(
        make_page({"userId": "u", "roles": roles}, {"userId": "no roles"})
    )
    (tmp_path / "2.json").write_text(make_page())
    role_names_df = spark.sql("SELECT 'r' AS record_id, 'Head' AS name")
    assert sorted(
        map(tuple, ingest_user_pages(spark, str(tmp_path), role_names_df).collect()),
        key=str,
    ) == [
        ("u", "other", None, None, None),
        *[("u", "r", "HM", "e", "Head")] * 2,
    ]

    # Simulate a truncated page.
    (tmp_path / "3.json").write_text(make_page({"userId": "lost"})[:-5])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_user_pages(spark, str(tmp_path)).collect()


def test_observation_export_is_mapped_to_table_schema(imported):
    nested_answer = {"qid": "z", "responseType": "number", "value": 3}
    row = imported(
        "observation_submissions",
        {
            "_id": {"$oid": ID},
            "submissionNumber": {"$numberInt": "2"},
            "isAPrivateProgram": True,
            "pointsBasedMaxScore": 12.5,
            "createdAt": {"$date": {"$numberLong": "1709251200123"}},
            "updatedAt": {"$date": 1709251200000},
            "completedDate": {"$date": "2024-03-10T02:30:00.120Z"},
            "appInformation": {"appName": "App"},
            "answers": {
                "y": {
                    "qid": "y",
                    "responseType": "radio",
                    "value": "3",
                    "payload": {"labels": [3, "é"]},
                },
                "m": {
                    "qid": "m",
                    "responseType": "matrix",
                    "value": [
                        {"z": nested_answer, "a": {"qid": "a", "value": ["R1", 2]}},
                        {},
                    ],
                },
            },
            "criteria": [
                {
                    "_id": {"$oid": ID},
                    "rubric": {"levels": {"L2": {"level": "L2", "label": "Good"}}},
                    "improvement-projects": [{"_id": "t"}],
                }
            ],
        },
    )
    expected = {
        "submission_id": ID,
        "submission_number": 2,
        "is_a_private_program": True,
        "points_based_max_score": 12.5,
        "created_at": utc("2024-03-01T00:00:00.123"),
        "updated_at": utc("2024-03-01"),
        "completed_date": utc("2024-03-10T02:30:00.120"),
        "app_information": {"app_name": "App"},
        "entity_information": None,
    }
    assert {column: row[column] for column in expected} == expected
    radio_answer, matrix_answer = row["answers"]
    assert (
        radio_answer["value"],
        radio_answer["payload"]["labels"],
        radio_answer["instances"],
    ) == (
        '"3"',
        ["3", "é"],
        None,
    )
    assert matrix_answer["value"] is None
    assert [
        [(answer["qid"], answer["value"]) for answer in instance]
        for instance in matrix_answer["instances"]
    ] == [
        [("z", "3"), ("a", '["R1",2]')],
        [],
    ]
    (criterion,) = row["criteria"]
    assert (criterion["criteria_id"], criterion["rubric_levels"]) == (
        ID,
        [{"level": "L2", "label": "Good"}],
    )
    assert criterion["improvement_projects"][0]["project_template_id"] == "t"


def test_form_and_profile_exports_are_mapped_to_table_schemas(imported):
    solution = imported(
        "solutions",
        {
            "_id": "s",
            "type": "survey",
            "sections": {"B": "b", "A": "a"},
            "themes": [{"criteria": [{"criteriaId": {"$oid": ID}}]}],
        },
    )
    assert (solution["solution_kind"], solution["sections"]) == (
        "survey",
        '{"B":"b","A":"a"}',
    )
    assert json.loads(solution["themes"]) == [{"criteria": [{"criteriaId": ID}]}]

    criterion = imported(
        "criteria",
        {
            "_id": "c",
            "evidences": [
                {"sections": [{"code": "S", "questions": [{"_id": {"$oid": ID}}]}]}
            ],
        },
    )
    assert criterion["evidences"] == [
        {"sections": [{"code": "S", "question_ids": [ID]}]}
    ]

    question = imported(
        "questions", {"_id": "q", "options": [{"value": 1}, {"value": "1"}]}
    )
    assert [option["value"] for option in question["options"]] == ["1", '"1"']

    profile = imported(
        "user_profiles", {"userId": "u", "schooludisecode": "007", "rootorgid": "o"}
    )
    assert (
        profile["user_id"],
        profile["school_udise_code"],
        profile["root_org_id"],
    ) == (
        "u",
        "007",
        "o",
    )


def test_answer_backfill_handles_extended_json_and_decimal_values(
    spark, make_tables, tmp_path
):
    cases = [
        ("choice", '{"$numberInt": "3"}', ["3"]),
        ("choice", '{"$numberLong": "2"}', ["2"]),
        ("choice", '[{"$numberInt": "1"}, 3, "2"]', ["1", "3"]),
        ("choice", "2.0", []),
        ("choice", '{"$numberDouble": "2.0"}', []),
        ("free", "2.50", ["2.50"]),
        ("free", '[1e3, {"$numberDouble": "NaN"}]', ['[1e3,"NaN"]']),
        ("free", '{"$date": "2024-03-05T00:00:00.000Z"}', ["2024-03-05T00:00:00.000Z"]),
        (
            "free",
            '{"$date": {"$numberLong": "1709251200000"}}',
            ["2024-03-01T00:00:00Z"],
        ),
        ("free", json.dumps('2.0 {"$numberInt":"3"}'), ['2.0 {"$numberInt":"3"}']),
    ]
    common_fields = '"responseType": "radio", "remarks": "", "fileName": [], "payload": {"labels": [1]}'
    answers = (
        f'"{n}": {{"qid": "{question}", "value": {value}, {common_fields}}}'
        for n, (question, value, _) in enumerate(cases)
    )
    line = f'{{"_id": "s", "createdBy": "u", "answers": {{{", ".join(answers)}}}}}'
    (tmp_path / "export.json").write_text(line)
    options = [{"value": value} for value in "123"]
    tables_dir = make_tables(
        questions=[
            {"question_id": "free"},
            {"question_id": "choice", "options": options},
        ],
        user_profiles=[{"user_id": "u"}],
    )
    settings = Settings(tables_dir, f"{tmp_path}/out")
    import_collection(spark, settings, "survey_submissions", f"{tmp_path}/export.json")

    records = (
        survey_answer_backfill(spark, tables_dir)
        .select("answer_no", "question_answer")
        .collect()
    )
    assert sorted(records) == [
        (n, text) for n, case in enumerate(cases, 1) for text in case[2]
    ]


def test_raw_telemetry_is_preserved_across_entity_imports(spark, make_tables, tmp_path):
    def import_lines(collection, *lines, merge=False):
        (tmp_path / collection).write_text("\n".join(lines))
        import_collection(
            spark, settings, collection, str(tmp_path / collection), merge
        )

    def make_search_hit(entity_id, telemetry_json):
        return f'{{"_source":{{"data":{{"_id":"{entity_id}","telemetry_entities":[{telemetry_json}]}}}}}}'

    tables_dir = make_tables()
    settings = Settings(tables_dir, f"{tmp_path}/out")
    hits = (
        make_search_hit(
            "a", '{"school_id": 1.50, "block_name": 1e3, "state_name": ["x", "y"]}'
        ),
        make_search_hit("b", '{"school_id": 1.50}'),
    )
    import_lines("entity_pages", f'{{"hits": {{"hits": [{", ".join(hits)}]}}}}')
    import_lines("entities", '{"_id": "a"}', '{"_id": "b"}')
    import_lines("entities", '{"_id": "a", "entityType": "school"}', merge=True)

    assert (
        Tables(spark, tables_dir)
        .read("entities")
        .filter("entity_type = 'school'")
        .count()
        == 1
    )
    ingested_df = ingest_entity_pages(spark, f"{tmp_path}/entity_pages")
    for telemetry_df in (ingested_df, entity_telemetry_conform(spark, tables_dir)):
        locations_df = telemetry_df.orderBy("entity_id").select(
            "school_id", "block_name", "state_name"
        )
        assert locations_df.collect() == [
            ("1.50", "1e3", '["x", "y"]'),
            ("1.50", None, None),
        ]
    key_stats = (
        telemetry_key_inventory(spark, tables_dir)
        .filter("key_name = 'school_id'")
        .first()
    )
    assert (key_stats.entity_count, key_stats.distinct_values) == (2, 1)
