"""Generate synthetic edge-case test tables with valid keys and otherwise random data.

Any non-key field, array or array element may be null. Values are drawn from small pools so that
ties, duplicates and dangling foreign keys are common. Some JSON is deliberately malformed.
"""

import json
import math
import random
from datetime import timedelta

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StructType,
    TimestampType,
)

from chalkline.sources.schemas import table_schema
from tests.support.tables import utc

TEXTS = [
    "",
    " ",
    "Reading",
    " reading ",
    "Élan",
    "ಕನ್ನಡ 👍",
    'say "hi"',
    "two\nlines",
    "a,b",
    "null",
]
VALUES = [
    *map(
        json.dumps,
        [
            "R1",
            "R1",
            "R2",
            "r1",
            "1",
            1,
            1,
            2,
            -3,
            2.5,
            "12",
            "1,200",
            True,
            None,
            "",
            "",
        ],
    ),
    *map(
        json.dumps,
        [
            "  ",
            "Yes",
            " yes ",
            'a "b"\né',
            [],
            ["R1", "R2"],
            ["R1", "R1", None],
            [1, "2"],
        ],
    ),
    *[
        '{"R1":1}',
        '["R1"',
        "R1",
        "",
        '"R1" x',
        "1234567890123456",
        '[["R1"],{"a":"R2"}]',
    ],
]
LOCATIONS = [
    *[
        "18.25,77.5",
        "18.25,77.5",
        " 18.2515 , 77.5 ",
        "18.2519,77.5",
        "18.2533,77.5",
        "-18.25,-102.5",
    ],
    *[
        "90,0",
        "89.9995,120",
        "0,179.9995",
        "0,-179.9995",
        "",
        "NA",
        "18.25;77.5",
        "91,0",
        "1e1,2",
    ],
]
TELEMETRY = [
    '[{"state_name":"A","school_externalId":"7","hub_name":"H"}]',
    '[{"state_name":"A"},{"state_name":"A"}]',
    '[{"state_name":null,"school_id":12,"State_name":true,"entity_id":"x"},3,null,"{}",{}]',
    *[
        '{"state_name":"A"}',
        "[]",
        '[{"state_name":"A"},{"state_',
        '[{"state_name":"B"}] x',
    ],
]
DAYS = [
    "2024-01-01",
    "2024-03-10",
    "2024-04-01",
    "2024-06-30",
    "2024-07-01",
    "2024-10-01",
    "2025-01-01",
]
OFFSETS = [0, 0, -1e-6, 1e-6, 0.12, 1800, 1800.000001, 3600, 9000, 86400, 90 * 86400]
PLACE_TYPES = [
    "state",
    "district",
    "district",
    "block",
    "cluster",
    "school",
    "school",
    "zone",
    "hub",
    "",
]
RESPONSE_TYPES = [
    "text",
    "radio",
    "radio",
    "multiselect",
    "slider",
    "number",
    "date",
    "matrix",
    "RADIO",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


def _ids(prefix: int, count: int) -> list[str]:
    return [f"{prefix:02x}{i:022x}" for i in range(count)]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.users = _ids(1, 6)
        self.entities = _ids(2, 30)
        self.solutions = _ids(3, 8)
        self.questions = _ids(4, 6)
        self.criteria = _ids(5, 4)
        self.programs = _ids(6, 4)
        self.records = _ids(7, 4)
        self.submissions = _ids(8, 400)
        pools = {
            ("created_by", "user_id"): [*self.users, *self.users[:1] * 3, "nobody"],
            ("entity_id", "entities", "school"): [*self.entities, self.users[0], ""],
            ("solution_id",): [*self.solutions, *self.solutions[:1] * 3, "unknown"],
            ("qid", "question_ids"): [*self.questions, *self.questions, "unknown", ""],
            ("criteria_id",): [*self.criteria, "unknown"],
            ("program_id",): [*self.programs[1:], "unknown", ""],
            ("observation_id", "survey_id", "role_id"): [*self.records, "unknown"],
            ("external_id", "program_external_id"): ["DOM1", "DOM2", "DOM3"],
            ("project_template_id", "task_id", "sub_task_id"): ["t1", "t2", "t3", "t4"],
            ("status",): [
                "completed",
                "completed",
                "Completed",
                "started",
                "inProgress",
            ],
            ("app_name",): [
                "SurveyApp",
                "integratedapp",
                "IntegratedApp",
                "surveyapp",
                " surveyapp",
            ],
            ("response_type",): RESPONSE_TYPES,
            ("value",): VALUES,
            ("gps_location",): LOCATIONS,
            ("entity_type",): PLACE_TYPES,
            ("telemetry_entities",): TELEMETRY,
            ("evidence_method", "code"): ["A", "B"],
            ("score", "level"): ["L1", "L2", ""],
            ("state", "district", "block"): ["North", "north", ""],
            ("source_path",): [
                "a/b.JPG",
                "a.d/b",
                "c.tar.gz",
                "d.",
                "",
                *(f"f{n}.png" for n in range(9)),
            ],
            ("end_date",): [
                "2024-03-05T00:00:00.000Z",
                "2024-11-30",
                "2024-12-01",
                "05/03/2024",
                "2024-02-30",
            ],
            ("solution_kind",): ["observation", "observation", "observation", "survey"],
            ("scoring_system",): ["pointsBasedScoring", "pointsBasedScoring", "manual"],
            ("sections",): [
                '{"B":"b","A":"a"}',
                '{"A":null}',
                '{"B":"b"}',
                "{}",
                '{"A":',
                '["A"]',
            ],
        }
        self.pools = {
            name: pool for field_names, pool in pools.items() for name in field_names
        }

    def tables(self) -> dict[str, list[dict]]:
        choice = self.random.choice
        solutions = self.rows("solutions", self.solutions)
        for solution in solutions:
            solution["themes"] = self.json_text([self.theme(1) for _ in range(3)])
            solution["question_sequence_by_ecm"] = self.json_text(self.question_order())
        questions = self.rows("questions", self.questions)
        for option in (
            option for row in questions for option in row["options"] or [] if option
        ):
            option["value"] = choice(
                ['"R1"', '"R1"', '"R2"', "1", "2", '"1"', '""', None]
            )
        criteria = self.rows("criteria", self.criteria)
        for criterion in criteria[1:]:
            all_questions_evidence = {
                "sections": [{"code": "A", "question_ids": self.questions}]
            }
            criterion["evidences"] = [
                all_questions_evidence,
                *(criterion["evidences"] or []),
            ]
        observations = self.rows("observation_submissions", self.submissions)
        for duplicate in observations[-40:]:
            original = choice(observations[:20])
            duplicate |= {
                name: original[name]
                for name in ("created_by", "solution_id", "entity_id")
            }
            duplicate["answers"] = choice([original, original, duplicate])["answers"]
        projects = self.rows("projects", _ids(9, 150))
        messages = [self.message(3 * i) for i in range(900)]
        return {
            "observation_submissions": observations,
            "survey_submissions": self.rows(
                "survey_submissions", self.submissions[-300:]
            ),
            "submission_messages": messages + self.random.choices(messages, k=25),
            "projects": projects + self.random.choices(projects, k=15),
            "user_profiles": self.rows("user_profiles", self.users),
            "user_roles": self.rows("user_roles", self.users[:4] * 3),
            "entities": self.rows("entities", self.entities),
            "named_records": [
                {
                    "record_id": id_,
                    "collection": collection,
                    "name": choice(["One", "Two", None]),
                }
                for collection in ("observations", "surveys", "roles")
                for id_ in self.random.sample(self.records, 3)
            ],
            "solutions": solutions,
            "questions": questions,
            "criteria": criteria,
            "programs": self.rows("programs", self.programs),
        }

    def rows(self, table: str, ids: list[str]) -> list[dict]:
        key_field, *fields = table_schema(table)
        return [
            {
                key_field.name: id_,
                **{f.name: self.value(f.name, f.dataType) for f in fields},
            }
            for id_ in ids
        ]

    def value(self, name: str, data_type: DataType) -> object:
        choice = self.random.choice
        if self.random.random() < 0.06:
            return None
        match data_type:
            case StructType():
                return {
                    field.name: self.value(field.name, field.dataType)
                    for field in data_type
                }
            case ArrayType():
                max_length = {"answers": 9, "related_entities": 6}.get(name, 3)
                return [
                    self.value(name, data_type.elementType)
                    for _ in range(self.random.randint(0, max_length))
                ]
            case BooleanType():
                return self.random.random() < (0.2 if name == "is_deleted" else 0.6)
            case DoubleType():
                return choice(
                    [
                        0.0,
                        -0.0,
                        0.1,
                        2.5,
                        50.0,
                        50.0,
                        75.0,
                        100.0,
                        120.0,
                        math.nan,
                        -math.inf,
                    ]
                )
            case IntegerType():
                return self.random.randint(1, 3)
            case TimestampType():
                return self.instant()
        return choice(self.pools.get(name, TEXTS))

    def instant(self):
        return utc(self.random.choice(DAYS)) + timedelta(
            seconds=self.random.choice(OFFSETS)
        )

    def json_text(self, value: object) -> str | None:
        text = json.dumps(value)
        return self.random.choice([text] * 8 + [text[:-3], None])

    def theme(self, depth: int) -> dict:
        choice = self.random.choice
        node = {
            "name": choice([*TEXTS, None]),
            "type": "theme",
            "externalId": choice(self.pools["external_id"]),
        }
        if self.random.random() < 0.3:
            node |= {"type": "criteria", "externalId": choice([*self.criteria, None])}
        if self.random.random() < 0.7:
            node["criteria"] = [
                choice([{"criteriaId": id_} for id_ in self.criteria] + [{}, None])
                for _ in "ab"
            ]
        if depth < 5 and self.random.random() < 0.6:
            node["children"] = [
                self.theme(depth + 1) for _ in range(self.random.randint(0, 2))
            ]
        return node

    def question_order(self) -> dict:
        ids = [*self.pools["external_id"], None, 3]
        return {
            method: {code: self.random.choices(ids, k=4) for code in "BA"}
            for method in "AB"
        }

    def message(self, message_id: int) -> dict:
        id_ = self.random.choice(self.submissions)
        valid_body = json.dumps({"_id": id_})
        bodies = [
            *[valid_body] * 20,
            *[
                f' {{"device": {{"_id": "x"}},\n"_id" : "{id_}"}} ',
                f'{{"device": {valid_body}}}',
            ],
            *[
                None,
                "",
                valid_body[:-1],
                f"{valid_body} x",
                f"[{valid_body}]",
                valid_body.replace('"', "'"),
            ],
            *[
                '{"_id": 7}',
                '{"_id": ""}',
                '{"_id": null}',
                json.dumps({"_id": f"{id_}\n"}),
            ],
        ]
        return {
            "message_id": message_id,
            "topic": self.random.choice(
                ["observation"] * 6 + ["survey"] * 5 + ["Survey"]
            ),
            "sent_at": self.instant(),
            "body": self.random.choice(bodies),
        }
