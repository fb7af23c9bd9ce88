import json

from chalkline.details.themes import theme_score_rollup, theme_tree_flatten
from tests.support.tables import utc


def make_criteria_refs(*criteria_ids):
    return [{"criteriaId": criteria_id} for criteria_id in criteria_ids]


THEME_TREE = [
    {
        "name": "Self",
        "type": "criteria",
        "externalId": "c1",
        "criteria": make_criteria_refs("c2"),
    },
    {
        "name": "Teaching",
        "externalId": "D2",
        "criteria": make_criteria_refs("ignored, because the node has children"),
        "children": [
            {
                "name": "Lessons",
                "children": [{"name": "Plan", "type": "criteria", "externalId": "c3"}],
            },
            {"name": "Nothing below"},
            {"name": "Marking", "criteria": make_criteria_refs("c3", None, "c1")},
        ],
    },
]


def test_placements_are_numbered_in_document_order(spark, make_tables):
    data_dir = make_tables(
        solutions=[{"solution_id": "s", "themes": json.dumps(THEME_TREE)}]
    )
    assert sorted(
        tuple(row)[1:] for row in theme_tree_flatten(spark, data_dir).collect()
    ) == [
        (1, "c1", "c1", "Self", "Self", 1),
        (2, "c2", "c1", "Self", "Self", 1),
        (3, "c3", "D2", "Teaching", "Lessons", 2),
        (4, "c3", "D2", "Teaching", "Marking", 2),
        (5, "c1", "D2", "Teaching", "Marking", 2),
    ]


def test_flattens_deep_and_wide_tree(spark, make_tables):
    node = {
        "name": "bottom",
        "criteria": make_criteria_refs(*(f"c{n}" for n in range(12))),
    }
    for _ in range(149):
        node = {"name": "above", "children": [node]}
    data_dir = make_tables(
        solutions=[{"solution_id": "s", "themes": json.dumps([node])}]
    )
    placements = theme_tree_flatten(spark, data_dir).orderBy("placement_no").collect()
    assert [(row.criteria_id, row.parent_depth) for row in placements] == [
        (f"c{n}", 150) for n in range(12)
    ]


def test_rollup_counts_duplicate_criterion_once_per_node(spark, make_tables):
    scores = [("c1", 9.0), ("c3", 4.0), ("c1", 1.0), ("c2", 5.0), ("c2", float("nan"))]
    submission = {
        "submission_id": "a",
        "solution_id": "s",
        "completed_date": utc("2024-05-01"),
        "criteria": [
            {"criteria_id": criteria_id, "score_achieved": score}
            for criteria_id, score in scores
        ],
    }
    data_dir = make_tables(
        solutions=[{"solution_id": "s", "themes": json.dumps(THEME_TREE)}],
        observation_submissions=[submission],
    )
    assert sorted(
        tuple(row)[1:] for row in theme_score_rollup(spark, data_dir).collect()
    ) == [
        ("1", "Self", 1, 1.0),
        ("2", "Teaching", 2, 5.0),
        ("2.1", "Lessons", 1, 4.0),
        ("2.3", "Marking", 2, 5.0),
    ]
