"""Tests that compare sketch estimates and samples with exact counts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from chalkline.audits.conduct import field_audit_sample
from chalkline.reports.participation import active_users_approx, rolling_entities_approx
from chalkline.reports.questions import frequent_text_answers_approx
from chalkline.reports.schools import score_quantiles_approx
from tests.support.tables import make_answer, read_rows, utc, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write tables with high enough cardinality to put the sketches in estimation mode."""
    rng = random.Random(1)
    submissions = []
    for i in range(60_000):
        timestamp = utc("2024-01-01") + timedelta(hours=rng.randrange(70 * 24))
        submissions.append(
            {
                "submission_id": str(i),
                "solution_id": "f",
                "program_id": rng.choice(["p", None]),
                "created_by": f"u{rng.randrange(30_000)}",
                "entity_id": f"e{rng.randrange(30_000)}",
                "created_at": timestamp,
                "completed_date": timestamp,
                "points_based_percentage_score": rng.expovariate(0.1),
            }
        )
    profiles = [{"user_id": f"u{i}"} for i in range(30_000)]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        observation_submissions=submissions,
        user_profiles=profiles,
    )


@pytest.fixture(params=["crowded_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_users_with_subtotals(spark, folder):
    projects = {row["project_id"]: row for row in read_rows(folder, "projects")}
    documents = [
        *read_rows(folder, "observation_submissions"),
        *read_rows(folder, "survey_submissions"),
        *projects.values(),
    ]
    users_by_group = defaultdict(list)
    for document in documents:
        user = document.get("created_by", document.get("user_id"))
        if user is not None and document["created_at"]:
            for program in (document["program_id"] or "", None):
                for month in (document["created_at"].date().replace(day=1), None):
                    users_by_group[program, month].append(user)

    actual = active_users_approx(spark, folder).collect()

    assert len(actual) == len(users_by_group)
    for program, month, activity_count, estimate in actual:
        assert activity_count == len(users_by_group[program, month])
        assert estimate == pytest.approx(
            len(set(users_by_group[program, month])), rel=0.03
        )


def test_rolling_entities(spark, folder):
    daily_entities = defaultdict(list)
    for row in read_rows(folder, "observation_submissions"):
        if None not in (row["solution_id"], row["entity_id"], row["completed_date"]):
            daily_entities[row["solution_id"], row["completed_date"].date()].append(
                row["entity_id"]
            )

    actual = rolling_entities_approx(spark, folder).collect()

    assert sorted(row[:2] for row in actual) == sorted(daily_entities)
    for solution, day, submission_count, estimate in actual:
        window = [
            entity
            for days_ago in range(30)
            for entity in daily_entities.get((solution, day - timedelta(days_ago)), [])
        ]
        assert submission_count == len(window)
        assert estimate == pytest.approx(len(set(window)), rel=0.03)


def test_score_quantiles_are_within_rank_error_bounds(spark, folder):
    states = {
        row["user_id"]: row["state"] or "" for row in read_rows(folder, "user_profiles")
    }
    groups = defaultdict(list)
    for submission in read_rows(folder, "observation_submissions"):
        score = submission["points_based_percentage_score"]
        is_valid = (
            None not in (score, submission["solution_id"], submission["completed_date"])
            and abs(score) < 1e308
        )
        if is_valid and submission["created_by"] in states:
            groups[submission["solution_id"], states[submission["created_by"]]].append(
                score
            )

    actual = score_quantiles_approx(spark, folder).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(scores)) for key, scores in groups.items()
    )
    for solution, state, size, *estimates in actual:
        scores = groups[solution, state]
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores)
                <= (quantile + 0.002) * size + 1
            )
            assert (
                sum(score <= estimate for score in scores)
                >= (quantile - 0.002) * size - 1
            )


def test_audit_sample_is_stratified_deterministic_and_uniform(spark, make_tables):
    def make_entity(entity_id, *districts):
        return {
            "entity_id": entity_id,
            "related_entities": [
                {"entity_id": d, "entity_type": "district"} for d in districts
            ],
        }

    entities = [
        make_entity("a", "old", "large"),
        {"entity_id": "small", "entity_type": "district"},
        make_entity("lost", "large", None),
    ]
    observed_ids = ["a"] * 200 + ["small"] * 3 + ["lost", "unknown", None]
    submissions = [
        {
            "submission_id": f"{i:03d}",
            "entity_id": entity_id,
            "completed_date": utc("2024-05-01"),
        }
        for i, entity_id in enumerate(observed_ids)
    ] + [{"submission_id": "draft", "entity_id": "small"}]
    data_dir = make_tables(observation_submissions=submissions, entities=entities)

    sample = sorted(field_audit_sample(spark, data_dir).collect())

    assert Counter(row[1:] for row in sample) == {
        ("large", 200, 10.0): 20,
        ("small", 3, 1.0): 3,
    }
    assert len({row.submission_id for row in sample}) == 23
    assert (
        sorted(
            field_audit_sample(
                spark,
                make_tables(
                    observation_submissions=submissions[::-1], entities=entities
                ),
            ).collect()
        )
        == sample
    )
    draws = [
        row
        for seed in range(1, 9)
        for row in field_audit_sample(spark, data_dir, seed=seed).collect()
    ]
    histogram = Counter(
        int(row.submission_id) // 50 for row in draws if row.district_id == "large"
    )
    assert all(25 <= histogram[bucket] <= 55 for bucket in range(4))
    assert len({row.submission_id for row in draws}) > 90


def test_finds_frequent_answers_in_long_tailed_data(spark, make_tables):
    counts = {"often": 6000, "three percent": 1200, "under two percent": 799}
    replies = [
        f" {reply.upper()}" for reply, count in counts.items() for _ in range(count)
    ]
    replies += [f"unique {i}" for i in range(40_000 - len(replies))]
    random.Random(1).shuffle(replies)
    submissions = [
        {
            "submission_id": str(offset),
            "completed_date": utc("2024-05-01"),
            "answers": [
                make_answer("q", reply, "text")
                for reply in (*replies[offset::100], " ", 3)
            ],
        }
        for offset in range(100)
    ]
    data_dir = make_tables(
        observation_submissions=submissions[:30], survey_submissions=submissions[30:]
    )

    rows = frequent_text_answers_approx(spark, data_dir).collect()

    assert sorted(row.reply for row in rows) == ["often", "three percent"]
    assert all(
        row.replies == 40_000 and abs(row.occurrences - counts[row.reply]) <= 400
        for row in rows
    )
