"""Tests for form quality metrics and plausibility checks on small, hand-computed cases."""

from datetime import timedelta

import pytest

from chalkline.audits.plausibility import numeric_answer_outliers, rushed_submissions
from chalkline.reports.forms import observer_agreement, question_discrimination
from tests.support.tables import make_answer, utc

START = utc("2024-05-01")


@pytest.fixture
def visits(make_tables):
    def write_submissions(*rows):
        defaults = {"solution_id": "f", "created_at": START, "completed_date": START}
        submissions = [
            {"submission_id": f"s{n}", **defaults, **row} for n, row in enumerate(rows)
        ]
        return make_tables(observation_submissions=submissions)

    return write_submissions


def test_agreement_deduplicates_observers_and_corrects_for_chance(spark, visits):
    ratings = [
        ("a", "first", "overtaken"),
        ("a", "first", "yes"),
        ("a", "second", "yes"),
        ("a", "skipper", ""),
        ("b", "first", "no"),
        ("b", "second", "no"),
        ("c", "first", "yes"),
        ("c", "second", "no"),
        ("seen once", "first", "yes"),
    ]
    data_dir = visits(
        *(
            {
                "entity_id": entity,
                "created_by": user,
                "answers": [make_answer("q", value)],
            }
            for entity, user, value in ratings
        )
    )
    (row,) = observer_agreement(spark, data_dir).collect()
    assert (row.entities, row.ratings) == (3, 6)
    assert (row.agreement, row.alpha) == pytest.approx((2 / 3, 4 / 9))


def test_inversely_correlated_question_has_negative_discrimination(spark, visits):
    def make_scored_answers(ability):
        points = {"telling": 2.0 * ability, "inverted": 2.0 - ability, "constant": 1.0}
        return [
            make_answer(qid, "x", score_achieved=score, max_score=4.0)
            for qid, score in points.items()
        ]

    data_dir = visits(
        *({"answers": make_scored_answers(ability)} for ability in range(3))
    )
    actual = {
        row.question_id: row
        for row in question_discrimination(spark, data_dir).collect()
    }
    assert actual["inverted"].discrimination == pytest.approx(-1)
    assert (actual["constant"].ease, actual["constant"].discrimination) == (0.25, None)


def test_only_values_outside_iqr_fences_are_outliers(spark, visits):
    values = [-20, 10, 10, 15, 15, 20, 20, 50, "51", "1,200", None]
    data_dir = visits(
        {"answers": [make_answer("q", value, "number") for value in values]}
    )
    (row,) = numeric_answer_outliers(spark, data_dir).collect()
    assert (row.value, row.lower_quartile, row.upper_quartile) == (51, 10, 20)


def test_rushed_submissions_uses_time_per_answer_and_ignores_negative_durations(
    spark, visits
):
    def make_row(duration_seconds, answer_count):
        completed_at = START + timedelta(seconds=duration_seconds)
        return {
            "completed_date": completed_at,
            "answers": [make_answer("q", 1)] * answer_count,
        }

    data_dir = visits(
        make_row(100, 10),
        make_row(100, 1),
        make_row(200, 2),
        make_row(-5, 1),
        make_row(1, 0),
    )
    (row,) = rushed_submissions(spark, data_dir).collect()
    assert (
        row.submission_id,
        row.seconds_per_answer,
        row.usual_seconds_per_answer,
    ) == (
        "s0",
        10,
        100,
    )
