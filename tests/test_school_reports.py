"""Tests for school reports against hand-calculated results."""

import math
from datetime import date

from chalkline.reports import schools as reports
from tests.support.by_hand import entity, rating, visit

ENTITIES = [
    *(entity(name, district="d") for name in "abcz"),
    entity("x"),
    entity("k", "block", district="d"),
]


def scored(school, score, day="2024-05-01", **fields):
    return visit(day, entity_id=school, points_based_percentage_score=score, **fields)


def make_visit_with_domain_scores(school, day, *scores):
    themes = [{"external_id": "D", "score_achieved": score} for score in scores]
    return visit(day, entity_id=school, themes=themes)


def test_level_distribution_uses_latest_visit_even_if_unrated(result_of):
    visits = [
        visit(entity_id="a", criteria=[rating("L9")]),
        visit(entity_id="a", criteria=[rating("L9"), rating("L1")]),
        visit("2024-06-01", entity_id="z"),
        *(visit(entity_id=name, criteria=[rating("L1")]) for name in "bkxz"),
        visit(entity_id="c", criteria=[rating(None)]),
    ]
    assert result_of(
        reports.criteria_level_distribution,
        "district_id level entities share",
        observation_submissions=visits,
        entities=ENTITIES,
    ) == [("d", "", 1, 0.25), ("d", "L1", 3, 0.75)]


def test_trend_change_is_null_after_missing_quarter(result_of):
    visits = [
        make_visit_with_domain_scores("a", "2024-03-31T23:59:59", 99.0, 10.0),
        make_visit_with_domain_scores("b", "2024-01-01", 20.0),
        make_visit_with_domain_scores("a", "2024-04-01", 40.0),
        make_visit_with_domain_scores("a", "2024-07-01", 50.0, math.nan),
        make_visit_with_domain_scores("a", "2024-10-01", 70.0),
        make_visit_with_domain_scores("x", "2024-10-01", 0.0),
    ]
    assert result_of(
        reports.district_domain_trend,
        "quarter scores mean_score change",
        observation_submissions=visits,
        entities=ENTITIES,
    ) == [
        (date(2024, 1, 1), 2, 15, None),
        (date(2024, 4, 1), 1, 40, 25),
        (date(2024, 10, 1), 1, 70, None),
    ]


def test_score_change_compares_first_to_latest_and_ties_are_not_increases(result_of):
    visits = [
        scored("a", 30.0, "2024-05-01T23:59", submission_id="2"),
        scored("a", 20.0, "2024-05-01T23:59", submission_id="1"),
        scored("a", 30.0, "2024-05-02", submission_id="3"),
        scored("a", 25.0, "2024-05-02T00:01", submission_id="0"),
        *[
            scored("a", math.inf, "2024-06-01"),
            scored("a", 90.0, None),
            scored("b", 50.0),
        ],
    ]
    assert result_of(
        reports.entity_score_change,
        "entity_id submissions first_submission_id latest_submission_id change days_between rises",
        observation_submissions=visits,
    ) == [("a", 4, "1", "0", 5.0, 1, 1)]


def test_tied_schools_share_a_rank_and_leave_a_gap(result_of):
    scores = {"a": 80.0, "b": 80.0, "c": 50.0, "z": 90.0, "x": 99.0, "k": 99.0}
    visits = [
        scored("c", 100.0),
        *map(scored, scores, scores.values()),
        scored("c", math.nan, "2024-06-01"),
    ]
    assert result_of(
        reports.school_rank_in_district,
        "entity_id district_rank peers district_mean",
        observation_submissions=visits,
        entities=ENTITIES,
    ) == [("a", 2, 4, 75), ("b", 2, 4, 75), ("c", 4, 4, 75), ("z", 1, 4, 75)]


def test_report_card_uses_only_latest_visit(result_of):
    earlier_visits = [
        make_visit_with_domain_scores(school, "2024-04-01", 0.0) for school in "abck"
    ]
    later_visits = [
        make_visit_with_domain_scores("a", "2024-05-01", 5.0, 60.0),
        make_visit_with_domain_scores("c", "2024-05-01"),
        make_visit_with_domain_scores("b", None, 9.0),
    ]
    assert result_of(
        reports.school_report_card,
        "entity_id score peers district_mean gap",
        observation_submissions=later_visits + earlier_visits,
        entities=ENTITIES,
    ) == [("a", 60, 2, 30, 30), ("b", 0, 2, 30, -30)]


def test_coverage_at_recent_quarter_boundaries(result_of):
    days = {"a": "2024-09-30T23:59:59", "b": "2024-10-01", "c": "2025-01-01", "z": None}
    visits = [
        visit(day, entity_id=school)
        for school, day in (*days.items(), ("b", "2024-01-01"))
    ]
    assert result_of(
        reports.school_observation_coverage,
        "block_id schools never_observed lapsed recent visits coverage",
        observation_submissions=visits,
        entities=[
            *(entity(school, block="k") for school in days),
            entity("x"),
            entity("k", "block"),
        ],
    ) == [("", 1, 1, 0, 0, 0, 0), ("k", 4, 2, 1, 1, 3, 0.5)]
