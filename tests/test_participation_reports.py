"""Test the participation reports against hand-computed expected results."""

from datetime import date

from chalkline.plans.exports import activity_feed
from chalkline.reports import participation as reports
from tests.support.by_hand import project, visit
from tests.support.tables import utc

PROFILES = [
    {"user_id": "u", "state": "North", "district": "D", "school": "e"},
    {"user_id": "v", "state": "South", "district": "D", "block": "B", "school": ""},
]
PLACES = [
    ("all", None, None, None),
    ("block", "North", "D", ""),
    ("block", "South", "D", "B"),
    ("district", "North", "D", None),
    ("district", "South", "D", None),
    ("state", "North", None, None),
    ("state", "South", None, None),
]


def test_observation_rollup_sums_submissions_and_counts_distinct_entities(result_of):
    inputs = [
        ("u", "e", None),
        ("u", None, ""),
        ("v", "e", None),
        ("stranger", "x", None),
    ]
    submissions = [
        visit(created_by=user, entity_id=entity, status=status)
        for user, entity, status in inputs
    ]
    totals_by_state = {None: (3, 2, 1), "North": (2, 1, 1), "South": (1, 1, 1)}
    assert result_of(
        reports.observation_status_rollup,
        "level state district block status submissions users entities",
        observation_submissions=submissions,
        user_profiles=PROFILES,
    ) == [(*group_key, "", *totals_by_state[group_key[1]]) for group_key in PLACES]


def test_project_rollup_counts_distinct_non_deleted_projects_and_non_blank_schools(
    result_of,
):
    projects = [project()] * 2 + [
        project(),
        project(user_id="v"),
        project(is_deleted=True),
    ]
    totals_by_state = {None: (3, 2, 1), "North": (2, 1, 1), "South": (1, 1, 0)}
    assert result_of(
        reports.project_status_rollup,
        "level state district block projects users schools",
        projects=projects,
        user_profiles=PROFILES,
    ) == [(*group_key, *totals_by_state[group_key[1]]) for group_key in PLACES]


def test_draft_is_stalled_after_thirty_days_unless_superseded_by_completed_submission(
    result_of,
):
    def make_draft(submission_id, updated_at):
        return visit(
            None,
            submission_id=submission_id,
            created_by="u",
            entity_id=submission_id,
            updated_at=updated_at,
        )

    submissions = [
        *[
            make_draft("idle", "2024-12-01T23:59:59"),
            make_draft("recent", "2024-12-02"),
        ],
        *[
            make_draft("redone", "2024-11-01"),
            visit("2024-11-01", created_by="u", entity_id="redone"),
        ],
        *[
            make_draft("again", "2024-11-01"),
            visit("2024-10-31", created_by="u", entity_id="again"),
        ],
        visit("2024-12-31", created_by="v", entity_id="idle"),
    ]
    stalled_rows = result_of(
        reports.stalled_submissions,
        "submission_id idle_days",
        observation_submissions=submissions,
    )
    assert stalled_rows == [("again", 61), ("idle", 31)]


def test_participation_includes_all_programs_and_counts_users_across_activity_types(
    result_of,
):
    program_project = project(program_id="p", updated_at="2024-07-01")
    assert (
        result_of(
            reports.program_participation,
            """program_id observation_count survey_count project_count user_count users_in_all_kinds
        last_activity""",
            observation_submissions=[
                visit(None, program_id="p", created_by=user)
                for user in ("u", "v", None)
            ],
            survey_submissions=[
                visit(program_id=program, created_by=user)
                for program, user in ("pu", "pv", "xw")
            ],
            projects=[
                program_project,
                program_project,
                project(
                    program_id="p",
                    user_id="v",
                    is_deleted=True,
                    updated_at="2024-08-01",
                ),
            ],
            programs=[{"program_id": "p"}, {"program_id": "quiet"}],
        )
        == [("p", 3, 2, 1, 2, 1, utc("2024-07-01")), ("quiet", 0, 0, 0, 0, 0, None)]
    )


def test_daily_progress_fills_date_gaps_and_uses_seven_day_rolling_window(result_of):
    inputs = [
        ("01T00:00", "a"),
        ("01T23:59", None),
        ("07T12:00", "a"),
        ("08T00:00", "b"),
    ]
    submissions = [
        visit(f"2024-05-{time}", program_id="p", entity_id=entity)
        for time, entity in inputs
    ]
    daily_counts = [(2, 2, 2, 1), *[(0, 2, 2, 1)] * 5, (1, 3, 3, 1), (1, 2, 4, 2)]
    assert result_of(
        reports.program_daily_progress,
        "day finished finished_7_days finished_to_date entities_to_date",
        observation_submissions=[*submissions, visit(), visit(None, program_id="p")],
    ) == [
        (date(2024, 5, day), *counts)
        for day, counts in enumerate(daily_counts, start=1)
    ]


def test_cohort_retention_groups_by_calendar_month_and_skips_empty_months(result_of):
    december = date(2023, 12, 1)
    assert result_of(
        reports.user_cohort_retention,
        "cohort_month months_later active_users cohort_size retention",
        observation_submissions=[
            visit(created_by=user, created_at="2023-12-31T23:59") for user in "uuv"
        ],
        survey_submissions=[
            visit(created_by=user, created_at="2024-01-01") for user in ("v", "w", None)
        ],
        projects=[
            project(created_at="2024-03-01", is_deleted=True),
            project(user_id="undated"),
        ],
    ) == [
        (december, 0, 2, 2, 1),
        (december, 1, 1, 2, 0.5),
        (december, 3, 1, 2, 0.5),
        (date(2024, 1, 1), 0, 1, 1, 1),
    ]


def test_activity_feed_distinguishes_missing_profile_from_empty_profile_fields(
    result_of,
):
    completed_project = project(
        status="completed", updated_at="2024-06-01", is_deleted=True
    )
    assert result_of(
        activity_feed,
        "activity_type status finished_at solution_id state_name district_name",
        observation_submissions=[visit(created_by="u", status="draft")],
        survey_submissions=[visit(None, created_by="stranger")],
        projects=[
            completed_project,
            completed_project,
            project(status="Completed", updated_at="2024-06-01"),
        ],
        user_profiles=[{"user_id": "u", "state": "North"}],
    ) == [
        ("observation", "draft", utc("2024-05-01"), "f", "North", ""),
        ("project", "Completed", None, None, "North", ""),
        ("project", "completed", utc("2024-06-01"), None, "North", ""),
        ("survey", None, None, "f", None, None),
    ]
