"""Tests for project reports against hand-calculated results."""

from datetime import date

from chalkline.reports import projects as reports
from chalkline.reports.effects import improvement_project_effect
from tests.support.by_hand import files, project, rating, visit


def test_progress_counts_latest_task_version_unless_deleted(result_of):
    children = [
        {"sub_task_id": "x"},
        {"sub_task_id": "x", "status": "completed"},
        {"sub_task_id": "y", "is_deleted": True},
        {"status": "completed"},
    ]
    tasks = [
        {"task_id": "gone", "status": "completed", "attachments": files("old")},
        {"task_id": "gone", "is_deleted": True},
        {
            "task_id": "a",
            "status": "completed",
            "attachments": files("p", None),
            "children": children,
        },
        {"task_id": "b", "status": "Completed", "attachments": files("p", "q")},
        {"status": "completed"},
    ]
    with_tasks = project(project_id="busy", tasks=tasks)
    assert result_of(
        reports.project_task_progress,
        "project_id tasks tasks_completed sub_tasks sub_tasks_completed evidence_files progress",
        projects=[
            with_tasks,
            with_tasks,
            project(project_id="idle"),
            project(is_deleted=True),
        ],
    ) == [("busy", 2, 1, 1, 1, 2, 0.5), ("idle", 0, 0, 0, 0, 0, None)]


def test_status_is_case_sensitive_and_null_district_becomes_empty_string(result_of):
    done = project(
        status="completed", tasks=[{"is_deleted": True, "attachments": files("p")}]
    )
    projects = [
        *[
            done,
            done,
            project(status="Completed"),
            project(tasks=[{"attachments": files(None)}]),
        ],
        project(status="started", user_id="v", program_id="", project_template_id="t"),
        *[
            project(status="inProgress"),
            project(user_id="stranger"),
            project(is_deleted=True),
        ],
    ]
    assert (
        result_of(
            reports.project_status_by_district,
            """program_id district projects started in_progress completed other_status owners
        from_library with_evidence completion_rate""",
            projects=projects,
            user_profiles=[{"user_id": "u"}, {"user_id": "v", "district": ""}],
        )
        == [("", "", 5, 1, 1, 1, 2, 2, 1, 1, 0.2)]
    )


def test_top_areas_normalize_names_and_break_ties_by_code_point(result_of):
    def make_project(*areas, **fields):
        return project(categories=[{"name": area} for area in areas], **fields)

    projects = [
        make_project(" Z", "z", "é", "", None, status="completed"),
        make_project("z", "b", "y", " "),
    ]
    assert result_of(
        reports.top_improvement_areas,
        "area_rank area projects completed",
        projects=[*projects, projects[0], make_project("é", is_deleted=True)],
        user_profiles=[{"user_id": "u"}],
    ) == [(1, "z", 2, 1), (2, "b", 1, 0), (3, "y", 1, 0)]


def test_task_is_overdue_from_day_after_valid_due_date(result_of):
    end_dates = [
        "2024-11-30T23:00:00Z",
        "2024-12-01",
        "2024-02-30",
        "05/03/2024",
        "2024-3-5",
        "2024-11-01x",
    ]
    tasks = [
        {"task_id": str(i), "end_date": end_date}
        for i, end_date in enumerate(end_dates)
    ]
    tasks += [{"task_id": "done", "end_date": "2024-01-01", "status": "completed"}]
    assert result_of(
        reports.overdue_project_tasks,
        "task_id due_date days_overdue",
        projects=[project(tasks=tasks), project(tasks=tasks, status="completed")],
    ) == [("0", date(2024, 11, 30), 1), ("5", date(2024, 11, 1), 30)]


def test_durations_use_fractional_days_and_interpolated_quantiles(result_of):
    ends = [
        "2024-03-09",
        "2024-03-09T12:00",
        "2024-03-10T12:00",
        "2024-03-19",
        "2024-03-08",
        None,
    ]
    projects = [
        project(status="completed", created_at="2024-03-09", updated_at=end)
        for end in ends
    ]
    assert result_of(
        reports.project_completion_days,
        "program_id project_created_type projects mean_days median_days p90_days",
        projects=[*projects, projects[3]],
    ) == [("", "user created project", 4, 3.0, 1.0, 7.45)]


def test_uptake_counts_from_day_0_to_day_90_inclusive(result_of):
    starts = {
        "day 0": "2024-03-01",
        "day 90": "2024-05-30",
        "early": "2024-02-29T23:59:59.999999",
        "late": "2024-05-30T00:00:00.000001",
    }
    projects = [
        project(project_template_id=name, created_at=start)
        for name, start in starts.items()
    ]
    projects += [
        project(
            project_template_id="day 0", created_at="2024-04-01", status="completed"
        ),
        project(
            project_template_id="day 90", created_at="2024-08-01", status="completed"
        ),
        project(project_template_id="late", created_at="2024-04-01", is_deleted=True),
    ]
    criteria = [rating("L1", *starts, None)]
    assert result_of(
        reports.suggested_project_uptake,
        "project_template_id users_advised users_started users_completed uptake_rate",
        observation_submissions=[
            *(
                visit("2024-03-01", created_by=user, criteria=criteria)
                for user in ("u", "u", "v", None)
            ),
            visit(None, created_by="w", criteria=criteria),
        ],
        projects=projects,
    ) == [
        ("day 0", 2, 1, 1, 0.5),
        ("day 90", 2, 1, 0, 0.5),
        ("early", 2, 0, 0, 0),
        ("late", 2, 0, 0, 0),
    ]


def test_effect_is_attributed_to_project_activity_between_ratings(result_of):
    project_dates = {
        "a": ("2024-03-01", "2024-04-01"),
        "b": ("2024-04-01", "2024-04-01T00:00:01"),
        "c": ("2024-02-29", "2024-03-15"),
        "d": ("2024-03-15", None),
        "e": ("2024-04-02", "2024-03-15"),
    }
    ratings = {
        "2024-03-01": rating("L1", *project_dates, "a", None, score_achieved=1.0),
        "2024-03-10": rating("", score_achieved=9.0),
        "2024-04-01": rating("L2", "c", score_achieved=3.0),
        "2024-05-01": rating("L2", "c", score_achieved=3.0),
        "2024-06-01": rating("L2", score_achieved=float("nan")),
    }
    assert result_of(
        improvement_project_effect,
        "project_template_id uptake cases entities improved mean_before mean_after",
        observation_submissions=[
            visit(day, created_by="u", entity_id="e", criteria=[criterion])
            for day, criterion in ratings.items()
        ],
        projects=[
            project(
                project_template_id=name,
                status="completed",
                created_at=start,
                updated_at=end,
            )
            for name, (start, end) in project_dates.items()
        ],
    ) == [
        ("a", "completed", 1, 1, 1, 1.0, 3.0),
        ("b", "started", 1, 1, 1, 1.0, 3.0),
        ("c", "none", 2, 1, 1, 2.0, 3.0),
        ("d", "started", 1, 1, 1, 1.0, 3.0),
        ("e", "none", 1, 1, 1, 1.0, 3.0),
    ]
