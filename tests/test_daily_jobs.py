import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from chalkline.plans.daily_run import run_daily_jobs
from chalkline.plans.maintenance import (
    CurrentProjects,
    load_status_days,
    reload_project_days,
)
from chalkline.plans.observation_status import STATUS_JOB, status_place_discovery
from chalkline.plans.project_report import PROJECT_JOB
from chalkline.settings import Settings, SiteSettings
from chalkline.sinks.daily_table import DailyTable, Interval
from chalkline.sources.tables import Tables
from tests.support.tables import utc

OWNER = {"user_id": "u", "state": "North", "user_sub_type": ""}


def project(project_id, updated_at="2024-05-01", **fields):
    return {
        "project_id": project_id,
        "user_id": "u",
        "updated_at": updated_at and utc(updated_at),
        **fields,
    }


def test_rerun_overwrites_dataset_and_export(spark, make_tables, tmp_path):
    task = {"task_id": "t", "attachments": [{"source_path": "a.jpg"}]}
    new_project = project(
        "new", "2024-05-02T23:59:59.999999", status="completed", tasks=[task]
    )
    site = SiteSettings(
        evidence_base_url="https://cdn.example/", parent_channel="STATE"
    )
    for projects in (
        [project("old"), project("undated", None)],
        [new_project, new_project],
    ):
        settings = Settings(
            make_tables(projects=projects, user_profiles=[OWNER]),
            f"{tmp_path}/out",
            site=site,
        )
        result_df = PROJECT_JOB.run(spark, settings)

    assert [row.project_id for row in result_df.collect()] == ["new"]
    part_files = Path(PROJECT_JOB.export(spark, settings).folder()).glob("*.json.gz")
    (exported,) = [
        json.loads(line)
        for path in part_files
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    expected = {
        "createdBy": "u",
        "school_externalId": "",
        "state_name": "North",
        "parent_channel": "STATE",
        "task_evidence": "https://cdn.example/a.jpg",
        "project_updated_date": "2024-05-02T23:59:59.000Z",
        "project_completed_date": "2024-05-02T23:59:59.999999Z",
    }
    assert expected.items() <= exported.items() and "designation" not in exported


def test_backfill_overwrites_only_days_in_interval(spark, make_tables, tmp_path):
    timestamps = {
        "before": "2024-05-01T23:59:59.999999",
        "first": "2024-05-02",
        "last": "2024-05-03T23:59:59",
        "after": "2024-05-04",
    }
    for status, interval in (
        ("old", None),
        ("new", Interval(date(2024, 5, 2), date(2024, 5, 3))),
    ):
        projects = [project(name, ts, status=status) for name, ts in timestamps.items()]
        settings = Settings(
            make_tables(projects=projects, user_profiles=[OWNER]), f"{tmp_path}/out"
        )
        PROJECT_JOB.run(spark, settings, interval)

    export_df = (
        PROJECT_JOB.export(spark, settings)
        .read()
        .select("project_id", "status_of_project")
    )
    assert dict(export_df.collect()) == {
        "before": "old",
        "first": "new",
        "last": "new",
        "after": "old",
    }


def test_updated_document_is_not_duplicated_across_partitions(
    spark, make_tables, tmp_path
):
    def reload_and_collect(updated_at, reloaded_day):
        data_dir = make_tables(
            projects=[
                project("moved", updated_at, status=updated_at),
                project("other"),
            ],
            user_profiles=[OWNER],
        )
        interval = reloaded_day and Interval.from_label(
            f"{reloaded_day}_{reloaded_day}"
        )
        result_df = PROJECT_JOB.run(
            spark, Settings(data_dir, f"{tmp_path}/out"), interval
        )
        return sorted(result_df.select("project_id", "status_of_project").collect())

    reload_and_collect("2024-05-01", None)
    for updated, reloaded in (("05", "05"), ("09", "09"), ("09", "05")):
        actual = reload_and_collect(f"2024-05-{updated}", f"2024-05-{reloaded}")
        assert actual == [("moved", f"2024-05-{updated}"), ("other", None)]


def make_observer_tables(make_tables, telemetry):
    return make_tables(
        observation_submissions=[
            {
                "submission_id": "s",
                "created_by": "u",
                "solution_id": "f",
                "program_id": "p",
            }
        ],
        solutions=[{"solution_id": "f", "solution_kind": "observation"}],
        programs=[{"program_id": "p"}],
        user_profiles=[OWNER],
        user_roles=[{"user_id": "u", "roles": [{"role_id": "r", "entities": ["e"]}]}],
        named_records=[{"record_id": "r", "collection": "roles"}],
        entities=[{"entity_id": "e", "telemetry_entities": json.dumps(telemetry)}],
    )


def test_telemetry_keys_are_discovered_and_exported(spark, make_tables, tmp_path):
    new_fields = {"Zone": "a", "zone": "b", 'a.b "c"': "[1.5]", "completedDate": "x"}
    ignored = {"STATUS": "x", "School_ExternalID": "x", "hub": None}
    data_dir = make_observer_tables(
        make_tables,
        [new_fields | ignored, dict(reversed(new_fields.items())), ignored, {}],
    )
    settings = Settings(
        data_dir, f"{tmp_path}/out", "none", SiteSettings(discover_place_keys=True)
    )
    STATUS_JOB.run(spark, settings)

    part_files = (tmp_path / "out/exports/observation_status/current").glob("part-*")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    base, enriched = sorted(records, key=len)
    assert (
        enriched == base | new_fields
        and base["submission_id"] == "s"
        and not base.keys() & ignored
    )
    discovered = sorted(
        row.new_fields for row in status_place_discovery(spark, data_dir).collect()
    )
    assert discovered == [
        [],
        sorted(f"{key}={value}" for key, value in new_fields.items()),
    ]


def test_extra_telemetry_keys_become_status_columns(spark, make_tables, tmp_path):
    telemetry = [
        {"state_name": "North", "zone_name": zone} for zone in ("East", "West")
    ]
    data_dir = make_observer_tables(make_tables, telemetry)
    site = SiteSettings(extra_place_keys=["zone_name", "hub_name"])
    result_df = STATUS_JOB.run(spark, Settings(data_dir, f"{tmp_path}/out", site=site))
    places = sorted(
        map(tuple, result_df.select("state_name", "zone_name", "hub_name").collect())
    )
    assert places == [("North", "East", None), ("North", "West", None)]


def test_job_failure_is_recorded_and_next_job_still_runs(spark, hostile_dir, tmp_path):
    def fail_build(_documents, _tables, _site):
        raise OSError("projects are unreadable")

    settings = Settings(hostile_dir, str(tmp_path))
    with pytest.raises(ExceptionGroup) as exc_info:
        run_daily_jobs(
            spark, settings, [replace(PROJECT_JOB, build=fail_build), STATUS_JOB]
        )

    assert exc_info.group_contains(OSError)
    assert STATUS_JOB.table(spark, settings).read().count() > 0
    first, second = (
        json.loads(path.read_text())
        for path in sorted((tmp_path / "runs").glob("*.json"))
    )
    assert (first["outcome"], first["error"]) == (
        "failed",
        "OSError: projects are unreadable",
    )
    assert (second["dataset"], second["outcome"]) == ("observation_status", "succeeded")
    assert (
        first["started_at"]
        <= first["ended_at"]
        <= second["started_at"]
        < second["ended_at"]
    )


def test_project_merge_upserts_and_deletes_idempotently(spark, make_tables, tmp_path):
    def make_projects_df(*rows):
        return Tables(spark, make_tables(projects=list(rows))).read("projects")

    target = CurrentProjects(spark, f"{tmp_path}/current")
    target.load(
        make_projects_df(
            *map(project, ["same", "same", "stale", "later", "deleted", "untouched"])
        )
    )
    changes_df = make_projects_df(
        project("same", status="ignored"),
        project("stale", "2024-04-01", status="ignored"),
        project("later", "2024-05-01T00:00:00.000001", status="completed"),
        project("deleted", "2024-01-01", is_deleted=True),
        project("never stored", is_deleted=True),
        *[project("new", status="started")] * 2,
    )
    for _ in range(2):
        target.merge(changes_df)
        assert sorted(
            (row.project_id, row.status, row.last_action)
            for row in target.read().collect()
        ) == [
            ("later", "completed", "updated"),
            ("new", "started", "inserted"),
            ("same", None, "kept"),
            ("stale", None, "kept"),
            ("untouched", None, "kept"),
        ]
        assert target.table.manifest()["version"] == 2


def test_daily_tables_store_each_dated_document_once(spark, make_tables, tmp_path):
    submissions = [
        {"submission_id": f"s{day}", "updated_at": utc(f"2024-05-0{day}")}
        for day in (1, 2)
    ]
    projects = [project("p"), project("p"), project("undated", None)]
    tables = Tables(
        spark,
        make_tables(
            projects=projects,
            observation_submissions=[*submissions, {"submission_id": "s"}],
        ),
    )
    project_table = DailyTable(spark, f"{tmp_path}/p")
    status_table = DailyTable(spark, f"{tmp_path}/s")
    reload_date = date(2024, 5, 2)

    reload_project_days(project_table, tables.read("projects"))
    load_status_days(status_table, tables.observations())
    load_status_days(
        status_table, tables.observations(), Interval(reload_date, reload_date)
    )

    assert list(map(tuple, project_table.read().collect())) == [
        ("p", None, date(2024, 5, 1))
    ]
    assert sorted(
        (row.submission_id, row.load_no)
        for row in status_table.read_with_origin().collect()
    ) == [("s1", 1), ("s2", 2)]
