import json
import uuid
from pathlib import Path

import pytest

from chalkline import cli, workspace
from chalkline.catalog import get_all_queries
from chalkline.session import LARGE_STATE_CONF
from chalkline.settings import Settings
from chalkline.sinks.published import Export
from chalkline.sources.tables import Tables
from chalkline.streaming.traffic import FirstAnnouncements
from chalkline.streaming.workers import SurveyEvidence
from tests.support.tables import make_submission_message, write_rows, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch, set_conf, hostile_dir):
    set_conf(LARGE_STATE_CONF)
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args, data_dir=hostile_dir, extra_toml=""):
        path = tmp_path / "settings.toml"
        path.write_text(
            f'data_dir = "{data_dir}"\noutput_dir = "{tmp_path}/out"\n{extra_toml}'
        )
        cli.main([*args, "--settings", str(path)])
        return Settings.from_file(str(path))

    return run_cli


def test_every_query_is_listed_with_a_summary(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_and_stream_job_is_documented():
    docs = "".join(
        page.read_text() for page in Path(__file__).parent.parent.glob("docs/*.md")
    )
    assert [
        name
        for name in (*get_all_queries(), *cli.STREAM_JOBS)
        if f"`{name}`" not in docs
    ] == []


def test_daily_runs_both_jobs_from_one_settings_file(run, tmp_path, capsys):
    run("daily")
    assert "observation_status" in capsys.readouterr().out
    published = {
        path.parent.relative_to(tmp_path / "out").as_posix()
        for path in tmp_path.rglob("manifests")
    }
    assert published == {
        f"{output_type}/{name}"
        for output_type in ("datasets", "exports")
        for name in ("projects", "observation_status")
    }


def test_stream_runs_only_selected_jobs(spark, run, tmp_path):
    settings = run("stream", "--only", "survey_evidence", "first_announcements")
    assert sorted(path.name for path in (tmp_path / "out/streams").iterdir()) == [
        "first_announcements",
        "survey_evidence",
    ]
    assert SurveyEvidence(spark, settings).account().first().rows_written > 0
    assert FirstAnnouncements(spark, settings).read().count() > 0


def test_query_accepts_site_settings_and_options(spark, run, tmp_path):
    run(
        "query",
        "latest_question_evidence",
        "--set",
        "limit=2",
        extra_toml='[site]\nevidence_base_url = "x:"',
    )
    rows = (
        Export(spark, f"{tmp_path}/out/results/latest_question_evidence")
        .read()
        .collect()
    )
    assert {row.file_rank for row in rows} == {1, 2} and all(
        row.url.startswith("x:") for row in rows
    )
    with pytest.raises(SystemExit, match="it takes limit"):
        run("query", "latest_question_evidence", "--set", "top=2")


def test_import_creates_a_table(spark, run, tmp_path, capsys):
    # Synthetic data: the second line is deliberately truncated.
    (tmp_path / "lines.json").write_text(
        json.dumps({"_id": "p", "externalId": "P"}) + '\n{"_id": "q'
    )
    run("import", "programs", f"{tmp_path}/lines.json", data_dir=tmp_path / "data")
    assert "1 documents imported, 1 lines set aside" in capsys.readouterr().out
    assert tuple(Tables(spark, f"{tmp_path}/data").read("programs").first()) == (
        "p",
        "P",
        None,
        None,
    )


@pytest.fixture
def take_in(spark, run, tmp_path):
    def import_documents(collection, documents, *options):
        path = tmp_path / f"{uuid.uuid4().hex}.json"
        path.write_text("\n".join(map(json.dumps, documents)))
        run("import", collection, str(path), *options, data_dir=tmp_path / "data")
        return Tables(spark, f"{tmp_path}/data")

    return import_documents


def test_import_overwrites_or_merges_into_table(take_in, run, tmp_path, capsys):
    def make_survey(id_, user, day=1):
        return {
            "_id": id_,
            "createdBy": user,
            "updatedAt": {"$date": f"2024-05-0{day}T00:00:00Z"},
        }

    def get_creators(tables):
        return dict(
            tables.surveys(answers=["qid"])
            .select("submission_id", "created_by")
            .collect()
        )

    take_in("survey_submissions", [make_survey("gone", "u")])
    overwritten = take_in(
        "survey_submissions",
        [make_survey("a", "u"), make_survey("b", "u"), make_survey(None, "u")],
    )
    assert get_creators(overwritten) == {"a": "u", "b": "u"}
    assert "2 documents imported, 1 lines set aside" in capsys.readouterr().out

    changes = [
        make_survey("b", "latest", 3),
        make_survey("b", "earlier", 2),
        make_survey("c", "u"),
    ]
    merged = take_in("survey_submissions", changes, "--merge")
    assert (
        get_creators(merged) == {"a": "u", "b": "latest", "c": "u"}
        and merged.surveys().count() == 3
    )

    capsys.readouterr()
    run("superseded", f"{tmp_path}/data/survey_submissions")
    (first_load,) = capsys.readouterr().out.splitlines()
    assert "/loads/000001-" in first_load


def test_import_routes_named_records_and_search_pages_to_target_tables(take_in):
    hit = {
        "_source": {
            "data": {"userId": "u", "roles": [{"roleId": "x", "entities": ["e"]}]}
        }
    }
    take_in("roles", [{"_id": "x", "title": "Mentor"}])
    take_in("surveys", [{"_id": "x", "name": "Reading"}])
    tables = take_in("user_pages", [{"hits": {"hits": [hit, hit]}}])
    assert [
        tables.names(collection).first().name for collection in ("roles", "surveys")
    ] == [
        "Mentor",
        "Reading",
    ]
    assert [row.roles[0].entities for row in tables.read("user_roles").collect()] == [
        ["e"],
        ["e"],
    ]


def test_entity_pages_upsert_only_telemetry_into_unversioned_table(take_in, tmp_path):
    entities = [
        {"entity_id": id_, "entity_type": "school", "telemetry_entities": "[]"}
        for id_ in "ab"
    ]
    write_tables(tmp_path / "data", entities=entities)
    hits = [
        {"_source": {"data": {"_id": id_, "telemetry_entities": [{"k": "v"}]}}}
        for id_ in "bc"
    ]
    rows = (
        take_in("entity_pages", [{"hits": {"hits": hits}}]).read("entities").collect()
    )
    assert sorted(
        (row[0], row.entity_type, json.loads(row.telemetry_entities)) for row in rows
    ) == [
        ("a", "school", []),
        ("b", "school", [{"k": "v"}]),
        ("c", None, [{"k": "v"}]),
    ]


def test_late_arriving_submission_can_be_replayed(
    spark, take_in, run, tmp_path, capsys
):
    early_id = "a" * 24
    late_id = "b" * 24
    missing_id = "c" * 24
    data_dir = tmp_path / "data"

    def make_survey(id_):
        return {
            "_id": id_,
            "answers": {"q": {"qid": "q", "fileName": [{"name": "photo.jpg"}]}},
        }

    def publish_and_process(batch_id, *ids):
        messages = [
            make_submission_message(10 * batch_id + n, "survey", id_)
            for n, id_ in enumerate(ids)
        ]
        write_rows(
            data_dir / f"submission_messages.parquet/{batch_id}.parquet",
            "submission_messages",
            messages,
        )
        worker = SurveyEvidence(
            spark, run("stream", "--only", "survey_evidence", data_dir=data_dir)
        )
        return sorted(
            id_ for (id_,) in worker.records("submission_id string").collect()
        )

    def get_replay_ids():
        capsys.readouterr()
        run("replay", "survey_evidence", data_dir=data_dir)
        paths = Path(capsys.readouterr().out.strip()).glob("topic=survey/*.json")
        return [
            json.loads(line)["_id"]
            for path in paths
            for line in path.read_text().splitlines()
        ]

    take_in("questions", [{"_id": "q"}])
    take_in("survey_submissions", [make_survey(early_id)])
    assert publish_and_process(1, early_id, late_id, late_id, missing_id) == [early_id]
    take_in("survey_submissions", [make_survey(late_id)], "--merge")
    assert get_replay_ids() == [late_id]
    assert publish_and_process(2, late_id) == [early_id, late_id]
    assert get_replay_ids() == []


def test_query_cleans_up_only_its_own_temp_tables(spark, run, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    (shared_dir / "of another job").mkdir(parents=True)
    monkeypatch.setattr(workspace, "shared_dir", lambda _spark: str(shared_dir))
    paths_before = set(shared_dir.iterdir())
    run("query", "late_message_report")
    assert set(shared_dir.iterdir()) == paths_before
    assert (
        Export(spark, f"{tmp_path}/out/results/late_message_report").read().count() > 0
    )


@pytest.mark.parametrize(
    "mistake",
    [
        "[site]\nparent_chanel = 'X'",
        "[stream]\nsink = 'kafka'",
        "[stream]\nsource = 'ftp'",
    ],
)
def test_invalid_settings_are_rejected(run, mistake):
    with pytest.raises(SystemExit):
        run("daily", extra_toml=mistake)


def test_example_settings_match_defaults():
    example = Settings.from_file(
        str(Path(__file__).parent.parent / "settings.example.toml")
    )
    assert example == Settings(example.data_dir, example.output_dir)


def test_erasing_users_lists_only_orphaned_files(
    spark, run, make_tables, tmp_path, capsys
):
    def make_files(*paths):
        return [{"source_path": path} for path in paths]

    def erase_users(*user_ids):
        (tmp_path / "users.txt").write_text("\n".join(user_ids))
        run("erase", f"{tmp_path}/users.txt", data_dir=tables.folder)
        return sorted(
            path
            for (path,) in spark.read.parquet(capsys.readouterr().out.strip()).collect()
        )

    matrix_answer = {
        "instances": [[{"file_name": make_files("member")}]],
        "file_name": make_files("shared", ""),
    }
    project = {
        "project_id": "p",
        "user_id": "b",
        "tasks": [{"attachments": make_files("shared", "Own")}],
    }
    data_dir = make_tables(
        observation_submissions=[
            {"submission_id": "o", "created_by": "a", "answers": [matrix_answer]}
        ],
        survey_submissions=[
            {"submission_id": "s", "answers": [{"file_name": make_files("own")}]}
        ],
        projects=[project, project],
        user_profiles=[{"user_id": "a"}, {"user_id": "b"}],
    )
    tables = Tables(spark, data_dir)

    assert erase_users("a", "") == erase_users("a") == ["member"]
    assert tables.observations().count() == 0 and tables.read("projects").count() == 2
    assert tables.imported("user_profiles").manifest()["version"] == 1
    assert (
        erase_users("b") == ["Own", "member", "shared"]
        and tables.surveys().count() == 1
    )
