from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chalkline.sinks.batch_folder import BatchFolder
from chalkline.sinks.daily_table import DailyTable, Interval
from chalkline.sinks.keyed_table import KeyedTable
from chalkline.sinks.published import Export
from chalkline.storage import Storage
from chalkline.workspace import shared_dir


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def date_in_may(day):
    return date(2024, 5, day)


@pytest.fixture
def days(spark):
    return lambda **by_id: spark.createDataFrame(
        list(by_id.items()), "id string, updated_day date"
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int")


@pytest.fixture(params=["links", "renames"])
def either_file_system(request, monkeypatch):
    monkeypatch.setattr(Storage, "has_links", request.param == "links")


def test_export_is_replaced_at_stable_path(spark, tmp_path, either_file_system):
    export = Export(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        export.read()
    for version in range(1, 6):
        export.replace(spark.range(version, version + 1), "json")
        assert export.manifest()["version"] == version
        assert collect_sorted_rows(spark.read.json(f"{tmp_path}/current")) == [
            (version,)
        ]
    assert collect_sorted_rows(export.read()) == [(5,)]
    assert collect_sorted_rows(spark.read.json(export.superseded_folders())) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_interrupted_publish_is_recovered_even_if_next_run_fails(
    spark, tmp_path, either_file_system, monkeypatch
):
    def inject_failure(method, target_index):
        def wrapper(storage, *paths):
            if (
                paths[target_index].endswith("current")
                and "loads/000002" in paths[1 - target_index]
            ):
                raise OSError("power cut")
            method(storage, *paths)

        return wrapper

    export = Export(spark, str(tmp_path))
    export.replace(spark.range(1, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Storage, "point", inject_failure(Storage.point, 0))
        patch.setattr(Storage, "commit", inject_failure(Storage.commit, 1))
        export.replace(spark.range(2, 3))
    with pytest.raises(PySparkException):
        export.replace(spark.range(2).filter(F.raise_error("broken").isNull()))
    assert collect_sorted_rows(spark.read.parquet(export.folder())) == [(2,)]


def test_failed_export_preserves_previous_output_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    export = Export(spark, str(tmp_path))
    export.replace(spark.range(2))
    with pytest.raises(PySparkException):
        export.replace(spark.range(2).filter(F.raise_error("broken").isNull()))
    assert collect_sorted_rows(export.read()) == [(0,), (1,)]
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_export_does_not_overwrite_unrelated_file_at_stable_path(spark, tmp_path):
    (tmp_path / "current").write_text("not ours")
    with pytest.raises(FileExistsError):
        Export(spark, str(tmp_path)).replace(spark.range(2))
    assert (tmp_path / "current").read_text() == "not ours"


def test_concurrent_writer_with_stale_manifest_fails(spark, tmp_path, monkeypatch):
    slow_writer = Export(spark, str(tmp_path))
    fast_writer = Export(spark, str(tmp_path))
    stale_manifest = slow_writer.manifest()
    fast_writer.replace(spark.range(1))
    monkeypatch.setattr(slow_writer, "manifest", lambda: stale_manifest)
    with pytest.raises(FileExistsError):
        slow_writer.replace(spark.range(5))
    assert collect_sorted_rows(fast_writer.read()) == [(0,)]


def test_reload_returns_previous_interval_and_replaces_all_rows(spark, tmp_path, days):
    table = DailyTable(spark, str(tmp_path))
    assert table.reload(days(a=date_in_may(1), b=date_in_may(9), undated=None)) is None
    assert table.reload(days(c=date_in_may(5))) == Interval(
        date_in_may(1), date_in_may(9)
    )
    assert collect_sorted_rows(table.read_with_origin()) == [
        ("c", date_in_may(5), 2, "2024-05-01_2024-05-09")
    ]
    table.reload(days())
    assert collect_sorted_rows(table.read()) == [] and table.stored_interval() is None


def test_reload_leaves_table_unchanged_if_commit_fails(
    spark, tmp_path, days, monkeypatch
):
    def fail_commit(*_):
        raise OSError("storage is read-only")

    table = DailyTable(spark, str(tmp_path))
    table.reload(days(old=date_in_may(1)))
    monkeypatch.setattr(Storage, "commit", fail_commit)
    with pytest.raises(OSError):
        table.reload(days(new=date_in_may(2)))
    assert collect_sorted_rows(table.read()) == [("old", date_in_may(1))]


def test_replace_days_overwrites_interval_without_rewriting_other_days(
    spark, tmp_path, days
):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    table = DailyTable(spark, str(tmp_path))
    table.reload(
        days(
            before=date_in_may(1),
            first=date_in_may(2),
            last=date_in_may(4),
            after=date_in_may(5),
            undated=None,
        )
    )
    initial_mtimes = get_mtimes()
    for _ in range(2):
        table.replace_days(
            days(new=date_in_may(2), outside=date_in_may(5)),
            Interval(date_in_may(2), date_in_may(4)),
        )
        assert [row[0] for row in collect_sorted_rows(table.read())] == [
            "after",
            "before",
            "new",
            "undated",
        ]
    assert (
        initial_mtimes.items() <= get_mtimes().items()
        and len(table.manifest()["loads"]) == 2
    )

    table.replace_days(days(), Interval(date_in_may(1), date_in_may(2)))
    assert [row[0] for row in collect_sorted_rows(table.read())] == ["after", "undated"]
    with pytest.raises(ValueError):
        table.replace_days(days(), Interval(date_in_may(2), date_in_may(1)))


@pytest.mark.parametrize("max_loads", [2, 100])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, pairs, max_loads):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_loads)
    table.upsert(pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.upsert(pairs(("a", 3), (None, 2)), deleted_keys=pairs(("b", 0), ("c", 0)))
    table.upsert(pairs(("c", 4), ("d", 1)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 3),
        ("c", 4),
        ("d", 1),
        (None, 2),
    ]
    assert len(table.manifest()["loads"]) <= max_loads

    manifest_before = table.manifest()
    table.upsert(pairs())
    assert table.manifest() == manifest_before


def test_small_upserts_are_compacted_without_rewriting_base_load(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_loads=2)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "0 AS value"))
    (base_load,) = table.manifest()["loads"]
    table.upsert(pairs(("1", 1), ("2", 1)), deleted_keys=pairs(("3", 0)))
    table.upsert(pairs(("1", 2)))

    first_load, _compacted_load = table.manifest()["loads"]
    assert first_load == base_load and table.read().count() == 49_999
    assert collect_sorted_rows(table.read().filter("int(key) < 4")) == [
        ("0", 0),
        ("1", 2),
        ("2", 1),
    ]


def test_replayed_or_failed_batch_appends_no_rows(spark, tmp_path, pairs):
    sink = BatchFolder(spark, str(tmp_path))
    sink.append(pairs(("a", 1)), 0)
    sink.append(pairs(("a", 2)), 0)
    with pytest.raises(PySparkException):
        sink.append(
            pairs(("b", 1), ("b", 0)).selectExpr("key", "int(1 / value) AS value"), 1
        )
    assert collect_sorted_rows(sink.read("key string, value int")) == [("a", 1, 0)]


def session_without_folder(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf={})


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = session_without_folder("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert shared_dir(cluster_session) == "hdfs:///shared"


def test_shared_dir_is_created_for_local_session():
    session = session_without_folder("local[2]")
    assert (
        Path(shared_dir(session)).is_dir()
        and shared_dir(session) == session.sparkContext.folder
    )


def test_multipart_batch_commits_to_shared_partition_directories(spark, tmp_path):
    sink = BatchFolder(spark, str(tmp_path))
    with sink.in_parts(0, partition_by=["kind"]) as write_part:
        for start in (0, 2, 4):
            write_part(
                spark.range(start, start + 2).selectExpr("id", "id DIV 3 AS kind")
            )
        assert not sink.has(0)
    result_df = sink.read("id bigint, kind bigint").select("id", "kind", "batch")
    assert collect_sorted_rows(result_df) == [(i, i // 3, 0) for i in range(6)]
    assert not any((tmp_path / "_staging").iterdir())
