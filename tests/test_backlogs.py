"""Tests for backlog micro-batches that are split into multiple chunks."""

from collections import Counter
from contextlib import contextmanager
from threading import Barrier

import pytest
from pyspark.errors import StreamingQueryException

from chalkline.settings import Settings, StreamSettings
from chalkline.streaming import workers
from chalkline.streaming.announcements import deliveries
from tests.support.tables import make_submission_message, make_answer, utc

GROWING_TABLES = (
    "_submissions",
    "user_profiles",
    "user_roles",
    "entities",
    "named_records",
)
REFERENCED_IDS = ["a", "a", "a", "a", "b", "c", "unknown"]


@pytest.fixture
def backlog(make_tables, tmp_path):
    answers = [
        make_answer("q", 1, criteria_id="c", file_name=[{"name": "a"}]),
        make_answer("gone", 1),
    ]
    common_fields = {
        "created_by": "u",
        "solution_id": "s",
        "completed_date": utc("2024-03-05"),
    }
    submissions = [
        {"submission_id": id_, "answers": answers, **common_fields} for id_ in "abcd"
    ]
    data_dir = make_tables(
        observation_submissions=submissions,
        survey_submissions=submissions,
        submission_messages=[
            make_submission_message(message_id, topic, id_)
            for topic in ("observation", "survey")
            for message_id, id_ in enumerate(REFERENCED_IDS)
        ],
        solutions=[{"solution_id": "s"}],
        questions=[{"question_id": "q"}],
        criteria=[
            {"criteria_id": "c", "evidences": [{"sections": [{"question_ids": ["q"]}]}]}
        ],
        user_profiles=[{"user_id": "u"}],
    )
    return Settings(
        data_dir, f"{tmp_path}/out", stream=StreamSettings(max_messages_per_batch=3)
    )


def run_and_assert_no_rescans(worker):
    def record_input_files(*args):
        *inputs, write = args
        original_report(
            *inputs, lambda df: (files.append(" ".join(df.inputFiles())), write(df))
        )

    files, original_report, worker.report = [], worker.report, record_input_files
    worker.run()
    assert len(files) == 3
    assert not any(
        f"{table}.parquet" in paths for paths in files for table in GROWING_TABLES
    )
    records = worker.records("message_id bigint, submission_id string").collect()
    assert sorted(map(tuple, records)) == [*enumerate(REFERENCED_IDS[:-1])]
    assert Counter(row.outcome for row in worker.ledger.read().collect()) == {
        "ok": 6,
        "bad_id": 1,
    }
    return worker


def test_answer_backlog_chunks_do_not_rescan_growing_tables(spark, backlog):
    worker = run_and_assert_no_rescans(workers.ObservationAnswers(spark, backlog))
    assert sorted(row.submission_id for row in worker.rejects().collect()) == [
        "a",
        "b",
        "c",
    ]


@pytest.mark.parametrize(
    "kind", [workers.ObservationEvidence, workers.SurveyAnswers, workers.SurveyEvidence]
)
def test_worker_reports_backlog_counts_without_rescans(spark, backlog, kind):
    summary_df = run_and_assert_no_rescans(kind(spark, backlog)).account()
    assert tuple(summary_df.first()) == (kind.topic, kind.kind, 7, 6, 3)


def add_pre_write_hook(worker, hook):
    @contextmanager
    def in_parts_with_hook(*args, **kwargs):
        with original_in_parts(*args, **kwargs) as write_chunk:
            yield lambda df: (hook(), write_chunk(df))

    original_in_parts, worker.sink.in_parts = worker.sink.in_parts, in_parts_with_hook
    return worker


def test_backlog_chunks_are_written_concurrently(spark, backlog):
    barrier = Barrier(3, timeout=120)
    worker = add_pre_write_hook(
        workers.SurveyEvidence(spark, backlog), barrier.wait
    ).run()
    records = worker.records("message_id bigint, submission_id string").collect()
    assert sorted(map(tuple, records)) == [*enumerate(REFERENCED_IDS[:-1])]


def test_backlog_is_not_committed_if_last_chunk_fails(spark, backlog):
    def fail_on_last_write():
        if next(write_counter) == 3:
            raise OSError("disk full")

    write_counter = iter([1, 2, 3])
    worker = add_pre_write_hook(
        workers.SurveyEvidence(spark, backlog), fail_on_last_write
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        worker.run()
    assert not worker.sink.has(0) and not worker.ledger.has(0)


def test_chunk_partition_count_depends_on_message_count(spark, set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    messages_df = spark.range(200).selectExpr(
        "id AS message_id", "string(id) AS submission_id"
    )
    details_df = messages_df.withColumnRenamed("message_id", "detail")
    result_df = deliveries(messages_df, messages_df.select("submission_id"), details_df)
    assert result_df.rdd.getNumPartitions() <= 2
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (str(n), [n], n) for n in range(200)
    )
