"""Tests for streaming jobs across multiple micro-batches, restarts and failures."""

import json
import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chalkline.expected import build_expected_sql
from chalkline.plans.backfill import export_backfill, survey_answer_backfill
from chalkline.settings import Settings, StreamSettings
from chalkline.sources.tables import CachedTables
from chalkline.sources.topics import from_kafka_records
from chalkline.storage import Storage
from chalkline.streaming import results, traffic, workers
from chalkline.streaming.announcements import deliveries
from chalkline.streaming.current_answers import CurrentAnswers
from chalkline.streaming.organisations import SurveyOrganisations
from chalkline.streaming.runner import run_concurrently
from chalkline.streaming.validation import MessageValidation
from tests.support import plain
from tests.support.broker import register_folder_broker
from tests.support.compare import assert_same_rows, duckdb_rows, collect_rows
from tests.support.tables import (
    make_submission_message,
    make_answer,
    read_rows,
    utc,
    write_rows,
)


class FakeMessageLog:
    """A file-based message log that tests append to one file at a time."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.numbers = count()

    def deliver(self, *messages: dict) -> None:
        write_rows(
            self.folder / "inbox" / f"{next(self.numbers)}.parquet",
            "submission_messages",
            list(messages),
        )

    def settings(self, data_dir: str, **stream) -> Settings:
        stream_settings = StreamSettings(
            source_path=f"{self.folder}/inbox", max_files_per_batch=1, **stream
        )
        return Settings(data_dir, f"{self.folder}/out", stream=stream_settings)


@pytest.fixture
def inbox(spark, tmp_path):
    return FakeMessageLog(tmp_path)


def split_into_shuffled_batches(data_dir):
    messages = read_rows(data_dir, "submission_messages")
    random.Random(1).shuffle(messages)
    return [messages[start::3] for start in range(3)]


def crash_after(job, method):
    """Run the job and fail after the first write by `method`, before Spark commits the batch."""
    original_method = getattr(job, method)

    def write_then_fail(*args):
        original_method(*args)
        raise OSError("power cut")

    setattr(job, method, write_then_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run()


def test_live_tables_are_correct_after_out_of_order_batches_and_crashes(
    spark, hostile_dir, inbox
):
    query_by_job_class = {
        traffic.HourlyCounts: traffic.hourly_message_counts_stream,
        traffic.SyncSessions: traffic.user_sync_sessions_stream,
        traffic.SyncDelays: traffic.sync_delay_stream,
        results.SurveyTally: results.survey_live_tally_stream,
        results.LatestScores: results.entity_latest_score_stream,
    }
    job_classes = [*query_by_job_class, traffic.FirstAnnouncements]
    settings = inbox.settings(hostile_dir)
    first_batch, second_batch, third_batch = split_into_shuffled_batches(hostile_dir)
    for messages, method in ((first_batch, "store"), (second_batch, "handle")):
        inbox.deliver(*messages)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    crash_after,
                    [job_class(spark, settings) for job_class in job_classes],
                    [method] * len(job_classes),
                )
            )
    inbox.deliver(*third_batch, *first_batch[:20])
    run_concurrently([job_class(spark, settings) for job_class in job_classes])

    for job_class, query in query_by_job_class.items():
        assert_same_rows(
            collect_rows(job_class(spark, settings).read()),
            duckdb_rows(build_expected_sql(query), hostile_dir),
        )
    assert_each_submission_once(
        traffic.FirstAnnouncements(spark, settings).read(), hostile_dir
    )


def assert_each_submission_once(deduplicated_df, data_dir):
    valid_messages = {
        (message["topic"], body["_id"], message["message_id"], message["sent_at"])
        for message in read_rows(data_dir, "submission_messages")
        if isinstance(body := plain.parse_json(message["body"]), dict)
        and isinstance(body.get("_id"), str)
        and body["_id"]
    }
    rows = [tuple(row.values()) for row in collect_rows(deduplicated_df)]
    assert set(rows) <= valid_messages
    assert sorted(row[:2] for row in rows) == sorted(
        {row[:2] for row in valid_messages}
    )


def test_dedup_stream_emits_each_submission_once(spark, sample_dir):
    assert_each_submission_once(
        traffic.message_dedup_stream(spark, sample_dir), sample_dir
    )


def test_late_message_merges_two_sessions_in_running_job(spark, make_tables, inbox):
    data_dir = make_tables(
        survey_submissions=[{"submission_id": "s", "created_by": "u"}]
    )
    event_times = ["10:00:00", "11:00:00", "11:30:00.000001", "10:30:00"]
    messages = [
        make_submission_message(message_id, "survey", "s", f"2024-06-01T{event_time}")
        for message_id, event_time in enumerate(event_times)
    ]
    inbox.deliver(*messages[:3])
    job = traffic.SyncSessions(spark, inbox.settings(data_dir, trigger_seconds=0.05))
    queries = job.start()

    def collect_session_sizes():
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
        return [row.messages for row in job.read().orderBy("session_start").collect()]

    try:
        assert collect_session_sizes() == [1, 1, 1]
        inbox.deliver(messages[3])
        assert collect_session_sizes() == [3, 1]
    finally:
        for query in queries:
            query.stop()


def test_worker_output_is_exactly_once_after_crash(spark, hostile_dir, inbox):
    settings = inbox.settings(hostile_dir)
    for messages in split_into_shuffled_batches(hostile_dir):
        inbox.deliver(*messages)
    crash_after(workers.SurveyEvidence(spark, settings), "report")
    crash_after(workers.SurveyEvidence(spark, settings), "handle")
    workers.SurveyEvidence(spark, settings).run()
    worker = workers.SurveyEvidence(spark, settings).run()

    expected_sql = f"SELECT submission_id, file_name FROM ({build_expected_sql(workers.survey_evidence_stream)})"
    assert_same_rows(
        collect_rows(worker.records("submission_id string, file_name string")),
        duckdb_rows(expected_sql, hostile_dir),
    )
    counts_by_batch = dict(worker.ledger.read().groupBy("batch").count().collect())
    topics = [
        message["topic"] for message in read_rows(hostile_dir, "submission_messages")
    ]
    assert sorted(counts_by_batch) == [0, 1, 2]
    assert sum(counts_by_batch.values()) == topics.count("survey")


@pytest.mark.parametrize("consumer_blanks", [False, True])
def test_worker_output_matches_backfill(spark, hostile_dir, inbox, consumer_blanks):
    settings = inbox.settings(hostile_dir, consumer_blanks=consumer_blanks)
    submission_keys = [
        (topic, row["submission_id"])
        for topic in ("observation", "survey")
        for row in read_rows(hostile_dir, f"{topic}_submissions")
    ]
    inbox.deliver(
        *(
            make_submission_message(message_id, *key)
            for message_id, key in enumerate(submission_keys)
        )
    )
    jobs = [worker_class(spark, settings) for worker_class in workers.WORKERS]
    run_concurrently(jobs)

    for worker in jobs:
        streamed = [
            json.loads(row.value)
            for row in worker.sink.read("value string", "text").collect()
        ]
        assert streamed and all(
            message.pop("messageId") is not None for message in streamed
        )
        backfill_df = export_backfill(spark, settings, worker.topic, worker.kind).read()
        assert sorted(map(json.dumps, streamed)) == sorted(
            json.dumps(json.loads(row.value)) for row in backfill_df.collect()
        )


def test_skewed_submission_key_is_distributed_across_partitions(spark):
    messages_df = spark.range(30_000, numPartitions=2).selectExpr(
        "id DIV 2 AS message_id", "string(if(id % 3 = 0, 0, id)) AS submission_id"
    )
    submissions_df = spark.range(30_000).selectExpr("string(id) AS submission_id")
    deliveries_df = deliveries(messages_df, submissions_df).selectExpr(
        "explode(message_ids) AS message_id",
        "submission_id",
        "spark_partition_id() AS task",
    )
    rows = deliveries_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(map(tuple, messages_df.collect()))
    hot_key_counts = Counter(row.task for row in rows if row.submission_id == "0")
    assert (
        len(hot_key_counts) > 1
        and max(hot_key_counts.values()) < 0.75 * hot_key_counts.total()
    )


def test_invalid_messages_and_answers_are_quarantined_with_reason(
    spark, make_tables, inbox
):
    known_id, unknown_id = "a" * 24, "b" * 24
    answers = [
        make_answer("q", "kept"),
        make_answer("gone", "x"),
        make_answer("q", "x", remarks=None),
    ]
    data_dir = make_tables(
        survey_submissions=[
            {"submission_id": known_id, "created_by": "u", "answers": answers}
        ],
        questions=[{"question_id": "q"}],
        user_profiles=[{"user_id": "u"}],
    )
    # Synthetic test case: a truncated message body.
    truncated_message = {
        **make_submission_message(2, "survey", known_id),
        "body": '{"_id": "aaaa',
    }
    inbox.deliver(
        make_submission_message(1, "survey", known_id),
        truncated_message,
        make_submission_message(3, "survey", "short"),
        make_submission_message(4, "survey", unknown_id),
        make_submission_message(5, "other", known_id),
    )
    worker = workers.SurveyAnswers(spark, inbox.settings(data_dir))
    validation_job = MessageValidation(spark, inbox.settings(data_dir))
    run_concurrently([worker, validation_job])

    def collect_quarantined(job):
        return [
            (row.outcome, row.body)
            for row in job.ledger.quarantine().orderBy("message_id").collect()
        ]

    expected = [
        ("malformed", '{"_id": "aaaa'),
        ("bad_id", '{"_id": "short"}'),
        ("unknown_submission", f'{{"_id": "{unknown_id}"}}'),
    ]
    assert collect_quarantined(worker) == expected
    assert collect_quarantined(validation_job) == [
        *expected,
        ("unknown_topic", f'{{"_id": "{known_id}"}}'),
    ]
    assert sorted(
        (row.answer_no, row.reason) for row in worker.rejects().collect()
    ) == [
        (2, "unknown_question"),
        (3, "missing_remarks"),
    ]
    assert [
        row.question_answer
        for row in worker.records("question_answer string").collect()
    ] == ["kept"]


def test_answer_values_round_trip_through_messages_unchanged(spark, make_tables, inbox):
    raw_values = ["2.50", "1e3", "-0", "1" * 30, "true", '["é", 1.0]', '{"a": [1.50]}']
    raw_values += [" 12 ", '[\n"a",\r\n"b"\n]']
    answers = [{**make_answer("q", None), "value": text} for text in raw_values]
    data_dir = make_tables(
        survey_submissions=[
            {"submission_id": "s", "created_by": "ಕನ್ನಡ", "answers": answers}
        ],
        questions=[{"question_id": "q"}],
        user_profiles=[{"user_id": "ಕನ್ನಡ"}],
    )
    inbox.deliver(make_submission_message(1, "survey", "s"))
    worker = workers.SurveyAnswers(spark, inbox.settings(data_dir)).run()
    records = worker.records("answer_no int, question_answer string").collect()
    assert [row.question_answer for row in sorted(records)] == raw_values
    backfill_df = survey_answer_backfill(spark, data_dir).select(
        "answer_no", "question_answer"
    )
    assert sorted(backfill_df.collect()) == sorted(records)


def with_photo(submission_id):
    return {
        "submission_id": submission_id,
        "answers": [make_answer("q", 1, file_name=[{"name": "a"}])],
    }


def collect_reported_message_ids(worker):
    return sorted(
        message_id for (message_id,) in worker.records("message_id bigint").collect()
    )


def test_large_file_is_processed_in_bounded_chunks(spark, make_tables, inbox):
    class SurveyEvidenceSpy(workers.SurveyEvidence):
        def report(self, messages, *args):
            chunk_sizes.append(messages.count())
            super().report(messages, *args)

    chunk_sizes = []
    data_dir = make_tables(survey_submissions=[with_photo(str(i)) for i in range(100)])
    inbox.deliver(
        *(
            make_submission_message(n, "survey", str(max(n - 150, 0)))
            for n in range(250)
        )
    )
    settings = inbox.settings(data_dir, max_messages_per_batch=100)
    crash_after(workers.SurveyEvidence(spark, settings), "report")
    worker = SurveyEvidenceSpy(spark, settings).run()
    assert chunk_sizes == [100, 100, 50] and collect_reported_message_ids(worker) == [
        *range(250)
    ]
    assert worker.ledger.read().filter("outcome = 'ok'").count() == 250


def write_survey_submissions(data_dir, *submission_ids):
    path = Path(data_dir, "survey_submissions.parquet")
    write_rows(path, "survey_submissions", [*map(with_photo, submission_ids)])


@pytest.mark.parametrize("interrupted", ["/messages/", "/records/"])
def test_early_messages_are_reported_once_across_imports_and_crashes(
    spark, make_tables, inbox, interrupted
):
    def make_worker():
        return workers.SurveyEvidence(
            spark, inbox.settings(data_dir, retry_early_messages=True)
        )

    def crash_at_commit(original_commit=Storage.commit):
        def commit_or_fail(storage, staged, final):
            if interrupted in final:
                raise OSError("power cut")
            original_commit(storage, staged, final)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Storage, "commit", commit_or_fail)
            make_worker().run()

    data_dir, (first_id, second_id, third_id, missing_id) = make_tables(), (
        letter * 24 for letter in "abcd"
    )
    id_pairs = [
        (1, first_id),
        (2, second_id),
        (2, second_id),
        (3, third_id),
        (4, missing_id),
        (5, "short"),
    ]
    inbox.deliver(
        *(
            make_submission_message(message_id, "survey", submission_id)
            for message_id, submission_id in id_pairs
        )
    )
    crash_at_commit()
    write_survey_submissions(data_dir, first_id)
    inbox.deliver(make_submission_message(2, "survey", second_id))
    assert collect_reported_message_ids(make_worker().run()) == [1]

    write_survey_submissions(data_dir, first_id, second_id)
    crash_at_commit()
    write_survey_submissions(data_dir, first_id, second_id, third_id)
    for _ in range(2):
        assert collect_reported_message_ids(make_worker().run()) == [1, 2, 2, 2, 3]
    assert [row.message_id for row in make_worker().retries.waiting().collect()] == [4]


def test_running_worker_retries_without_new_messages(spark, make_tables, inbox):
    data_dir = make_tables()
    inbox.deliver(make_submission_message(1, "survey", "a" * 24))
    settings = inbox.settings(data_dir, retry_early_messages=True, trigger_seconds=0.2)
    worker = workers.SurveyEvidence(spark, settings)
    message_query, retry_query = worker.start()
    try:
        message_query.processAllAvailable()
        write_survey_submissions(data_dir, "a" * 24)
        deadline = time.monotonic() + 120
        while not worker.sink.has(-1) and time.monotonic() < deadline:
            retry_query.awaitTermination(0.2)
    finally:
        message_query.stop()
        retry_query.stop()
    assert collect_reported_message_ids(worker) == [1]


def test_batches_in_same_run_reuse_cached_tables(spark, empty_dir, inbox):
    class MessageValidationSpy(MessageValidation):
        def handle(self, messages, tables, batch_id):
            survey_dfs.append(tables.surveys())

    survey_dfs = []
    for message_id in range(2):
        inbox.deliver(make_submission_message(message_id, "survey", "s"))
    MessageValidationSpy(spark, inbox.settings(empty_dir)).run()
    assert len(survey_dfs) == 2 and survey_dfs[0] is survey_dfs[1]


def test_derived_dataframe_is_cached_until_source_table_changes(spark, make_tables):
    def select_ids(df):
        return df.select("submission_id")

    tables = CachedTables(spark, make_tables(survey_submissions=[with_photo("old")]))
    cached_df = tables.derived("survey_submissions", select_ids)
    assert (
        tables.derived("survey_submissions", select_ids) is cached_df
        and tables.surveys() is tables.surveys()
    )
    write_survey_submissions(tables.folder, "new")
    assert tables.derived("survey_submissions", select_ids).collect() == [("new",)]


def test_only_newer_message_replaces_current_answers(spark, make_tables, inbox):
    def publish_and_make_job(message_id, *values):
        answers = [make_answer("q", value) for value in values]
        submission = {
            "submission_id": "s",
            "completed_date": utc("2024-05-01"),
            "answers": answers,
        }
        inbox.deliver(make_submission_message(message_id, "observation", "s"))
        return CurrentAnswers(
            spark, inbox.settings(make_tables(observation_submissions=[submission]))
        )

    def run_and_collect(job):
        return sorted((row.value, row.message_id) for row in job.run().read().collect())

    first_job = publish_and_make_job(5, 1, 2, 3)
    crash_after(CurrentAnswers(spark, first_job.settings), "handle")
    assert run_and_collect(first_job) == [("1", 5), ("2", 5), ("3", 5)]
    assert first_job.table.manifest()["version"] == 1
    assert run_and_collect(publish_and_make_job(7, 4)) == [("4", 7)]
    assert run_and_collect(publish_and_make_job(9)) == []
    assert run_and_collect(publish_and_make_job(8, 5)) == []


def test_running_job_picks_up_updated_profiles_and_new_submissions(
    spark, make_tables, inbox
):
    def make_surveys(*submission_ids):
        return [
            {"submission_id": submission_id, "created_by": "u"}
            for submission_id in submission_ids
        ]

    data_dir = make_tables(
        survey_submissions=make_surveys("s1"),
        user_profiles=[{"user_id": "u", "org_name": "Old"}],
    )
    inbox.deliver(make_submission_message(1, "survey", "s1"))
    job = SurveyOrganisations(spark, inbox.settings(data_dir, trigger_seconds=0.05))
    (query,) = job.start()
    try:
        query.processAllAvailable()
        write_rows(
            Path(data_dir, "user_profiles.parquet"),
            "user_profiles",
            [{"user_id": "u", "org_name": "New"}],
        )
        write_rows(
            Path(data_dir, "survey_submissions.parquet"),
            "survey_submissions",
            make_surveys("s1", "s2"),
        )
        inbox.deliver(make_submission_message(2, "survey", "s2"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(map(tuple, job.read().collect())) == [
        (1, "s1", "u", "Old"),
        (2, "s2", "u", "New"),
    ]


def test_log_file_with_old_modification_time_is_still_read(spark, empty_dir, inbox):
    inbox.deliver(make_submission_message(1, "survey", "s"))
    MessageValidation(spark, inbox.settings(empty_dir)).run()
    inbox.deliver(make_submission_message(2, "survey", "s"))
    old_timestamp = utc("2020-01-01").timestamp()
    os.utime(inbox.folder / "inbox/1.parquet", (old_timestamp, old_timestamp))
    ledger = MessageValidation(spark, inbox.settings(empty_dir)).run().ledger
    assert sorted(row.message_id for row in ledger.read().collect()) == [1, 2]


def test_one_failing_job_stops_the_others(spark, empty_dir, inbox):
    inbox.deliver(make_submission_message(1, "survey", "s"))
    settings = inbox.settings(empty_dir, trigger_seconds=0.05)
    missing_tables_settings = replace(settings, data_dir=f"{empty_dir}/missing")
    with pytest.raises(StreamingQueryException):
        run_concurrently(
            [
                SurveyOrganisations(spark, settings),
                MessageValidation(spark, missing_tables_settings),
            ]
        )
    assert spark.streams.active == []


def test_kafka_records_are_converted_to_messages(spark):
    sent_at = utc("2024-06-01")
    # Synthetic test case: the second value isn't valid UTF-8.
    records = [
        ("raw.survey", 0, 7, sent_at, b'{"_id":"a"}'),
        ("raw.survey", 1, 7, sent_at, b"\xff"),
        ("raw.survey", 0, 8, sent_at, None),
    ]
    kafka_df = spark.createDataFrame(
        records,
        "topic string, partition int, offset long, timestamp timestamp, value binary",
    )
    first, second, third = from_kafka_records(
        kafka_df, {"raw.survey": "survey"}
    ).collect()
    assert first.message_id < second.message_id < third.message_id
    assert [(row.topic, row.body) for row in (first, second, third)] == [
        ("survey", '{"_id":"a"}'),
        ("survey", "�"),
        ("survey", None),
    ]


def test_worker_reads_and_writes_configured_topics(spark, make_tables, tmp_path):
    answer_with_file = make_answer(
        "q", "x", file_name=[{"name": "é.jpg", "source_path": "a/é.jpg"}]
    )
    data_dir = make_tables(
        survey_submissions=[{"submission_id": "s", "answers": [answer_with_file]}]
    )
    (tmp_path / "survey.raw").mkdir()
    # Synthetic test case: the second message isn't valid UTF-8.
    (tmp_path / "survey.raw/log").write_bytes(b'{"_id":"s"}\n\xff\n{"_id":"s"}')
    stream_settings = StreamSettings(
        source="kafka",
        sink="kafka",
        kafka_servers=str(tmp_path),
        kafka_options={"client.id": "reports"},
        kafka_format=register_folder_broker(spark),
        input_topics={"survey": "survey.raw"},
        output_topics={"survey_evidence": "survey.files"},
    )
    worker = workers.SurveyEvidence(
        spark, Settings(data_dir, f"{tmp_path}/out", stream=stream_settings)
    ).run()

    published_bytes = b"".join(
        part.read_bytes() for part in tmp_path.glob("survey.files/reports-*")
    )
    assert [json.loads(line)["fileName"] for line in published_bytes.splitlines()] == [
        "é.jpg",
        "é.jpg",
    ]
    assert [row.outcome for row in worker.ledger.quarantine().collect()] == [
        "malformed"
    ]
