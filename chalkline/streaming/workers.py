"""The four streaming workers that transform submissions into answer and evidence messages.

Two workers consume each raw topic with independent checkpoints, so both receive every message.
Submissions are not deduplicated: one that is referenced by two messages is emitted twice.
"""

from abc import abstractmethod
from collections.abc import Hashable, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.shape import alias_columns, union_by_name
from chalkline.plans.answer_checks import REJECT_COLUMNS, rejected_answers
from chalkline.plans.answer_records import answer_messages, message_details
from chalkline.plans.backfill import ANSWERS, EVIDENCE
from chalkline.plans.evidence_records import EVIDENCE_FIELDS, evidence_records
from chalkline.plans.lookups import BatchLookups, Lookups
from chalkline.plans.message_format import MessageFormat
from chalkline.settings import Settings
from chalkline.sinks.batch_folder import RowWriter, BatchFolder
from chalkline.sinks.topics import send_to_topic
from chalkline.sources.tables import OBSERVATION, SURVEY, CachedTables, Tables
from chalkline.streaming.announcements import (
    OK,
    MessageLedger,
    BatchChunks,
    SharedRows,
    bounded_parts,
    deliveries,
    fetch_referenced_submissions,
    with_outcome,
)
from chalkline.streaming.retries import RetryQueue
from chalkline.streaming.runner import StreamJob, run_concurrently
from chalkline.workspace import one_off_settings, overlapping, run_folder, side_by_side

# Planning a chunk and fetching its rows takes about as long as writing it, and needs few cores.
MAX_CONCURRENT_CHUNKS = 4

_ANSWER_COLUMNS = """
    message_id bigint, submission_id string, answer_no int, instance_no int, member_no int,
    question_id string, question_answer string, response_label string"""


class Worker(StreamJob):
    """Fetches the submissions that messages reference, and emits their records as JSON messages.

    Delivery is exactly-once for the file sink and at-least-once for Kafka.
    """

    topic: str
    kind: str
    fields_read: dict[str, Sequence[str]] = {}

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.topics = (self.topic,)
        self.format = MessageFormat.of(self.topic, settings.stream)
        self.ledger = MessageLedger(spark, self.folder)
        self.retries = RetryQueue(
            spark, self.folder, self.topic, settings.stream.max_messages_per_batch
        )
        self.sink = BatchFolder(spark, f"{self.folder}/records")
        self._retry_tables = CachedTables(spark, settings.data_dir)
        self._batches_read = 0
        self._last_retried: Hashable = None

    def start(self) -> list[StreamingQuery]:
        """Start the worker. With `retry_early_messages`, run retries now and on every trigger."""
        stream_settings = self.settings.stream
        if not stream_settings.retry_early_messages:
            return super().start()
        self.retry_waiting()
        if stream_settings.trigger_seconds is None:
            return super().start()
        retry_timer = (
            self.spark.readStream.load(format="rate")
            .writeStream.option("checkpointLocation", run_folder(self.spark))
            .trigger(processingTime=f"{stream_settings.trigger_seconds} seconds")
            .foreachBatch(lambda _batch, _batch_id: self.retry_waiting())
        )
        return [*super().start(), retry_timer.start()]

    def retry_waiting(self) -> None:
        """Retry messages that arrived before their submission, if it has since been imported."""
        state = self._batches_read, self._retry_tables.version(
            f"{self.topic}_submissions"
        )
        if state != self._last_retried:
            self.retries.catch_up(self._retry_tables, self.handle)
            self._last_retried = state

    def handle(self, messages: DataFrame, tables: Tables, batch_id: int) -> None:
        """Process a batch in bounded chunks, then commit the ledger before the other outputs.

        The tables are scanned once for the whole batch, and each chunk then reads its own subset.
        Replays use the ledger, so an import between attempts can't emit a pending message twice.
        """
        if self.ledger.has(batch_id):
            messages = self.ledger.read().filter(
                f"batch = {batch_id} AND outcome = '{OK}'"
            )
        max_messages = self.settings.stream.max_messages_per_batch
        with bounded_parts(messages, max_messages) as chunks, ExitStack() as stack:
            writers = [stack.enter_context(output) for output in self.outputs(batch_id)]
            write_ledger = stack.enter_context(self.ledger.in_parts(batch_id))
            fetched = fetch_referenced_submissions(
                messages, tables, self.topics, max_messages, **self.fields_read
            )
            submissions = chunks.share_out(fetched)
            write_records = partial(
                self._report_batch, chunks, submissions, tables, *writers
            )
            outcomes = with_outcome(messages, submissions.whole, strict_ids=False)
            side_by_side(tables.spark, [write_records, partial(write_ledger, outcomes)])
        self._batches_read += 1

    def outputs(self, batch_id: int) -> list[AbstractContextManager[RowWriter]]:
        """Return context managers for the batch's writers. The first one writes the messages."""
        stream_settings = self.settings.stream
        if stream_settings.sink == "kafka":
            return [
                nullcontext(
                    partial(send_to_topic, stream=stream_settings, worker=self.name)
                )
            ]
        return [self.sink.in_parts(batch_id, "text", **self.settings.json_options())]

    @abstractmethod
    def report_parts(
        self,
        chunks: BatchChunks,
        submissions: SharedRows,
        tables: Tables,
        *writers: RowWriter,
    ) -> None:
        """Build the output rows for the referenced submissions and pass them to `writers`."""

    def records(self, columns: str) -> DataFrame:
        """Read the given columns of all records in the worker's file sink."""
        return self.format.read(self.sink, columns).drop("batch")

    def account(self) -> DataFrame:
        """Return a one-row summary of messages read, and rows and submissions in the file sink."""
        row_counts = (
            self.records("submission_id string").groupBy("submission_id").count()
        )
        consumed_messages = self.ledger.read().filter("batch >= 0").select("message_id")
        return union_by_name(consumed_messages, row_counts).agg(
            *alias_columns(
                topic=F.lit(self.topic),
                worker=F.lit(self.kind),
                messages_read=F.count("message_id"),
                rows_written=F.coalesce(F.sum("count"), F.lit(0)),
                submissions_written=F.count("submission_id"),
            )
        )

    def _report_batch(
        self,
        chunks: BatchChunks,
        submissions: SharedRows,
        tables: Tables,
        send: RowWriter,
        *other_writers: RowWriter,
    ) -> None:
        """Write chunks concurrently to the file sink, or sequentially to Kafka."""
        is_sequential = (
            len(chunks.messages) == 1 or self.settings.stream.sink == "kafka"
        )
        with (
            nullcontext(send)
            if is_sequential
            else overlapping(send, MAX_CONCURRENT_CHUNKS)
        ) as send_chunk:
            self.report_parts(chunks, submissions, tables, send_chunk, *other_writers)


class AnswerWorker(Worker):
    kind = ANSWERS

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self._rejects = BatchFolder(spark, f"{self.folder}/rejected_answers")

    def outputs(self, batch_id: int) -> list[AbstractContextManager[RowWriter]]:
        return [*super().outputs(batch_id), self._rejects.in_parts(batch_id)]

    def report_parts(
        self,
        chunks: BatchChunks,
        submissions: SharedRows,
        tables: Tables,
        *writers: RowWriter,
    ) -> None:
        def send_accepted() -> None:
            details = message_details(
                submissions.whole, lookups, self.settings.site, self.format
            )
            detail_chunks = (
                chunks.share_out(details).parts
                if len(chunks.messages) > 1
                else [details]
            )
            for chunk in zip(
                chunks.messages, submissions.parts, detail_chunks, strict=True
            ):
                self.report(*chunk, lookups, send)

        def write_rejected() -> None:
            reject_writer(rejected_answers(submissions.whole, lookups))

        send, reject_writer = writers
        # A backlog references so many users and entities that prefiltering lookups isn't worth it.
        lookups = (
            Lookups(tables, self.topic)
            if len(chunks.messages) > 1
            else BatchLookups(tables, self.topic, submissions.whole)
        )
        side_by_side(tables.spark, [send_accepted, write_rejected])

    def report(
        self,
        messages: DataFrame,
        submissions: DataFrame,
        details: DataFrame,
        lookups: Lookups,
        send: RowWriter,
    ) -> None:
        join_messages = partial(deliveries, messages)
        site = self.settings.site
        send(
            answer_messages(
                submissions, join_messages, lookups, site, self.format, details
            )
        )

    def rejects(self) -> DataFrame:
        """Return rejected answers with their rejection reason, once per batch they appeared in."""
        return self._rejects.read(REJECT_COLUMNS)


class EvidenceWorker(Worker):
    kind = EVIDENCE
    fields_read = {"answers": EVIDENCE_FIELDS}

    def report_parts(
        self,
        chunks: BatchChunks,
        submissions: SharedRows,
        tables: Tables,
        *writers: RowWriter,
    ) -> None:
        for chunk in zip(chunks.messages, submissions.parts, strict=True):
            self.report(*chunk, tables.read("questions"), *writers)

    def report(
        self,
        messages: DataFrame,
        submissions: DataFrame,
        questions: DataFrame,
        send: RowWriter,
    ) -> None:
        records = evidence_records(
            submissions, questions, self.topic, self.settings.site
        )
        send(self.format.messages(deliveries(messages, records)))


class ObservationAnswers(AnswerWorker):
    name = "observation_answers"
    topic = OBSERVATION


class ObservationEvidence(EvidenceWorker):
    name = "observation_evidence"
    topic = OBSERVATION
    fields_read = {**EvidenceWorker.fields_read, "criteria": (), "themes": ()}


class SurveyAnswers(AnswerWorker):
    name = "survey_answers"
    topic = SURVEY


class SurveyEvidence(EvidenceWorker):
    name = "survey_evidence"
    topic = SURVEY


WORKERS = (ObservationAnswers, ObservationEvidence, SurveyAnswers, SurveyEvidence)


def observation_answer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the observation topic into answer messages, and return the answers with their roles."""
    columns = f"{_ANSWER_COLUMNS}, role_title string, role_entity_id string"
    records = ObservationAnswers.drained(spark, data_dir).records(columns)
    return records.withColumnRenamed("response_label", "label")


def survey_answer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the survey topic into answer messages, and return the answers with survey metadata."""
    columns = f"""{_ANSWER_COLUMNS}, program_name string, survey_name string, solution_name string,
        criteria_name string, channel string, organisation_name string"""
    records = SurveyAnswers.drained(spark, data_dir).records(columns)
    return records.withColumnRenamed("response_label", "label")


def observation_evidence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the observation topic into evidence messages, and return their records."""
    return ObservationEvidence.drained(spark, data_dir).records("""
        submission_id string, completed_date string, total_evidences bigint, entity_id string,
        entity_external_id string, entity_name string, entity_type_id string, entity_type string,
        created_by string, solution_external_id string, solution_id string, observation_id string,
        app_name string, remarks string, question_id string, question_external_id string,
        question_name string, question_response_type string, evidence_count bigint,
        file_name string, file_source_path string""")


def survey_evidence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the survey topic into evidence messages, and return their records."""
    return SurveyEvidence.drained(spark, data_dir).records("""
        submission_id string, completed_date string, total_evidences bigint, created_by string,
        solution_external_id string, solution_id string, survey_id string, remarks string,
        question_id string, question_external_id string, question_name string,
        question_response_type string, app_name string, evidence_count bigint,
        file_name string, file_source_path string""")


def stream_workers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four workers concurrently until the log is drained, and return a summary of each."""
    settings = one_off_settings(spark, data_dir)
    workers = [worker_cls(spark, settings) for worker_cls in WORKERS]
    run_concurrently(workers)
    return union_by_name(*(worker.account() for worker in workers))
