"""Validate raw messages and look up the submissions they reference."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.json_values import is_json_object
from chalkline.operators.joins import MAX_BROADCAST_BYTES, filter_by_keys
from chalkline.operators.ordered import with_row_numbers
from chalkline.operators.shape import union_by_name
from chalkline.sinks.batch_folder import RowWriter, BatchFolder
from chalkline.sources.tables import TOPICS, Tables
from chalkline.storage import Storage
from chalkline.workspace import cached, scratch_space, shared_dir, compute_task_count

OK = "ok"
UNKNOWN_SUBMISSION = "unknown_submission"

MIN_MESSAGES_PER_TASK = 100
MAX_MESSAGES_PER_TASK = 20_000

# A range is 1,024 consecutive messages. File and Kafka sources replay in the same order, so a
# retried task produces the same ranges.
_RANGE_BITS = 10
_BUNDLE_BYTES = 96

_OBJECT_ID = r"\A[0-9a-f]{24}\z"


def fetch_referenced_submissions(
    messages: DataFrame,
    tables: Tables,
    topics: Sequence[str] = TOPICS,
    max_broadcast_keys: int | None = None,
    **nested_fields: Sequence[str],
) -> DataFrame:
    """Return one row per submission referenced by `messages`, with its `topic`."""

    def fetch_for_topic(topic: str) -> DataFrame:
        ids = messages.filter(F.col("topic") == topic).select("submission_id")
        referenced = filter_by_keys(
            tables.submissions(topic, **nested_fields), ids, max_broadcast_keys
        )
        return referenced.withColumn("topic", F.lit(topic))

    return union_by_name(*map(fetch_for_topic, topics))


class SharedRows(NamedTuple):
    """Submission data for a whole batch, and the subset that each chunk needs."""

    whole: DataFrame
    parts: Sequence[DataFrame]


class BatchChunks(NamedTuple):
    """Each chunk's `messages`, and a function that persists submission data for all chunks."""

    messages: Sequence[DataFrame]
    share_out: Callable[[DataFrame], SharedRows]


@contextmanager
def bounded_parts(messages: DataFrame, most: int) -> Iterator[BatchChunks]:
    """Split a batch by `submission_id` range into chunks of up to `most` messages.

    Shared data is cached if there is only one chunk, and otherwise written partitioned by chunk.
    """
    num_chunks = math.ceil(messages.count() / most)
    if num_chunks <= 1:
        with ExitStack() as caches:

            def share_cached(df: DataFrame) -> SharedRows:
                return SharedRows(caches.enter_context(cached(df)), [df])

            yield BatchChunks([messages], share_cached)
        return
    spark = messages.sparkSession
    chunk_id = F.col("part")
    files_per_chunk = compute_task_count(
        spark, most, MIN_MESSAGES_PER_TASK, MAX_MESSAGES_PER_TASK
    )

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy="part")
        return spark.read.schema(df.schema).parquet(path)

    def split_by_chunk(df: DataFrame, columns: list[str]) -> list[DataFrame]:
        return [df.filter(chunk_id == i).select(columns) for i in range(num_chunks)]

    def share_partitioned(df: DataFrame) -> SharedRows:
        chunk_spans = chunked.groupBy("submission_id").agg(
            F.expr("sequence(min(part), max(part)) AS span")
        )
        replicated = df.join(chunk_spans.hint("shuffle_hash"), "submission_id").select(
            *df.columns, F.posexplode("span").alias("copy_no", "part")
        )
        file_id = chunk_id * files_per_chunk + F.pmod(
            F.xxhash64("submission_id"), F.lit(files_per_chunk)
        )
        stored = materialize(
            replicated.repartitionById(
                num_chunks * files_per_chunk, file_id.cast("int")
            )
        )
        return SharedRows(
            stored.filter("copy_no = 0").select(df.columns),
            split_by_chunk(stored, df.columns),
        )

    with Storage(spark, shared_dir(spark)).temporary_folder(
        shared_dir(spark)
    ) as temp_dir:
        with scratch_space(spark):
            numbered = with_row_numbers(messages, [], ["submission_id"], "number")
            chunked = materialize(
                numbered.withColumn("part", F.expr(f"number DIV {most}"))
            )
        yield BatchChunks(split_by_chunk(chunked, messages.columns), share_partitioned)


def deliveries(
    messages: DataFrame, documents: DataFrame, details: DataFrame | None = None
) -> DataFrame:
    """Return the referenced documents with their `message_ids`, evenly partitioned across tasks.

    Messages are grouped into one row per submission and log range. The range acts as a salt: a
    hot submission is processed once per range, spreading the work across tasks. `details` is
    co-partitioned with the documents before the join, so documents are shuffled only once.
    """
    range_id = F.shiftright(F.monotonically_increasing_id(), _RANGE_BITS)
    group_keys = ["submission_id", "stretch"]
    message_ids = F.collect_list("message_id").alias("message_ids")
    message_groups = (
        messages.withColumn("stretch", range_id).groupBy(group_keys).agg(message_ids)
    )
    num_messages, id_bytes = messages.agg(
        F.count("*"), F.sum(F.octet_length("submission_id"))
    ).first()
    if (id_bytes or 0) + num_messages * _BUNDLE_BYTES <= MAX_BROADCAST_BYTES:
        message_groups = F.broadcast(message_groups)
    num_tasks = compute_task_count(
        messages.sparkSession,
        num_messages,
        MIN_MESSAGES_PER_TASK,
        MAX_MESSAGES_PER_TASK,
    )
    partition_id = F.pmod(F.hash(*group_keys), F.lit(num_tasks))

    # With a plain `repartition`, a join would raise the partition count to the session's shuffle
    # partition setting, which is sized for full tables rather than one chunk of a batch.
    def join_and_repartition(df: DataFrame) -> DataFrame:
        joined = df.join(message_groups, "submission_id")
        return joined.withColumn("task", partition_id).repartitionById(
            num_tasks, "task"
        )

    result = join_and_repartition(documents)
    if details is not None:
        partitioned_details = join_and_repartition(details).drop("message_ids")
        result = result.join(partitioned_details.hint("merge"), [*group_keys, "task"])
    added_columns = result.drop(*documents.columns, "stretch", "task").columns
    return result.select(*documents.columns, *added_columns)


def with_outcome(
    messages: DataFrame, submissions: DataFrame, strict_ids: bool
) -> DataFrame:
    """Add an `outcome` column holding 'ok' or the message's first validation failure.

    With `strict_ids`, an ID that isn't 24 hex digits is invalid even if it matches a submission.
    """
    known_keys = submissions.select(
        "topic", "submission_id", F.lit(True).alias("is_known")
    )
    is_object_id = F.col("submission_id").rlike(_OBJECT_ID)
    is_valid_id = is_object_id if strict_ids else is_object_id | F.col("is_known")
    outcome = (
        F.when(~F.col("topic").isin(*TOPICS), "unknown_topic")
        .when(is_valid_id, F.when(F.col("is_known"), OK).otherwise(UNKNOWN_SUBMISSION))
        .when(is_json_object("body"), "bad_id")
        .otherwise("malformed")
    )
    joined = messages.join(known_keys.hint("merge"), ["topic", "submission_id"], "left")
    return joined.withColumn("outcome", outcome).drop("is_known")


class MessageLedger:
    """An audit log of every message a job has consumed, partitioned by outcome.

    Partitions other than `outcome=ok` form the quarantine and retain the raw message body.
    """

    COLUMNS = "message_id bigint, topic string, submission_id string, body string, outcome string"

    def __init__(self, spark: SparkSession, job_dir: str):
        self._folder = BatchFolder(spark, f"{job_dir}/messages")

    def has(self, batch_id: int) -> bool:
        return self._folder.has(batch_id)

    @contextmanager
    def in_parts(self, batch_id: int) -> Iterator[RowWriter]:
        """Yield a writer for `with_outcome` results and commit the batch on successful exit."""

        def nullify_when(name: str, condition: Column) -> Column:
            return F.when(~condition, F.col(name)).alias(name)

        outcome = F.col("outcome")
        submission_id = nullify_when(
            "submission_id", ~outcome.isin(OK, UNKNOWN_SUBMISSION)
        )
        columns = (
            "message_id",
            "topic",
            submission_id,
            nullify_when("body", outcome == OK),
            outcome,
        )
        with self._folder.in_parts(batch_id, partition_by=["outcome"]) as write:
            yield lambda df: write(df.select(*columns))

    def read(self) -> DataFrame:
        return self._folder.read(self.COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.read().filter(F.col("outcome") != OK)

    def replayable(self, tables: Tables, topic: str) -> DataFrame:
        """Return `topic` and `submission_id` of submissions that arrived after all their messages."""
        join_keys = ["topic", "submission_id"]
        ledger, outcome = self.read(), F.col("outcome")
        unmatched = (
            ledger.filter(outcome == UNKNOWN_SUBMISSION).select(join_keys).distinct()
        )
        unprocessed = unmatched.join(
            ledger.filter(outcome == OK), join_keys, "left_anti"
        )
        submissions = tables.submissions(topic).withColumn("topic", F.lit(topic))
        return submissions.join(unprocessed, join_keys, "left_semi").select(join_keys)
