"""Retries for early messages, which stay pending in the ledger until their submission is imported."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.sinks.batch_folder import BatchFolder
from chalkline.sources.tables import Tables
from chalkline.storage import Storage
from chalkline.streaming.announcements import (
    UNKNOWN_SUBMISSION,
    MessageLedger,
    fetch_referenced_submissions,
)
from chalkline.workspace import cached

_MESSAGE_SCHEMA = "message_id bigint, topic string, submission_id string, body string, waited_in bigint"


class RetryQueue:
    """Dispatches pending messages to their worker in retry batches with IDs -1, -2 and so on.

    Each batch is persisted before dispatch, so no message ends up in two retry batches. An
    interrupted batch is replayed on restart, just as Spark replays micro-batches from the topic.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, topic: str, max_broadcast_keys: int
    ):
        self._topic = topic
        self._max_broadcast_keys = max_broadcast_keys
        self._ledger = MessageLedger(spark, job_dir)
        self._batches = BatchFolder(spark, f"{job_dir}/retries")
        self._storage = Storage(spark, job_dir)
        self._next_id = -1

    def waiting(self) -> DataFrame:
        unmatched = self._ledger.read().filter(F.col("outcome") == UNKNOWN_SUBMISSION)
        deferred = unmatched.withColumnRenamed("batch", "waited_in").drop("outcome")
        retried = self._batches.read(_MESSAGE_SCHEMA)
        return deferred.join(
            retried.hint("merge"), ["message_id", "waited_in"], "left_anti"
        )

    def catch_up(
        self, tables: Tables, handler: Callable[[DataFrame, Tables, int], None]
    ) -> None:
        """Replay any interrupted batch, then retry all messages whose submission now exists."""
        self._hand_over(tables, handler)
        with cached(self.waiting()) as pending:
            submissions = fetch_referenced_submissions(
                pending, tables, [self._topic], self._max_broadcast_keys
            )
            retryable = pending.join(
                submissions.hint("merge"), "submission_id", "left_semi"
            )
            if not retryable.isEmpty():
                self._batches.append(retryable, self._next_id)
        self._hand_over(tables, handler)

    def _hand_over(
        self, tables: Tables, handler: Callable[[DataFrame, Tables, int], None]
    ) -> None:
        while self._batches.has(self._next_id):
            done_marker = f"{self._batches.path}/_done/{self._next_id}"
            if not self._storage.exists(done_marker):
                batch = self._batches.read(_MESSAGE_SCHEMA).filter(
                    F.col("batch") == self._next_id
                )
                handler(batch, tables, self._next_id)
                self._storage.write_text(done_marker, "")
            self._next_id -= 1
