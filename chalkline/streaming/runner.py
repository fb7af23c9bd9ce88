"""Base class for streaming jobs, and helpers to start them and await termination."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.functions.json_values import get_string_field
from chalkline.settings import Settings
from chalkline.sources.tables import CachedTables, Tables
from chalkline.sources.topics import read_messages
from chalkline.workspace import cached, one_off_settings

_POLL_SECONDS = 1

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """Consumes the raw topics, with checkpoints and outputs in `<output_dir>/streams/<name>`.

    Uses `foreachBatch` so that each micro-batch reads current table data and joins are planned
    from runtime statistics. A stream-static join would keep using the file listing from when
    the query started.
    """

    name: str
    topics: Sequence[str] = ()

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.folder = f"{settings.output_dir}/streams/{self.name}"
        self._tables: Tables | None = None

    @abstractmethod
    def handle(self, messages: DataFrame, tables: Tables, batch_id: int) -> None:
        """Process a micro-batch. `submission_id` is the body's `_id` if it is a string, else null.

        The last batch may be replayed after a restart.
        """

    def start(self) -> list[StreamingQuery]:
        """Start the job, resuming from its last checkpoint."""
        self._tables = None
        messages = read_messages(self.spark, self.settings, self.topics)
        return [self._start_query(messages, self._decode_and_handle, "progress")]

    def run(self) -> Self:
        await_all(self.start())
        return self

    @classmethod
    def drained(cls, spark: SparkSession, data_dir: str) -> Self:
        """Run the job once over the whole message log in a new output directory, and return it."""
        return cls(spark, one_off_settings(spark, data_dir)).run()

    def _decode_and_handle(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self._tables = self._tables or CachedTables(
            batch.sparkSession, self.settings.data_dir
        )
        with cached(
            batch.withColumn("submission_id", get_string_field("body", "_id"))
        ) as messages:
            self.handle(messages, self._tables, batch_id)
        log.info(
            "%s: handled batch %d in %.1f s",
            self.name,
            batch_id,
            time.monotonic() - start_time,
        )

    def _start_query(
        self,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        checkpoint_name: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        seconds = self.settings.stream.trigger_seconds
        trigger_options = (
            {"availableNow": True}
            if seconds is None
            else {"processingTime": f"{seconds} seconds"}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/{checkpoint_name}")
            .trigger(**trigger_options)
            .foreachBatch(on_batch)
            .start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def run_concurrently(jobs: Sequence[StreamJob]) -> None:
    """Run jobs concurrently in one Spark session."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries += job.start()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    await_all(queries)
