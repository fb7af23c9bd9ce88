"""Base classes for stateful streaming jobs that maintain a running result over all messages."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkline.operators.shape import conform_to_schema
from chalkline.settings import Settings
from chalkline.sinks.batch_folder import BatchFolder
from chalkline.sinks.keyed_table import KeyedTable
from chalkline.sources.tables import Tables
from chalkline.streaming.runner import StreamJob, await_all


class StatefulJob(StreamJob):
    """A job made of two chained streaming queries.

    The first reduces each micro-batch to compact fact rows. It looks up the current tables and
    merges duplicates within the batch, so hot keys don't overload the state store. The second
    accumulates the facts in Spark's streaming state. There is no watermark because devices can
    be offline for weeks, and their late messages must still be counted.
    """

    fact_columns: str
    output_mode: str

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self._facts = BatchFolder(spark, f"{self.folder}/facts")

    @abstractmethod
    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        """Extract fact rows matching `fact_columns` from a micro-batch of messages."""

    @abstractmethod
    def accumulate(self, facts: DataFrame) -> DataFrame:
        """Compute the running result over the fact stream."""

    @abstractmethod
    def store(self, changes: DataFrame, batch_id: int) -> None:
        """Write the result rows that a micro-batch inserted or updated."""

    def handle(self, messages: DataFrame, tables: Tables, batch_id: int) -> None:
        self._facts.append(
            conform_to_schema(self.facts(messages, tables), self.fact_columns), batch_id
        )

    def start(self) -> list[StreamingQuery]:
        fact_queries = super().start()
        if self.settings.stream.trigger_seconds is None:
            await_all(fact_queries)
        result = self.accumulate(self._facts.read_stream(self.fact_columns))
        return [
            *fact_queries,
            self._start_query(result, self.store, "state", self.output_mode),
        ]


class StreamingAggregateJob(StatefulJob):
    """A streaming aggregation that upserts changed rows into a table by `key`."""

    key: Sequence[str]
    output_mode = "update"

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self.table = KeyedTable(spark, f"{self.folder}/table", self.key)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes)

    def read(self) -> DataFrame:
        if self.table.exists():
            return self.table.read()
        return self.accumulate(self._facts.read(self.fact_columns).limit(0))
