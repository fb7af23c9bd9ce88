"""Fake Kafka connector. The bootstrap servers option is a path with one subdirectory per topic."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def register_folder_broker(spark: SparkSession) -> str:
    """Register the fake Kafka data source and return its format name.

    The classes are defined locally so that Spark serializes them by value.
    """

    class Consumer(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"])
            self.topic = options["subscribe"]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(self.values())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            values = self.values()
            sent_at = datetime(2024, 6, 1, tzinfo=UTC)
            offsets = range(start["next"], end["next"])
            return iter(
                [(self.topic, 0, offset, sent_at, values[offset]) for offset in offsets]
            )

        def values(self):
            return (self.folder / self.topic / "log").read_bytes().splitlines()

    class Producer(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"], options["topic"])
            self.client = options["kafka.client.id"]

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            lines = "".join(f"{row.value}\n" for row in iterator)
            (self.folder / f"{self.client}-{uuid.uuid4().hex}").write_text(
                lines, encoding="utf-8"
            )
            return WriterCommitMessage()

    class FolderBroker(DataSource):
        def schema(self):
            return "topic string, partition int, offset long, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema):
            return Consumer(self.options)

        def writer(self, schema, overwrite):
            return Producer(self.options)

    spark.dataSource.register(FolderBroker)
    return FolderBroker.name()
