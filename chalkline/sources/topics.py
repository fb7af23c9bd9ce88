"""Streaming readers for the raw topics, where each message signals that a submission was saved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.settings import Settings
from chalkline.sources.schemas import table_schema
from chalkline.sources.tables import TOPICS, Tables
from chalkline.storage import Storage

_PARTITION_BITS = 16

# By default Spark skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_messages(
    spark: SparkSession, settings: Settings, topics: Sequence[str] = ()
) -> DataFrame:
    """Stream `message_id`, `topic`, `sent_at` and `body` from `topics` (all topics by default)."""
    if settings.stream.source == "kafka":
        return _read_kafka(spark, settings, topics or TOPICS)
    messages = _read_log_files(spark, settings)
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def from_kafka_records(
    records: DataFrame, topic_by_name: Mapping[str, str]
) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique per topic and increase per partition."""
    messages = records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        "topic",
        F.col("timestamp").alias("sent_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("body"),
    )
    return messages.replace(dict(topic_by_name), subset=["topic"])


def _read_kafka(
    spark: SparkSession, settings: Settings, topics: Sequence[str]
) -> DataFrame:
    stream = settings.stream
    topic_by_name = {stream.input_topics.get(topic, topic): topic for topic in topics}
    records = (
        spark.readStream.format(stream.kafka_format)
        .options(**stream.kafka_client())
        .option("subscribe", ",".join(topic_by_name))
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", stream.max_messages_per_batch)
        .load()
    )
    return from_kafka_records(records, topic_by_name)


def _read_log_files(spark: SparkSession, settings: Settings) -> DataFrame:
    path = settings.stream.source_path or Tables(spark, settings.data_dir).path(
        "submission_messages"
    )
    if Storage(spark, path).is_file(path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(table_schema("submission_messages"))
        .option("maxFilesPerTrigger", settings.stream.max_files_per_batch)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(path)
    )
