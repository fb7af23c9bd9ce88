"""Topic sinks for report store records and submission messages to replay."""

from pyspark.sql import DataFrame

from chalkline.settings import StreamSettings
from chalkline.sinks.published import Export


def send_to_topic(messages: DataFrame, stream: StreamSettings, worker: str) -> None:
    """Write the `value` column to the worker's output topic, which defaults to the worker name."""
    writer = messages.write.format(stream.kafka_format).mode("append")
    writer.options(
        **stream.kafka_client(), topic=stream.output_topics.get(worker, worker)
    ).save()


def publish_replay_messages(submissions: DataFrame, path: str) -> Export:
    """Export one raw message per `submission_id` for replay, partitioned by `topic`."""
    export = Export(submissions.sparkSession, path)
    export.replace(
        submissions.selectExpr("submission_id AS _id", "topic"), "json", ["topic"]
    )
    return export
