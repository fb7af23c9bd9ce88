"""Streaming views of message traffic: deduplicated submissions, hourly counts and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions import times
from chalkline.functions.documents import is_finished
from chalkline.functions.text import blank_if_null, is_non_empty
from chalkline.operators.shape import alias_columns
from chalkline.operators.users import with_profile
from chalkline.plans.lookups import BatchLookups
from chalkline.settings import Settings
from chalkline.sinks.batch_folder import BatchFolder
from chalkline.sources.tables import OBSERVATION, TOPICS, Tables
from chalkline.streaming.announcements import fetch_referenced_submissions
from chalkline.streaming.live_table import StreamingAggregateJob, StatefulJob

_MESSAGE_KEY = ["topic", "message_id"]
_SUBMISSION_KEY = ["topic", "submission_id"]


class FirstAnnouncements(StatefulJob):
    """Appends one row per topic and submission ID, whether or not the submission exists."""

    name = "first_announcements"
    fact_columns = (
        "topic string, submission_id string, message_id bigint, sent_at timestamp"
    )
    output_mode = "append"

    def __init__(self, spark: SparkSession, settings: Settings):
        super().__init__(spark, settings)
        self._sink = BatchFolder(spark, f"{self.folder}/records")

    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        valid_messages = messages.filter(is_non_empty("submission_id"))
        first = F.min(F.struct("message_id", "sent_at")).alias("first")
        return (
            valid_messages.groupBy(_SUBMISSION_KEY)
            .agg(first)
            .select(*_SUBMISSION_KEY, "first.*")
        )

    def accumulate(self, facts: DataFrame) -> DataFrame:
        return facts.dropDuplicates(_SUBMISSION_KEY)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        if self._sink.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed.
            changes.write.format("noop").mode("append").save()
        else:
            self._sink.append(changes, batch_id)

    def read(self) -> DataFrame:
        return self._sink.read(self.fact_columns).drop("batch")


class HourlyCounts(StreamingAggregateJob):
    name = "hourly_counts"
    topics = TOPICS
    key = ("topic", "program_id", "hour_start")
    fact_columns = """
        topic string, message_id bigint, sent_at timestamp, program_id string, finished boolean"""

    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        attributes = alias_columns(
            program_id=blank_if_null("program_id"), finished=is_finished()
        )
        submissions = fetch_referenced_submissions(messages, tables).select(
            *_SUBMISSION_KEY, *attributes
        )
        return _deduplicate_messages(messages).join(submissions, _SUBMISSION_KEY)

    def accumulate(self, facts: DataFrame) -> DataFrame:
        hour = times.floor_to_interval("sent_at", times.HOUR).alias("hour_start")
        aggregates = alias_columns(
            messages=F.count("*"),
            finished_messages=F.count_if("finished"),
            last_sent_at=F.max("sent_at"),
        )
        return (
            facts.dropDuplicates(_MESSAGE_KEY)
            .groupBy("topic", "program_id", hour)
            .agg(*aggregates)
        )


class SyncSessions(StreamingAggregateJob):
    """Aggregates each user's messages into time slots, and merges slots into sessions on read.

    Slots are as long as the session gap, so a session can't split within one. A late message
    updates only its own slot, and even a shared account has at most 48 slots a day to sort.
    """

    GAP = 30 * times.MINUTE

    name = "sync_sessions"
    topics = TOPICS
    key = ("user_id", "slot")
    fact_columns = "topic string, message_id bigint, sent_at timestamp, user_id string"

    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        creators = fetch_referenced_submissions(messages, tables).selectExpr(
            *_SUBMISSION_KEY, "created_by AS user_id"
        )
        return _deduplicate_messages(messages).join(creators.dropna(), _SUBMISSION_KEY)

    def accumulate(self, facts: DataFrame) -> DataFrame:
        slot = times.floor_to_interval("sent_at", self.GAP).alias("slot")
        aggregates = alias_columns(
            first_sent_at=F.min("sent_at"),
            last_sent_at=F.max("sent_at"),
            messages=F.count("*"),
            observation_messages=F.count_if(F.col("topic") == OBSERVATION),
        )
        return (
            facts.dropDuplicates(_MESSAGE_KEY).groupBy("user_id", slot).agg(*aggregates)
        )

    def read(self) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("slot")
        idle_micros = times.micros_between(
            F.lag("last_sent_at").over(user_window), "first_sent_at"
        )
        slots = super().read().withColumn("is_break", idle_micros > self.GAP)
        numbered_slots = slots.withColumn(
            "session_no", F.count_if("is_break").over(user_window)
        )
        sessions = numbered_slots.groupBy("user_id", "session_no").agg(
            *alias_columns(
                session_start=F.min("first_sent_at"),
                session_end=F.max("last_sent_at"),
                messages=F.sum("messages"),
                observation_messages=F.sum("observation_messages"),
            )
        )
        return sessions.drop("session_no")


class SyncDelays(StreamingAggregateJob):
    """Tracks the earliest message for each finished observation, and buckets delays on read."""

    name = "sync_delays"
    topics = (OBSERVATION,)
    key = ("submission_id",)
    fact_columns = """
        submission_id string, sent_at timestamp, completed_date timestamp, state string,
        district string"""

    def facts(self, messages: DataFrame, tables: Tables) -> DataFrame:
        earliest = messages.groupBy("submission_id").agg(
            F.min("sent_at").alias("sent_at")
        )
        finished = fetch_referenced_submissions(messages, tables, self.topics).filter(
            is_finished()
        )
        profiles = BatchLookups(tables, OBSERVATION, finished).profiles
        joined = finished.join(earliest, "submission_id")
        return with_profile(
            joined, profiles, "created_by", state="state", district="district"
        )

    def accumulate(self, facts: DataFrame) -> DataFrame:
        earliest = F.min(
            F.struct("sent_at", "completed_date", "state", "district")
        ).alias("first")
        return (
            facts.groupBy("submission_id")
            .agg(earliest)
            .select("submission_id", "first.*")
        )

    def read(self) -> DataFrame:
        delay = times.micros_between("completed_date", "sent_at")
        month = times.utc_month("completed_date").alias("month")
        bucket_counts = alias_columns(
            submissions=F.count("*"),
            within_hour=F.count_if(delay <= times.HOUR),
            within_day=F.count_if((delay > times.HOUR) & (delay <= times.DAY)),
            later=F.count_if(delay > times.DAY),
        )
        return super().read().groupBy("state", "district", month).agg(*bucket_counts)


def message_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by topic and submission ID, however late the duplicates arrive."""
    return FirstAnnouncements.drained(spark, data_dir).read()


def hourly_message_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic, program and UTC hour, in total and for finished submissions."""
    return HourlyCounts.drained(spark, data_dir).read()


def user_sync_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sync sessions, split by more than 30 minutes of inactivity."""
    return SyncSessions.drained(spark, data_dir).read()


def sync_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per district and month that arrived within an hour, a day, or later.

    Long delays show where devices stay offline.
    """
    return SyncDelays.drained(spark, data_dir).read()


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return messages.select(*_MESSAGE_KEY, "sent_at", "submission_id").distinct()
