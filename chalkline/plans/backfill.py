"""Batch backfills of the streaming jobs' output, for historical loads or reprocessing after a fix."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import try_parse
from chalkline.operators.answers import LEAF_KEY, POSITION
from chalkline.operators.shape import alias_columns, union_by_name
from chalkline.plans.answer_records import answer_messages, answer_records
from chalkline.plans.consumer_blanks import blank_rule_columns
from chalkline.plans.evidence_records import EVIDENCE_FIELDS, evidence_records
from chalkline.plans.lookups import Lookups
from chalkline.plans.message_format import MessageFormat
from chalkline.settings import Settings, SiteSettings, StreamSettings
from chalkline.sinks.published import Export
from chalkline.sources.tables import OBSERVATION, SURVEY, TOPICS, Tables
from chalkline.workspace import run_folder

ANSWERS = "answers"
EVIDENCE = "evidence"


def all_answer_records(tables: Tables, topic: str, site: SiteSettings) -> DataFrame:
    """Build answer records for all submissions, as if each had exactly one stream event."""
    return answer_records(tables.submissions(topic), Lookups(tables, topic), site)


def all_evidence_records(tables: Tables, topic: str, site: SiteSettings) -> DataFrame:
    """Build evidence records for all submissions, as if each had exactly one stream event."""
    submissions = tables.submissions(topic, answers=EVIDENCE_FIELDS)
    return evidence_records(submissions, tables.read("questions"), topic, site)


def all_messages(
    tables: Tables,
    topic: str,
    record_type: str,
    site: SiteSettings,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Return a topic's 'answers' or 'evidence' records as JSON messages without a message id."""
    message_format = MessageFormat.of(topic, stream)
    if record_type == ANSWERS:
        submissions = tables.submissions(topic)
        lookups = Lookups(tables, topic)
        return answer_messages(
            submissions, _join_backfill_details, lookups, site, message_format
        )
    return message_format.messages(
        _with_null_message_id(all_evidence_records(tables, topic, site))
    )


def export_backfill(
    spark: SparkSession, settings: Settings, topic: str, record_type: str
) -> Export:
    """Publish `all_messages` under `<output_dir>/backfills`."""
    tables = Tables(spark, settings.data_dir)
    messages = all_messages(tables, topic, record_type, settings.site, settings.stream)
    export = Export(spark, f"{settings.output_dir}/backfills/{topic}_{record_type}")
    export.replace(messages, "text", **settings.json_options())
    return export


def observation_answer_backfill(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Denormalize finished observations to one record per answer, selected option and user role."""
    return all_answer_records(Tables(spark, data_dir), OBSERVATION, site)


def survey_answer_backfill(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Denormalize all survey submissions to one record per answer and selected option."""
    return all_answer_records(Tables(spark, data_dir), SURVEY, site)


def observation_evidence_backfill(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Return one record per answer with attached files, for all finished observations."""
    return all_evidence_records(Tables(spark, data_dir), OBSERVATION, site)


def survey_evidence_backfill(
    spark: SparkSession, data_dir: str, site: SiteSettings = SiteSettings()
) -> DataFrame:
    """Return one record per answer with attached files, for all survey submissions."""
    return all_evidence_records(Tables(spark, data_dir), SURVEY, site)


def answer_consumer_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all answer messages with `consumer_blanks` enabled and list the empty keys in each."""
    settings = Settings(
        data_dir, run_folder(spark), stream=StreamSettings(consumer_blanks=True)
    )

    def export_and_inspect(topic: str) -> DataFrame:
        return find_empty_keys(
            spark, export_backfill(spark, settings, topic, ANSWERS).folder(), topic
        )

    return union_by_name(*map(export_and_inspect, TOPICS))


def find_empty_keys(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """List the keys that are '', null or absent in each answer message in `folder`.

    Only keys with a missing-value rule are decoded and checked. They are read as variants to
    distinguish a JSON null from an absent key.
    """

    def filter_keys(predicate: Callable[[Column], Column]) -> Column:
        return F.array_compact(
            F.array(*(F.when(predicate(F.col(name)), name) for name in rule_keys))
        )

    to_key = MessageFormat(topic).key
    rule_keys = sorted(map(to_key, blank_rule_columns(topic)))
    dtypes = dict.fromkeys(map(to_key, LEAF_KEY), "string") | dict.fromkeys(
        rule_keys, "variant"
    )
    messages = spark.read.json(
        folder, ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    )
    return messages.select(
        *alias_columns(source=F.lit(topic), submission_id=to_key("submission_id")),
        *alias_columns(
            {
                name: try_parse(F.col(to_key(name)).cast("string"), "int")
                for name in POSITION
            }
        ),
        *alias_columns(
            blank_keys=filter_keys(lambda value: value.cast("string") == ""),
            null_keys=filter_keys(F.is_variant_null),
            absent_keys=filter_keys(F.isnull),
        ),
    ).fillna({"instance_no": 0})


def _join_backfill_details(documents: DataFrame, details: DataFrame) -> DataFrame:
    return _with_null_message_id(documents.join(details.hint("merge"), "submission_id"))


def _with_null_message_id(df: DataFrame) -> DataFrame:
    return df.withColumn("message_ids", F.array(F.lit(None).cast("long")))
