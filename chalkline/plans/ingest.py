"""Ingest JSON exports from the database and the user search index."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.operators.ordered import latest_per_key
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.operators.telemetry import PLACE_KEYS, member_columns, telemetry_objects
from chalkline.operators.users import role_assignments
from chalkline.settings import Settings
from chalkline.sinks.published import Export
from chalkline.sources.documents import document_reader, with_wrapped_fractions
from chalkline.sources.json_exports import (
    read_entity_pages,
    read_json_lines,
    read_user_pages,
)
from chalkline.sources.schemas import TABLES, table_key, table_schema
from chalkline.sources.tables import NAMED_COLLECTIONS, Tables

INTACT = "intact"
QUARANTINE = "quarantine"

USER_PAGES = "user_pages"
ENTITY_PAGES = "entity_pages"

# Maps each importable collection to its target table.
COLLECTIONS = {
    **{
        table: table
        for table in TABLES
        if table not in ("submission_messages", "named_records")
    },
    **dict.fromkeys(NAMED_COLLECTIONS, "named_records"),
    USER_PAGES: "user_roles",
    ENTITY_PAGES: "entities",
}


class ImportCounts(NamedTuple):
    """Counts of imported and rejected records. Rejected records remain in the landing table."""

    documents: int
    without_id: int
    damaged_lines: int


def write_to_landing(
    parsed_df: DataFrame, landing_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write parsed JSON lines to Parquet and return `(documents, malformed_lines)`.

    The landing table's `part=intact` and `part=quarantine` partitions are written in a single pass.
    """
    partition = F.when(F.isnull("damaged_line"), INTACT).otherwise(QUARANTINE)
    landing_table = Export(parsed_df.sparkSession, landing_dir)
    landing_table.replace(
        parsed_df.withColumn("part", partition), partition_by=["part"]
    )
    landing_df = landing_table.read()
    return (
        landing_df.filter(F.col("part") == INTACT).select("document.*"),
        landing_df.filter(F.col("part") == QUARANTINE).select("damaged_line"),
    )


def import_documents(
    spark: SparkSession, collection: str, input_dir: str, landing_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Convert a collection's database export to the input table schema and write it to landing."""
    reader = document_reader(collection)
    parsed_df = read_json_lines(
        spark, input_dir, reader.source_type, with_wrapped_fractions
    )
    return write_to_landing(
        parsed_df.withColumn("document", reader.convert(F.col("document"))), landing_dir
    )


def import_collection(
    spark: SparkSession,
    settings: Settings,
    collection: str,
    path: str,
    merge: bool = False,
) -> ImportCounts:
    """Overwrite an input table with an export of one of the `COLLECTIONS`, or upsert if `merge`.

    Named collections and entity pages each populate only part of a table, so they are always
    upserted. Entities exported without telemetry keep their existing telemetry.
    """
    tables = Tables(spark, settings.data_dir)
    table = COLLECTIONS[collection]
    documents, malformed_count = _read_export(tables, settings, collection, path)
    target_table = tables.imported(table)
    latest_df = _deduplicate_documents(
        filter_not_null(documents, *target_table.key), table
    )
    if collection == "entities" and (target_table.exists() or tables.has_plain(table)):
        latest_df = _with_stored_telemetry(latest_df, tables.read(table))
    if merge or collection in (*NAMED_COLLECTIONS, ENTITY_PAGES):
        if not target_table.exists() and tables.has_plain(table):
            target_table.replace(_deduplicate_documents(tables.read(table), table))
        target_table.upsert(latest_df)
    else:
        target_table.replace(latest_df)
    total_count, valid_count = documents.agg(
        F.count("*"), F.count(target_table.key[-1])
    ).first()
    return ImportCounts(valid_count, total_count - valid_count, malformed_count)


def ingest_projects(spark: SparkSession, input_dir: str, landing_dir: str) -> DataFrame:
    """Write projects to landing and return each one's task, subtask and attachment counts.

    The export must already use the table's field names.
    """
    projects, _ = write_to_landing(
        read_json_lines(spark, input_dir, table_schema("projects")), landing_dir
    )
    return projects.select(
        "project_id",
        "title",
        "meta_information.goal",
        "updated_at",
        *alias_columns(
            task_count=arrays.length("tasks"),
            sub_task_count=arrays.total("tasks.children", F.array_size),
            attachment_count=arrays.total("tasks.attachments", F.array_size),
        ),
    )


def ingest_user_pages(
    spark: SparkSession, pages_dir: str, role_names: DataFrame
) -> DataFrame:
    """Flatten search result pages to one row per user hit, role and entity, with the role title."""
    assignments = role_assignments(read_user_pages(spark, pages_dir), role_names)
    return assignments.select(
        "user_id", "role_id", "role_code", "entity_id", "role_title"
    )


def ingest_entity_pages(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Flatten search result pages to one row per telemetry object, with its entity and places."""
    telemetry_df = telemetry_objects(read_entity_pages(spark, pages_dir))
    return telemetry_df.select("entity_id", "object_no", *member_columns(PLACE_KEYS))


def _read_export(
    tables: Tables, settings: Settings, collection: str, path: str
) -> tuple[DataFrame, int]:
    """Return an export's rows in the target table schema, along with its malformed line count."""
    if collection == USER_PAGES:
        return read_user_pages(tables.spark, path), 0
    if collection == ENTITY_PAGES:
        existing_df = tables.read("entities").drop("telemetry_entities")
        return (
            read_entity_pages(tables.spark, path).join(
                existing_df, "entity_id", "left"
            ),
            0,
        )
    landing_dir = f"{settings.output_dir}/landing/{collection}"
    documents, malformed_lines = import_documents(
        tables.spark, collection, path, landing_dir
    )
    if collection in NAMED_COLLECTIONS:
        documents = documents.withColumn("collection", F.lit(collection))
    return documents, malformed_lines.count()


def _with_stored_telemetry(entities: DataFrame, existing_df: DataFrame) -> DataFrame:
    telemetry_df = existing_df.selectExpr(
        "entity_id", "telemetry_entities AS stored_telemetry"
    )
    return (
        entities.join(telemetry_df, "entity_id", "left")
        .withColumn(
            "telemetry_entities", F.coalesce("telemetry_entities", "stored_telemetry")
        )
        .drop("stored_telemetry")
    )


def _deduplicate_documents(documents: DataFrame, table: str) -> DataFrame:
    """Deduplicate by table key, except in `user_roles`, where a user can have many search hits."""
    if table == "user_roles":
        return documents
    if "updated_at" in documents.columns:
        return latest_per_key(documents, table_key(table), ["updated_at"])
    return documents.dropDuplicates(table_key(table))
