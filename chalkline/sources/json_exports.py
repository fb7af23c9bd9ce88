"""Readers for external JSON exports: JSON Lines documents and paginated search results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chalkline.functions import arrays
from chalkline.functions.text import is_true
from chalkline.sources.schemas import table_schema

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}

_USER_HIT_SCHEMA = "userId string, roles array<struct<roleId string, code string, entities array<string>>>"
_ENTITY_HIT_SCHEMA = "_id string, telemetry_entities string"


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    preprocess: Callable[[Column], Column] = lambda line: line,
) -> DataFrame:
    """Return one row per non-blank line, with either a parsed `document` or a raw `damaged_line`.

    Undeclared fields are ignored. A line is corrupt if it isn't a single JSON object or a value
    doesn't match its declared type; no partial document is returned. Timestamps without an offset
    are treated as UTC. `preprocess` transforms each line before parsing.
    """
    # Spark's parser ignores anything after the first JSON value. Wrapping the line in an envelope
    # with a trailing sentinel verifies in one parse that it holds exactly one value.
    envelope_schema = (
        StructType()
        .add("documents", ArrayType(schema))
        .add("mark", "long")
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    line = F.col("value")
    sentinel = F.xxhash64("value")
    envelope = F.format_string(
        '{"documents":[%s],"mark":%s}', preprocess(line), sentinel
    )
    lines = spark.read.text(path).filter(line.rlike(r"\S"))
    parsed = lines.withColumn(
        "parsed", F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    document = arrays.first("parsed.documents")
    is_valid = is_true(
        F.isnull(f"parsed.{_CORRUPT_RECORD_COLUMN}")
        & (F.col("parsed.mark") == sentinel)
        & (F.array_size("parsed.documents") == 1)
        & document.isNotNull()
    )
    return parsed.select(
        F.when(is_valid, document).alias("document"),
        F.when(~is_valid, line).alias("damaged_line"),
    )


def read_user_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the hits from all user index result pages into the `user_roles` schema."""
    roles = F.col("roles").cast(table_schema("user_roles")["roles"].dataType)
    users = _read_hits(spark, path, _USER_HIT_SCHEMA)
    return users.select(F.col("userId").alias("user_id"), roles.alias("roles"))


def read_entity_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read entity index hits as `entity_id` and `telemetry_entities` (a JSON string)."""
    return _read_hits(spark, path, _ENTITY_HIT_SCHEMA).withColumnRenamed(
        "_id", "entity_id"
    )


def _read_hits(spark: SparkSession, path: str, hit_schema: str) -> DataFrame:
    """Read one result page per line. Fail fast on a corrupt page to avoid losing its hits."""
    page_schema = (
        f"hits struct<hits array<struct<_source struct<data struct<{hit_schema}>>>>>"
    )
    return spark.read.json(path, page_schema, mode="FAILFAST").selectExpr(
        "inline(hits.hits._source.data)"
    )
