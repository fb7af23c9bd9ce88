"""Column expressions and DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.shape import alias_columns

WHITESPACE_CHARS = r" \t\n\x0B\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# For steps that materialize a table: compress with zstd and clean up shuffle files immediately.
LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def sanitized_text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def extract_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key(docs: DataFrame) -> Column:
    """Return a non-null key for joining results back to their rows. Only duplicates share a key."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"].cast("string")).alias("text_hash"),
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_with_text(
    packed_df: DataFrame, text: Column, **extra_columns: Column
) -> DataFrame:
    """Unpack `row`, replace its text and recompute `n_chars`, if present, where the text changed."""
    updates = {"text": text, **extra_columns}
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.when(
            text != F.col("row.text"),
            F.length(text).cast(row_schema["n_chars"].dataType),
        )
        updates["n_chars"] = F.coalesce(length, "row.n_chars")
    original_columns = {
        name: F.col("row")[name]
        for name in row_schema.names
        if name.lower() not in extra_columns
    }
    return packed_df.select(alias_columns(original_columns | updates))


def broadcast_if_small(materialized_df: DataFrame, row_bytes: int) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it fits the size limit.

    Larger tables use a sort-merge join, where Spark splits skewed partitions.
    """
    can_broadcast = materialized_df.count() * row_bytes <= MAX_BROADCAST_BYTES
    return materialized_df.hint("broadcast" if can_broadcast else "merge")


def with_adaptive_broadcasts(df: DataFrame) -> DataFrame:
    """Return `df` in a session that chooses broadcast joins from AQE runtime statistics only.

    Spark's static estimates use compressed file sizes and ignore explodes, so they can be a hundred
    times too low.
    """
    static_key, adaptive_key = (
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    )
    conf = df.sparkSession.conf
    threshold = conf.get(adaptive_key, None) or conf.get(static_key)
    return with_spark_conf(df, {static_key: "-1", adaptive_key: threshold})


def with_spark_conf(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return `df` in an isolated session, so that the config overrides affect no other query."""
    spark = df.sparkSession.newSession()
    view_name = f"chalkline_{uuid.uuid4().hex}"
    inherited_conf = spark.conf.getAll
    for key, value in {**df.sparkSession.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            spark.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
