"""Builds a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is materialized to shared storage, so executor loss recomputes only part of one stage.
Every stage processes whole texts, preserves extra columns and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chalkline.llm.decontamination import drop_contaminated
from chalkline.llm.frames import read_table
from chalkline.llm.mixing import build_mixed_documents, plan_mix
from chalkline.llm.near_duplicates import drop_near_duplicates
from chalkline.llm.pii import mask_pii
from chalkline.llm.quality import drop_low_quality
from chalkline.llm.queries import SOURCE_WEIGHTS
from chalkline.session import build_session
from chalkline.workspace import materialize_to_table, scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers within each language and source.

    A null language or source forms its own group. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by 80% five-word shingle overlap.

    Duplicate rows collapse to one. Rows with no ID or no words are never matched and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Each row is evaluated on its own text, regardless of ID. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept, and null texts stay null."""
    return mask_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per epoch it is sampled in, with its `slot` in the training order.

    Existing `epoch`, `slot` and `taken` columns are overwritten. Duplicate rows count as separate
    documents, null counts as its own source, and texts with no words are dropped.
    """
    return build_mixed_documents(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the mix")
    arguments = parser.parse_args()
    session = build_session("corpus pipeline")
    with scratch_space(session):
        run(session, arguments.data_dir).write.parquet(arguments.output_dir)
