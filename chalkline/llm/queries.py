"""Report queries, one per corpus operator, over the tables in a data directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Reports contain counts and digests instead of
text, so two runs or two versions of a corpus are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.decontamination import compute_benchmark_overlap
from chalkline.llm.frames import read_table, sanitized_text
from chalkline.llm.language import fit_language_model, with_languages
from chalkline.llm.minhash import SimilarityConfig
from chalkline.llm.mixing import plan_mix, round_robin_weights
from chalkline.llm.near_duplicates import find_near_duplicate_groups
from chalkline.llm.pii import BASE_KINDS, with_pii_spans
from chalkline.llm.quality import evaluate_quality
from chalkline.llm.repeats import deduplicate_substrings
from chalkline.llm.tokens import with_token_counts
from chalkline.llm.toxicity import fit_toxicity_model, with_toxicity
from chalkline.llm.warc import read_archives, write_archives
from chalkline.workspace import run_folder

SOURCE_WEIGHTS = round_robin_weights([3, 1, 2])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report email, IP address, card and phone number counts and all PII spans per document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, linking those that share 80% of word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Report byte and token counts per document. Defaults to the byte BPE in $TOKENIZER_DIR."""
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    return with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and quality result for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop(
        "key", "lang", "source"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans, training on non-holdout labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(
        docs, labels.select("doc_id", "toxic").filter(~_is_holdout())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_holdout(), "score", predicted, _as_json("toxic_spans")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report substring deduplication results per document, using a 100-byte window."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, and read the records back."""
    archive_dir = run_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the number of items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted languages, training on non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_languages(docs, fit_language_model(docs.filter(~_is_holdout())))
    return predictions.select(
        "doc_id", _is_holdout(), "lang_pred", "score", _as_json("languages")
    )


def _is_holdout() -> Column:
    """Flag rows held out from training: a deterministic 20% of ids, plus rows with a null id."""
    in_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return F.coalesce(in_holdout, F.lit(True)).alias("held_out")


def _as_json(name: str) -> Column:
    return F.to_json(name).alias(name)
