"""Near-duplicate detection with MinHash LSH, without enumerating all pairs in a bucket.

Documents are first deduplicated by shingle set. Each bucket member is then compared with the pivot,
the member with the smallest id, which connects a near-duplicate group in linear time. Buckets that
still span multiple components are searched exhaustively for cross-component edges, in tiles of
bounded size. Candidate pairs are filtered by signature, then verified on the full shingle sets.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import with_text_results
from chalkline.llm.bucket_search import find_cross_component_edges
from chalkline.llm.frames import (
    broadcast_if_small,
    document_key,
    sanitized_text,
    with_adaptive_broadcasts,
)
from chalkline.llm.minhash import MinHasher, SimilarityConfig
from chalkline.llm.stars import connected_components
from chalkline.operators.joins import join_aggregate
from chalkline.workspace import materialize_to_table

_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_digest": pa.binary(), "signature": pa.binary()}
)

# Weight texts by size, so that a long text uses as much tile capacity as several short ones.
_BYTES_PER_WEIGHT = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 256,
) -> DataFrame:
    """Return each row's doc_id, n_shingles, `component_id` (its group's smallest id) and `kept`.

    Null texts and texts without words match nothing. Rows that share an id form one node, connected
    through any of their texts. Rows with a null id skip matching and are kept with a null component.

    Long texts are not truncated, and the similarity threshold is inclusive. Other columns are
    ignored, and empty input produces empty output.
    """
    hasher = MinHasher(similarity)
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", document_key(docs).alias("key")
    )
    texts = with_adaptive_broadcasts(texts)
    sketched_texts = with_text_results(
        texts, lambda: lambda batch: [*map(hasher.sketch, batch)], _SKETCH_TYPE
    )
    sketches = materialize_to_table(sketched_texts.drop("text"))

    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = valid_sketches.groupBy("set_digest", "signature").agg(
        F.min("key").alias("key")
    )
    shingle_sets = materialize_to_table(
        distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
    )
    representatives = shingle_sets.selectExpr("set_digest", "key.doc_id AS owner")
    exact_match_edges = valid_sketches.join(representatives, "set_digest").select(
        "doc_id", "owner"
    )
    components = connected_components(
        exact_match_edges.union(
            _find_similarity_edges(shingle_sets, texts, similarity, tile_size)
        )
    )

    labelled_docs = sketches.join(components, F.col("doc_id") == F.col("node"), "left")
    return labelled_docs.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, unchanged, with one per non-null id."""
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy(F.col("doc_id").alias("listed"), "kept").count()
    duplicate_ids = materialize_to_table(id_counts.filter("NOT kept OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("listed"), row_bytes=32)
        return docs.join(ids, docs["doc_id"] == ids["listed"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    ids_to_deduplicate = duplicate_ids.filter("kept")
    if ids_to_deduplicate.count() == 0:
        return unique_docs
    return unique_docs.union(
        filter_by_ids(ids_to_deduplicate, "left_semi").dropDuplicates(["doc_id"])
    )


def _find_similarity_edges(
    shingle_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Find similarity edges between the representative documents of distinct shingle sets."""
    band_width = similarity.rows_per_band
    bands = shingle_sets.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_width} + 1, {band_width})) AS bucket"
    bands = bands.selectExpr("set_no", "key.doc_id", "band", bucket_expr)
    bucket_stats = bands.groupBy("bucket").agg(
        F.min_by("set_no", "doc_id").alias("pivot"), F.count("*").alias("size")
    )
    bucket_members = materialize_to_table(
        join_aggregate(bands.drop("doc_id"), bucket_stats.filter("size > 1"), "bucket")
    )

    candidate_sets = shingle_sets.join(
        bucket_members.select("set_no").distinct(), "set_no"
    )
    weight = F.ceil(F.octet_length("text") / _BYTES_PER_WEIGHT).alias("weight")
    text = sanitized_text().alias("text")
    candidate_texts = candidate_sets.join(texts, "key").dropDuplicates(["key"])
    candidates = materialize_to_table(
        candidate_texts.select("set_no", "doc_id", "signature", text, weight)
    )

    pivot_pairs = bucket_members.selectExpr("pivot AS a", "set_no AS b").filter(
        "a != b"
    )
    components = connected_components(
        _verify_candidate_pairs(pivot_pairs, candidates, similarity)
    )
    labels = candidates.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).selectExpr("set_no", "weight", "coalesce(root, doc_id) AS component")
    non_pivot_members = bucket_members.filter("size > 2 AND set_no != pivot").join(
        labels, "set_no"
    )
    return components.union(
        find_cross_component_edges(non_pivot_members, candidates, similarity, tile_size)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the doc ids of set pairs (a, b) that pass the signature and exact Jaccard checks."""
    pairs = pairs.select("a", "b").distinct()
    candidate_lookup = candidates.select(
        "set_no", F.struct("doc_id", "signature", "text")
    )
    for join_key in ("a", "b"):
        pairs = pairs.join(
            candidate_lookup.toDF(join_key, f"{join_key}_side"), join_key
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)

        def is_near_duplicate(a: dict, b: dict) -> bool:
            signature_a, signature_b = (
                np.frombuffer(side["signature"], np.uint8) for side in (a, b)
            )
            if (
                np.count_nonzero(signature_a == signature_b)
                < similarity.least_agreement
            ):
                return False
            return similarity.links(get_shingles(a["text"]), get_shingles(b["text"]))

        for batch in batches:
            match_mask = [
                is_near_duplicate(a.as_py(), b.as_py()) for a, b in zip(*batch.columns)
            ]
            id_pairs = pa.record_batch(
                [side.field("doc_id") for side in batch.columns], ["a", "b"]
            )
            yield id_pairs.filter(pa.array(match_mask, pa.bool_()))

    return pairs.select("a_side", "b_side").mapInArrow(verify_batches, "a long, b long")
