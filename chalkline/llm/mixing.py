"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split
into fixed-size blocks. The mix is a sequence of slots. Slot i is assigned a source by looking up the
i-th van der Corput point in the sources' cumulative shares, and a source's n-th slot gets its n-th
block. This keeps each source close to its share in every contiguous range of slots, not just overall.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.arrays import bind
from chalkline.llm.frames import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key,
    extract_matches,
    unpack_with_text,
    pack_row,
    sanitized_text,
)
from chalkline.operators.joins import join_aggregate
from chalkline.operators.ordered import (
    RunningAggregate,
    with_row_numbers,
    with_running_aggregates,
)
from chalkline.workspace import materialize_to_table

WeightFunction = Callable[[Column, Column], Column]

_POINTS_PER_CELL = 64
_NEXT_WORD_PATTERN = rf"\G[{WHITESPACE_CHARS}]*+{WORD_PATTERN}"
_DUPLICATE_KEYS = ["key", "origin"]
_DOCUMENT_KEYS = [*_DUPLICATE_KEYS, "entry"]
_USAGE_COLUMNS = ("epoch", "slot", "taken")


class MixPlan(NamedTuple):
    """The per-document usage and block schedule of a mix.

    `documents` has one row per input row: doc_id, source, size, source_size, target and taken.
    `schedule` has one row per document segment in a block: slot, source, doc_id, epoch, first_word
    (zero-based) and words. In both, (key, origin, entry) identifies an input row, even a duplicate.
    `repeated` lists the (key, origin) pairs shared by multiple rows.
    """

    documents: DataFrame
    schedule: DataFrame
    repeated: DataFrame


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    return lambda source, rank: F.lit([float(weight) for weight in weights])[
        rank % len(weights)
    ]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    weight_map = F.map_from_arrays(
        F.lit([*weights]), F.lit([*map(float, weights.values())])
    )
    return lambda source, rank: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus word count, using doc_id, text and source.

    Each source is capped at `max_epochs` passes, and any shortfall is redistributed to the others
    by weight. Targets are rounded to whole words, so a source's last block may be shorter and one
    document may be truncated. Null is treated as a separate source. Documents without words and
    sources with zero weight contribute nothing. Every row counts as a document, even if its id is
    null or duplicated. The mix is deterministic for a given input and seed.

    Null texts have no words, and long texts span multiple blocks. Other columns are ignored, and
    empty input produces an empty mix.
    """
    word_count = F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = _materialize_with_row_ids(
        docs.select(
            document_key(docs).alias("key"),
            _source_join_key(),
            word_count.alias("size"),
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    sources = materialize_to_table(_with_block_quotas(targets, block_words))

    shuffled = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "key"))
    running_sizes = with_running_aggregates(
        shuffled, ["origin"], ["lot", "key", "row_no"], RunningAggregate(F.sum, "size")
    )
    doc_offsets = materialize_to_table(
        running_sizes.select(
            "key", "origin", "size", F.nvl("size_before", F.lit(0)).alias("entry")
        )
    ).join(sources, "origin")

    segments = _split_into_segments(doc_offsets, max_epochs, block_words)
    schedule = materialize_to_table(
        segments.join(_assign_slots(sources), ["origin", "block"]).drop("block")
    )
    word_usage = schedule.groupBy(_DOCUMENT_KEYS).agg(F.sum("words").alias("taken"))
    documents = doc_offsets.join(word_usage, _DOCUMENT_KEYS, "left").fillna(
        {"taken": 0}
    )
    common_columns = ("key.doc_id", "origin.source", "size", *_DOCUMENT_KEYS)
    return MixPlan(
        documents.select(*common_columns, "source_size", "target", "taken"),
        schedule.select(*common_columns, "slot", "epoch", "first_word", "words"),
        doc_sizes.groupBy(_DUPLICATE_KEYS).count().filter("count > 1").drop("count"),
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `docs` once per `epoch` in which the mix uses it.

    Adds the document's starting `slot` and the number of words used, `taken`. A partially used
    document (at most one per source) is truncated to that many words.
    """
    epoch_usage = plan.schedule.groupBy(*_DOCUMENT_KEYS, "size", "epoch").agg(
        F.min("slot").alias("slot"), F.sum("words").alias("taken")
    )
    usage = epoch_usage.groupBy(*_DOCUMENT_KEYS, "size").agg(
        F.collect_list(F.struct(*_USAGE_COLUMNS)).alias("uses")
    )
    packed_docs = docs.filter("text != ''").select(
        pack_row(), document_key(docs).alias("key"), _source_join_key()
    )

    words = extract_matches(F.col("row.text"), _NEXT_WORD_PATTERN)
    truncated_text = F.array_join(F.slice(words, 1, F.col("taken")), "")
    text = F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    doc_epochs = _join_usage(packed_docs, usage, plan.repeated).select(
        "row", "size", F.inline("uses")
    )
    return unpack_with_text(
        doc_epochs, text, **{name: F.col(name) for name in _USAGE_COLUMNS}
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix as text blocks: one row per `slot`, with its source, `words` and `passages`.

    A passage is a (doc_id, text) struct holding the segment of a document within the block.
    """
    segment_struct = F.struct("slot", "source", "epoch", "entry", "first_word", "words")
    doc_segments = plan.schedule.groupBy(_DOCUMENT_KEYS).agg(
        F.collect_list(segment_struct).alias("stretches")
    )
    texts = docs.select(document_key(docs).alias("key"), "text").dropDuplicates(["key"])

    def with_segment_texts(words: Column) -> Column:
        def add_text(segment: Column) -> Column:
            segment_words = F.slice(words, segment["first_word"] + 1, segment["words"])
            return segment.withField("text", F.array_join(segment_words, ""))

        return F.transform("stretches", add_text)

    exploded_segments = F.inline(
        bind(extract_matches(F.col("text"), _NEXT_WORD_PATTERN), with_segment_texts)
    )
    passages = doc_segments.join(texts, "key").select("key.doc_id", exploded_segments)
    passage = F.struct("epoch", "entry", F.struct("doc_id", "text").alias("passage"))
    return passages.groupBy("slot", "source").agg(
        F.sum("words").alias("words"),
        F.sort_array(F.collect_list(passage))["passage"].alias("passages"),
    )


def _join_usage(
    docs: DataFrame, usage: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Join documents to their usage, matching the n-th copy of a duplicate to the n-th entry."""
    duplicate_keys = materialize_to_table(duplicate_keys)
    if duplicate_keys.isEmpty():
        return docs.join(usage, _DUPLICATE_KEYS)
    unique_docs = join_aggregate(
        docs, usage.join(duplicate_keys, _DUPLICATE_KEYS, "left_anti"), _DUPLICATE_KEYS
    )

    duplicate_docs, duplicate_usage = (
        df.join(duplicate_keys, _DUPLICATE_KEYS, "left_semi") for df in (docs, usage)
    )
    duplicate_docs = _materialize_with_row_ids(
        duplicate_docs.withColumn("lot", F.xxhash64(F.col("row").cast("string")))
    )
    duplicate_docs = with_row_numbers(
        duplicate_docs, _DUPLICATE_KEYS, ["lot", "row_no"], "copy"
    )
    duplicate_usage = with_row_numbers(
        duplicate_usage, _DUPLICATE_KEYS, ["entry"], "copy"
    )
    return unique_docs.union(
        duplicate_docs.join(duplicate_usage, [*_DUPLICATE_KEYS, "copy"]).select(
            unique_docs.columns
        )
    )


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` with a `row_no` tiebreaker, so a sort can spread equal keys across tasks."""
    return materialize_to_table(
        df.withColumn("row_no", F.monotonically_increasing_id())
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: WeightFunction, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count: its weight times a common scale, up to its cap.

    The scale is found by water-filling. Each candidate assumes that the first sources to saturate
    are capped and the others share the remaining budget. No candidate exceeds the true scale and
    one equals it, so the maximum is correct.
    """
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ranked = with_row_numbers(sources, [], [F.asc_nulls_last("origin.source")], "rank")
    weight = F.greatest(weights(F.col("origin.source"), F.col("rank")), F.lit(0.0))
    weighted = ranked.withColumns(
        {"weight": weight, "cap": F.col("source_size") * max_epochs}
    )

    saturation_order = [F.try_divide("cap", "weight").asc_nulls_last(), "rank"]
    running_totals = with_running_aggregates(
        weighted,
        [],
        saturation_order,
        RunningAggregate(F.sum, "cap"),
        RunningAggregate(F.sum, "weight"),
    )
    remaining_budget = (
        f"cap_total * {total_share / max_epochs}D - coalesce(cap_before, 0)"
    )
    candidate_scale = (
        f"try_divide({remaining_budget}, weight_total - coalesce(weight_before, 0))"
    )
    (scale,) = (
        running_totals.filter("weight > 0")
        .selectExpr(f"max({candidate_scale})")
        .first()
    )
    target = F.least("cap", F.col("weight") * (scale or 0.0)).alias("target")
    return weighted.select("origin", "rank", "source_size", target)


def _with_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota`, block count (`blocks`) and block offset (`blocks_before`)."""
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    return with_running_aggregates(
        quotas, [], ["rank"], RunningAggregate(F.sum, "blocks")
    ).fillna({"blocks_before": 0})


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each `slot` to a source, with the slot's rank within that source as `block`.

    The first 2^k van der Corput points cover each multiple of 2^-k once, so every source gets
    exactly one slot per block. Points beyond the last source leave gaps in the slot numbers.
    """
    bits = max(1, ((sources.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length())
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = (
        sources.sparkSession.range(2**bits)
        .select("id", bit_reversed)
        .toDF("slot", "point")
    )

    # Bin the points into cells to turn the range join against sources into an equi-join.
    range_start = "blocks_before"
    range_end = "(blocks_before + blocks - 1)"
    cells_expr = f"explode(sequence({range_start} DIV {_POINTS_PER_CELL}, {range_end} DIV {_POINTS_PER_CELL}))"
    source_ranges = sources.filter("blocks > 0").selectExpr(
        "origin", range_start, "blocks", f"{cells_expr} AS cell"
    )
    binned_points = points.withColumn("cell", F.expr(f"point DIV {_POINTS_PER_CELL}"))
    slots = join_aggregate(binned_points, source_ranges, "cell").filter(
        f"point BETWEEN {range_start} AND {range_end}"
    )

    return with_row_numbers(
        slots.select("origin", "slot"), ["origin"], ["slot"], "block"
    )


def _split_into_segments(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents into segments at block boundaries, up to each source's quota."""
    doc_epochs = doc_offsets.selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    doc_epochs = doc_epochs.withColumn("low", F.expr("epoch * source_size + entry"))
    doc_epochs = doc_epochs.withColumn(
        "high", F.expr("least(low + size, quota)")
    ).filter("low < high")
    blocks_expr = f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words})) AS block"
    segment_start = f"greatest(low, block * {block_words})"
    return doc_epochs.selectExpr("*", blocks_expr).selectExpr(
        *_DOCUMENT_KEYS,
        "size",
        "epoch",
        "block",
        f"{segment_start} - low AS first_word",
        f"least(high, (block + 1) * {block_words}) - {segment_start} AS words",
    )
