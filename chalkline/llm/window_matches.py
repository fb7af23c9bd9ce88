"""Expand suffix matches into exact duplicate windows by comparing the underlying bytes.

Each matched suffix is extracted as a segment (`piece`) covering the windows it represents.
Identical windows belong to suffixes in the same family, so a family's segments are compared in one
task. Skewed families are never sent to a single task: their segments are deduplicated first,
followed by the windows of the distinct segments.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.llm.batches import slice_by_size, positions_in_runs
from chalkline.llm.frames import (
    LOW_DISK_USAGE_CONF,
    broadcast_if_small,
    with_spark_conf,
)
from chalkline.workspace import materialize_to_table, run_folder, scratch_space

# A null `piece` marks a resolved row: the bytes from `start` to `end` are a confirmed duplicate.
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.int64(),
        "piece": pa.binary(),
    }
)
_DOCUMENT_KEYS = ["doc_id", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_SEGMENT_BATCH_SIZE = 32_768
_WINDOW_BATCH_SIZE = 65_536


def find_duplicate_spans(
    texts: DataFrame, suffixes: DataFrame, window_size: int, max_family_size: int
) -> DataFrame:
    """Return (doc_id, variant, spans) for the windows of `suffixes` that also occur earlier.

    Spans are sorted (start, end) pairs and may overlap. Families with more than `max_family_size`
    suffixes are treated as skewed.
    """
    spark = texts.sparkSession
    output_dir = run_folder(texts.sparkSession)
    texts, suffixes = (
        with_spark_conf(df, LOW_DISK_USAGE_CONF) for df in (texts, suffixes)
    )
    sorted_spans = F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans")
    with scratch_space(spark):
        duplicates = _resolve_duplicates(texts, suffixes, window_size, max_family_size)
        duplicates.groupBy(_DOCUMENT_KEYS).agg(sorted_spans).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def _resolve_duplicates(
    texts: DataFrame, suffixes: DataFrame, window_size: int, max_family_size: int
) -> DataFrame:
    skewed_families = materialize_to_table(
        suffixes.groupBy("family").count().where(F.col("count") > max_family_size)
    )
    flagged = suffixes.join(
        broadcast_if_small(skewed_families, row_bytes=32), "family", "left"
    )
    span = F.struct(
        "start", "end", F.when(F.isnull("count"), F.col("family")).alias("family")
    )
    # Suffixes arrive ordered by their leading bytes, so map-side aggregation would gain nothing.
    by_doc = (
        flagged.select(*_DOCUMENT_KEYS, span.alias("cut"))
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
    )
    doc_spans = by_doc.agg(F.collect_list("cut").alias("cuts"))
    schema = from_arrow_schema(_SEGMENT_SCHEMA)

    def run_comparison_pass(segments: DataFrame, last_pass: bool) -> DataFrame:
        partition_key = F.coalesce("family", F.xxhash64("piece"))
        keyed = segments.where("piece IS NOT NULL").withColumn("route", partition_key)
        sorted_segments = keyed.repartition("route").sortWithinPartitions(
            "route", *_POSITION_KEYS
        )
        return sorted_segments.mapInArrow(
            lambda batches: _compare_segments(batches, window_size, last_pass), schema
        )

    segments = materialize_to_table(
        texts.join(doc_spans, _DOCUMENT_KEYS).mapInArrow(_extract_segments, schema)
    )
    windows = materialize_to_table(run_comparison_pass(segments, last_pass=False))
    combined = segments.union(windows).union(
        run_comparison_pass(windows, last_pass=True)
    )
    return combined.where("piece IS NULL")


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract segments and resolve those with an earlier occurrence in the same batch slice."""
    for batch in batches:
        for batch_slice in slice_by_size(
            batch["cuts"].value_lengths().to_numpy(), _SEGMENT_BATCH_SIZE
        ):
            texts = batch[batch_slice]
            contents, doc_indices = texts[
                "content"
            ].to_pylist(), pc.list_parent_indices(texts["cuts"])
            starts, ends, families = texts["cuts"].flatten().flatten()
            bounds = zip(
                *(column.to_numpy().tolist() for column in (doc_indices, starts, ends))
            )
            substrings = [
                contents[doc_index][start:end] for doc_index, start, end in bounds
            ]
            columns = [
                *texts.select(_DOCUMENT_KEYS).take(doc_indices).columns,
                starts,
                ends,
                families,
                substrings,
            ]
            segments = _sort_by_position(
                pa.record_batch(columns, schema=_SEGMENT_SCHEMA)
            )
            is_duplicate, is_first = _flag_duplicates(
                segments["piece"], _position_arrays(segments)
            )
            yield segments.filter(is_first)
            yield _to_segment_batch(
                segments.filter(is_duplicate).select([*_POSITION_KEYS, "end"]).columns
            )


def _compare_segments(
    batches: Iterator[pa.RecordBatch], window_size: int, last_pass: bool
) -> Iterator[pa.RecordBatch]:
    """Compare segments block by block, carrying over the last `route` key's distinct segments."""
    carryover = None
    for batch in batches:
        window_counts = pc.binary_length(batch["piece"]).to_numpy() - window_size + 1
        for batch_slice in slice_by_size(window_counts, _WINDOW_BATCH_SIZE):
            block = batch[batch_slice]
            last_key = block["route"][-1]
            block = _sort_by_position(
                block if carryover is None else pa.concat_batches([carryover, block])
            )
            is_duplicate, is_first = _flag_duplicates(
                block["piece"], _position_arrays(block)
            )
            yield _to_segment_batch(
                block.filter(is_duplicate).select([*_POSITION_KEYS, "end"]).columns
            )
            distinct = block.filter(is_first)
            if not last_pass:
                yield from _compare_windows(distinct, window_size)
            carryover = distinct.filter(pc.equal(distinct["route"], last_key))


def _compare_windows(
    segments: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Emit runs of duplicate windows as resolved spans.

    First occurrences in skewed families are emitted as segments for the next pass.
    """
    lengths = pc.binary_length(segments["piece"]).to_numpy()
    window_counts = lengths - window_size + 1
    segment_indices = np.repeat(np.arange(len(segments)), window_counts)
    offsets = positions_in_runs(window_counts)
    content = np.frombuffer(b"".join(segments["piece"].to_pylist()), np.uint8)
    rows = sliding_window_view(content, window_size)[
        (np.cumsum(lengths) - lengths)[segment_indices] + offsets
    ]
    windows = pa.Array.from_buffers(
        pa.binary(window_size), len(rows), [None, pa.py_buffer(rows)]
    )
    doc_ids, variants, starts = (
        column[segment_indices] for column in _position_arrays(segments)
    )
    starts = starts + offsets
    is_duplicate, is_first = _flag_duplicates(windows, [doc_ids, variants, starts])

    continues_run = is_duplicate[1:] & is_duplicate[:-1] & (offsets[1:] > 0)
    is_run_start = is_duplicate & ~np.r_[False, continues_run]
    is_run_end = is_duplicate & ~np.r_[continues_run, False]
    yield _to_segment_batch(
        [
            doc_ids[is_run_start],
            variants[is_run_start],
            starts[is_run_start],
            starts[is_run_end] + window_size,
        ]
    )

    is_unresolved = is_first & np.array(segments["family"].is_null())[segment_indices]
    span_columns = [
        column[is_unresolved]
        for column in (doc_ids, variants, starts, starts + window_size)
    ]
    yield _to_segment_batch(span_columns, windows.filter(is_unresolved))


def _flag_duplicates(
    values: pa.Array, positions: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (is_duplicate, is_first) masks for values sorted by position.

    A duplicate is a value that also occurs at an earlier position. If a first occurrence is listed
    twice at the same position, the second entry is in neither mask.
    """
    codes = values.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    first_indices = np.flatnonzero(is_first)[codes]
    return (
        np.any([column != column[first_indices] for column in positions], axis=0),
        is_first,
    )


def _sort_by_position(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.sort_by([(name, "ascending") for name in _POSITION_KEYS])


def _position_arrays(segments: pa.RecordBatch) -> list[np.ndarray]:
    return [segments[name].to_numpy() for name in _POSITION_KEYS]


def _to_segment_batch(
    span_columns: Iterable, contents: pa.Array | None = None
) -> pa.RecordBatch:
    columns = [pa.array(column) for column in span_columns]
    nulls = pa.nulls(len(columns[0]))
    all_columns = [*columns, nulls, nulls if contents is None else contents]
    return pa.record_batch(all_columns, names=_SEGMENT_SCHEMA.names).cast(
        _SEGMENT_SCHEMA
    )
