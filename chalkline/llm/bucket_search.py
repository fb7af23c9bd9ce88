"""Exact similarity search in MinHash buckets that still span multiple connected components.

Each bucket is partitioned into tiles. A tile pairs a bounded subset of the *minority* members,
those outside the largest component, with a bounded subset of all members. Pairs are only generated
within a tile. The first pass compares signatures to find members with a candidate match, and the
second fetches their texts and compares full shingle sets. Only cross-component edges are emitted.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.llm.minhash import SimilarityConfig
from chalkline.operators.joins import join_aggregate

_TILE_KEYS = ["bucket", "row", "column"]


def find_cross_component_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Return enough edges (a, b) to connect all components that have similar members in a bucket.

    `members` has bucket, band, set_no, component and weight. `candidates` has the signature and
    text for each set_no. Each side of a tile has a total member weight of about `tile_size`.
    """
    tiled_members = _assign_tiles(members, tile_size)
    output_columns = tiled_members.columns

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        has_match = np.zeros(len(tile), bool)
        for probe, matches in _find_candidate_matches(tile, similarity):
            has_match[probe] = has_match[matches] = True
        return tile.filter(has_match).select(output_columns)

    def find_spanning_edges(tile: pa.RecordBatch) -> pa.RecordBatch:
        get_shingles = cache(
            lambda member: similarity.shingles(tile["text"][member].as_py())
        )
        old_labels = tile["component"].to_numpy()
        new_labels = old_labels.copy()
        for probe, matches in _find_candidate_matches(tile, similarity):
            for match in matches.tolist():
                is_disconnected = new_labels[probe] != new_labels[match]
                if is_disconnected and similarity.links(
                    get_shingles(probe), get_shingles(match)
                ):
                    new_labels[new_labels == new_labels[probe]] = new_labels[match]
        return pa.record_batch({"a": old_labels, "b": new_labels}).filter(
            old_labels != new_labels
        )

    with_signatures = tiled_members.join(
        candidates.select("set_no", "signature"), "set_no"
    )
    prefiltered = _map_tiles(
        with_signatures, filter_candidates, tiled_members.schema.toNullable()
    )
    with_texts = prefiltered.join(
        candidates.select("set_no", "signature", "text"), "set_no"
    )
    return _map_tiles(with_texts, find_spanning_edges, "a long, b long")


def _assign_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign each member to a tile column, and each minority member to a tile row as a probe.

    Probes are flagged by the `seeker` column and minority members by `is_outsider`.
    """
    components = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = components.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_size).alias("rows"),
        F.ceil(F.sum("weight") / tile_size).alias("columns"),
    )
    unresolved = join_aggregate(members, buckets.filter("rows > 0"), "bucket")

    def make_cell(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("seeker")
        )

    def make_indices(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    tile_row, tile_column = (
        F.pmod(F.xxhash64("set_no"), count) for count in ("rows", "columns")
    )
    is_minority = F.col("component") != F.col("largest")
    column_cells = F.transform(
        make_indices("rows"), lambda row: make_cell(row, tile_column, False)
    )
    row_cells = F.transform(
        make_indices("columns"), lambda column: make_cell(tile_row, column, True)
    )
    cells = F.inline(
        F.when(is_minority, F.concat(column_cells, row_cells)).otherwise(column_cells)
    )
    minority_flag = is_minority.alias("is_outsider")
    return unresolved.select(
        "bucket", "band", "set_no", "component", minority_flag, cells
    )


def _map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (
                pa.RecordBatch.from_struct_array(tile.values) for tile in batch["tile"]
            )
            yield pa.concat_batches([*map(func, tiles)])

    tiles = members.groupBy(_TILE_KEYS).agg(
        F.collect_list(F.struct(*members.columns)).alias("tile")
    )
    return tiles.select("tile").mapInArrow(process_batches, schema)


def _find_candidate_matches(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's index with the indices of its signature matches in other components.

    Probes without matches are skipped. To avoid duplicates, a pair is only reported in its first
    shared band, and a pair of minority members in only one direction.
    """
    set_ids, components, is_minority, is_probe = (
        np.array(tile[name])
        for name in ("set_no", "component", "is_outsider", "seeker")
    )
    minhashes = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    signatures = minhashes.reshape(-1, similarity.bands, similarity.rows_per_band)
    band = tile["band"][0].as_py()
    for probe in np.flatnonzero(is_probe).tolist():
        is_eligible = ~is_probe & (~is_minority | (set_ids < set_ids[probe]))
        candidates = np.flatnonzero(is_eligible & (components != components[probe]))
        is_equal = signatures[candidates] == signatures[probe]
        is_similar = is_equal.sum(axis=(1, 2)) >= similarity.least_agreement
        if len(
            matches := candidates[
                is_similar & ~is_equal[:, :band].all(axis=2).any(axis=1)
            ]
        ):
            yield probe, matches
