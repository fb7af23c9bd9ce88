"""Join helpers for selective lookups in large tables, skewed keys and very wide rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chalkline.operators.shape import alias_columns

MAX_PUSHED_KEYS = 1_000
MAX_PUSHED_BYTES = 128 * 1024
MAX_PUSHED_RANGES = 64
MAX_LISTED_FILES = 10_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64

# An id prefix of three hex digits spans about twelve days, and one of two about half a year.
_RANGE_LENGTHS = (3, 2)


def filter_by_keys(
    table: DataFrame, keys: DataFrame, max_broadcast_keys: int | None = None
) -> DataFrame:
    """Filter `table` to rows whose id is in `keys`, a single string column of the same name.

    The strategy depends on the number and size of the keys. A small set is pushed down as an IN
    predicate, so Parquet can skip row groups using dictionaries and Bloom filters. A larger set is
    broadcast to avoid shuffling the table, and its key ranges are pushed down. Beyond that, both
    sides are shuffled. Both join strategies first scan only the id column to prune files with no
    matches.

    Exceeding `max_broadcast_keys` forces a shuffled hash join, which avoids sorting wide rows.
    """
    (key_col,) = keys.columns
    keys = keys.dropna()
    ranges = _key_ranges(keys, key_col)
    key_count, total_bytes = (
        sum(key_range[metric] for key_range in ranges) for metric in ("keys", "bytes")
    )
    if key_count == 0:
        return table.filter(F.lit(False))
    if key_count <= MAX_PUSHED_KEYS and total_bytes <= MAX_PUSHED_BYTES:
        key_literals = sorted({_hex_literal(key) for (key,) in keys.collect()})
        return table.filter(f"`{key_col}` IN ({','.join(key_literals)})")
    range_predicates = (
        f"`{key_col}` >= {_hex_literal(key_range.low)} AND `{key_col}` <= {_hex_literal(key_range.high)}"
        for key_range in ranges
    )
    if max_broadcast_keys is not None and key_count > max_broadcast_keys:
        keys = keys.distinct().hint("shuffle_hash")
    else:
        keys = (
            F.broadcast(keys) if total_bytes <= MAX_BROADCAST_BYTES else keys.distinct()
        )
    return _prune_files_by_keys(table.filter(" OR ".join(range_predicates)), keys).join(
        keys, key_col, "left_semi"
    )


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate over the same key, keeping skew join optimization available.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle.
    An aggregate is already partitioned by its key and would not be shuffled, so it is repartitioned
    first. Using a hash of the key keeps the partitioning deterministic across task retries.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(aggregated.repartition(F.xxhash64(*join_keys)), join_keys, how)


def join_wide(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two wide DataFrames, packing each side's non-key columns into a struct.

    Beyond 100 columns Spark copies a joined row field by field, whereas it copies a struct whole.
    """

    def pack_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.selectExpr(key, f"struct(* EXCEPT ({key})) AS `{struct_name}`")

    return (
        pack_columns(left, "left")
        .join(pack_columns(right, "right"), key)
        .select(key, "left.*", "right.*")
    )


def filter_newer_changes(
    changes: DataFrame, existing: DataFrame, key_col: str, version_col: str
) -> DataFrame:
    """Keep changes with a new key or a strictly newer version, and add the `was_stored` flag."""
    stored_versions = existing.groupBy(key_col).agg(
        F.max(version_col).alias("stored_version"), F.lit(True).alias("was_stored")
    )
    joined = changes.join(stored_versions, key_col, "left").fillna(
        {"was_stored": False}
    )
    is_newer = ~F.col("was_stored") | (F.col(version_col) > F.col("stored_version"))
    return joined.filter(is_newer).drop("stored_version")


def _prune_files_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Skip files with no matching key. Spark applies a file path filter before opening the file."""
    if len(table._jdf.inputFiles()) <= 1:
        return table
    ids = table.select(*keys.columns, "_metadata.file_path")
    matching_files = (
        ids.join(keys, keys.columns, "left_semi").select("file_path").distinct()
    )
    paths = [
        _hex_literal(path) for (path,) in matching_files.take(MAX_LISTED_FILES + 1)
    ]
    if len(paths) > MAX_LISTED_FILES:
        return table
    return table.filter(f"_metadata.file_path IN ({','.join(paths) or 'NULL'})")


def _key_ranges(keys: DataFrame, key_col: str) -> list[Row]:
    """Return a few ranges that cover all keys, each with its key count and estimated byte size.

    Ids start with their creation timestamp. Using one range per prefix stops a very old or
    malformed id from widening the scan to everything between it and the newest ids.
    """
    aggregations = alias_columns(
        low=F.min(key_col),
        high=F.max(key_col),
        keys=F.count(key_col),
        bytes=F.sum(F.octet_length(key_col) + _ROW_OVERHEAD_BYTES),
    )
    for prefix_length in _RANGE_LENGTHS:
        prefix_ranges = keys.groupBy(F.left(key_col, F.lit(prefix_length))).agg(
            *aggregations
        )
        if (
            len(ranges := prefix_ranges.take(MAX_PUSHED_RANGES + 1))
            <= MAX_PUSHED_RANGES
        ):
            return ranges
    return keys.agg(*aggregations).collect()


def _hex_literal(value: str) -> str:
    """Hex-encode a string as a SQL literal. Ids are untrusted, so this prevents SQL injection."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
