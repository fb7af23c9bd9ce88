"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Each batch of texts gets a suffix array, which is merge-scanned against every existing level to find
suffixes with equal prefixes. Levels with the same number of batches are merged, so n batches
produce about log n levels and each suffix is rewritten at most log n times.

A level is a bucketed table of small shards, each a sorted array packed into one row. All levels are
co-partitioned, so scans and merges join shard to shard and only new batches are shuffled.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chalkline.llm import suffix_sampling as arrays
from chalkline.llm.frames import LOW_DISK_USAGE_CONF, with_spark_conf
from chalkline.storage import Storage
from chalkline.workspace import run_folder, shared_dir

_CHUNK_BYTES = 1024 * 1024
_TEXT_BYTES_PER_SHARD = 2 * 1024 * 1024
_SHARDS_PER_BUCKET = 16

_SHARD_SCHEMA = "shard long, suffixes binary"
_MATCH_SCHEMA = "family long, doc_id long, variant int, start int, end int"
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


class _IndexLevel(NamedTuple):
    batches: int
    shards: DataFrame
    storage: ExitStack


class SuffixIndex:
    """An index sized for about `capacity` bytes of text. Its tables are dropped on context exit."""

    def __init__(self, spark: SparkSession, window: int, capacity: int):
        self._spark = spark
        self._window = window
        self._shards = max(1, math.ceil(capacity / _TEXT_BYTES_PER_SHARD))
        num_buckets = max(
            spark.sparkContext.defaultParallelism, self._shards // _SHARDS_PER_BUCKET
        )
        self._buckets = min(
            num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        self._levels: list[_IndexLevel] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        while self._levels:
            self._levels.pop().storage.close()

    @property
    def level_sizes(self) -> list[int]:
        return [level.batches for level in self._levels]

    def add(self, texts: DataFrame) -> DataFrame:
        """Index (doc_id, variant, content) rows and return the newly matched suffixes.

        The result contains new suffixes whose prefix occurs more than once, plus the existing
        suffixes they match, unless an earlier call returned those. `family` is the prefix hash.
        """
        self._merge_equal_levels()
        texts = with_spark_conf(texts, LOW_DISK_USAGE_CONF | _SMALL_BATCH_CONF)
        self._levels.append(self._store(self._sorted_shards(texts), batches=1))
        *older_levels, new_level = self._levels
        batch_matches = self._by_shard(_find_matches_within, _MATCH_SCHEMA, new_level)
        cross_matches = (
            self._by_shard(_find_matches_across, _MATCH_SCHEMA, new_level, level)
            for level in older_levels
        )
        reduce(DataFrame.union, cross_matches, batch_matches).write.parquet(
            output_dir := run_folder(self._spark)
        )
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(output_dir)

    def _sorted_shards(self, texts: DataFrame) -> DataFrame:
        """Build a suffix array per text chunk, partition it by shard and merge the sorted runs."""
        window, num_shards = self._window, self._shards

        def build_sorted_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches, window):
                suffixes = arrays.build_suffix_array(chunk, window)
                shard_ids = arrays.assign_shards(suffixes, num_shards)
                order = np.argsort(shard_ids, kind="stable")
                unique_shard_ids, run_starts = np.unique(
                    shard_ids[order], return_index=True
                )
                offsets = np.int32(np.r_[run_starts, len(suffixes)] * suffixes.itemsize)
                buffers = [
                    None,
                    pa.py_buffer(offsets),
                    pa.py_buffer(suffixes.take(order).tobytes()),
                ]
                runs = pa.Array.from_buffers(
                    pa.binary(), len(unique_shard_ids), buffers
                )
                yield pa.record_batch({"shard": unique_shard_ids, "suffixes": runs})

        def merge_runs(runs: pa.Table) -> pa.Table:
            packed = b"".join(runs["suffixes"].to_pylist())
            suffixes = np.frombuffer(packed, arrays.suffix_dtype(window))
            return pa.table(_merge_shard(runs["shard"][0].as_py(), suffixes))

        runs = texts.select("doc_id", "variant", "content").mapInArrow(
            build_sorted_runs, _SHARD_SCHEMA
        )
        by_shard = runs.repartition(self._buckets, "shard").groupBy("shard")
        return by_shard.applyInArrow(merge_runs, _SHARD_SCHEMA)

    def _by_shard(self, func: Callable, schema: str, *levels: _IndexLevel) -> DataFrame:
        """Call `func` for each shard, passing the shard id and its suffix array from each level."""
        dtype = arrays.suffix_dtype(self._window)

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, *packed in zip(*batch.columns):
                    suffix_arrays = (
                        np.frombuffer(blob.as_py() or b"", dtype) for blob in packed
                    )
                    yield func(shard.as_py(), *suffix_arrays)

        level_dfs = (
            level.shards.toDF("shard", f"level{i}") for i, level in enumerate(levels)
        )
        joined = reduce(
            lambda left, right: left.join(right, "shard", "full"), level_dfs
        )
        return joined.mapInArrow(process_shards, schema)

    def _merge_equal_levels(self) -> None:
        while (
            len(self._levels) > 1
            and self._levels[-1].batches == self._levels[-2].batches
        ):
            older, newer = self._levels[-2:]
            merged = self._by_shard(_merge_shard, _SHARD_SCHEMA, older, newer)
            self._levels[-2:] = [self._store(merged, 2 * newer.batches)]
            older.storage.close()
            newer.storage.close()

    def _store(self, shards: DataFrame, batches: int) -> _IndexLevel:
        spark = shards.sparkSession
        table_name = f"chalkline_suffixes_{uuid.uuid4().hex}"
        with ExitStack() as stack:
            base_dir = shared_dir(spark)
            temp_dir = stack.enter_context(
                Storage(spark, base_dir).temporary_folder(base_dir)
            )
            stack.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
            writer = shards.write.bucketBy(self._buckets, "shard")
            writer.saveAsTable(table_name, "parquet", path=f"{temp_dir}/suffixes")
            return _IndexLevel(batches, spark.table(table_name), stack.pop_all())


def _merge_shard(shard: int, *runs: np.ndarray) -> pa.RecordBatch:
    packed = arrays.merge_suffixes(np.concatenate(runs)).tobytes()
    return pa.record_batch({"shard": [shard], "suffixes": [packed]})


def _find_matches_within(_shard: int, new: np.ndarray) -> pa.RecordBatch:
    return _to_match_batch(new[new["matched"]])


def _find_matches_across(
    _shard: int, new: np.ndarray, old: np.ndarray
) -> pa.RecordBatch:
    return _to_match_batch(arrays.merge_scan(new, old))


def _to_match_batch(suffixes: np.ndarray) -> pa.RecordBatch:
    location_columns = {
        name: suffixes[name].copy() for name in ("doc_id", "variant", "start", "end")
    }
    return pa.record_batch(
        {"family": arrays.hash_prefixes(suffixes).view(np.int64), **location_columns}
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list[tuple]]:
    """Yield lists of (doc_id, variant, offset, text) segments.

    Long texts are split into overlapping segments, so each window falls in exactly one segment.
    """
    chunk, chunk_bytes = [], 0
    for batch in batches:
        doc_keys = zip(batch["doc_id"].to_pylist(), batch["variant"].to_pylist())
        for (doc_id, variant), content in zip(doc_keys, batch["content"]):
            text = content.as_py()
            for offset in range(0, len(text) - window + 1, _CHUNK_BYTES):
                segment = text[offset : offset + _CHUNK_BYTES + window - 1]
                chunk.append((doc_id, variant, offset, segment))
                chunk_bytes += len(segment)
                if chunk_bytes >= _CHUNK_BYTES:
                    yield chunk
                    chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
