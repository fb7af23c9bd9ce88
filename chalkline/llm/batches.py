"""Helpers for applying Python functions to text in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chalkline.llm.frames import sanitized_text

BATCH_BYTES = 256 * 1024

TextFunction = Callable[[list[str]], Sequence]


def slice_by_size(sizes: Sequence[int], max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. A larger item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing when the `payload_field` bytes fill a batch."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(payload_field) or b"") + 256
        if buffered_bytes >= 8 * BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_text_batches(
    func_factory: Callable[[], TextFunction], return_type: pa.DataType
) -> Column:
    """Compute a column from `text` using a function that maps a list of texts to their results.

    `func_factory` creates the function once per task. Each call receives about `BATCH_BYTES` of
    text regardless of row count, so memory use depends on the longest text, not Spark's batch size.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            sizes = pc.binary_length(texts).to_numpy()
            for batch_slice in slice_by_size(sizes, BATCH_BYTES):
                yield pa.array(func(texts[batch_slice].to_pylist()), return_type)

    return F.arrow_udf(compute, from_arrow_type(return_type))(sanitized_text())


def with_text_results(
    docs: DataFrame,
    func_factory: Callable[[], TextFunction],
    return_type: pa.StructType,
) -> DataFrame:
    """Apply `map_text_batches` with a struct return type and add each field as a column."""
    result = map_text_batches(func_factory, return_type)
    return docs.withColumns({field.name: result[field.name] for field in return_type})
