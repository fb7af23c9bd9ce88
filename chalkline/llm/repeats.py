"""Exact substring deduplication: remove long passages that occur earlier in the corpus."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.llm.batches import to_record_batches
from chalkline.llm.frames import sanitized_text
from chalkline.llm.suffix_index import SuffixIndex
from chalkline.llm.window_matches import find_duplicate_spans
from chalkline.operators.joins import join_aggregate

_MAX_DOC_ID = 2**63 - 1
_SURROGATE_ID_RANGE = 2**40
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, batches: int = 4, max_family: int = 1024
) -> DataFrame:
    """Return each row's doc_id, n_bytes, `removed` UTF-8 byte spans and remaining `kept` bytes.

    A byte is removed if it lies in a `window`-byte substring that also occurs earlier, either in a
    document with a smaller id or at a lower offset in the same document. Matches never cross
    document boundaries and are computed on the original input. Spans are byte offsets, so `kept`
    may contain partial characters; use `make_valid_utf8` to convert it to a string.

    A null id is ordered by a surrogate id among the largest 2^40, derived from the text hash. Rows
    with the same id and text are treated as one document and get the same result. Different texts
    with the same id are ordered by hash.

    Documents are indexed in `batches` batches. Neither that nor `max_family` affects the result.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are
    searched in full. Other columns are ignored, and empty input returns no rows.
    """
    texts = _encode_documents(docs)
    capacity = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with SuffixIndex(docs.sparkSession, window, capacity) as index:
        matches = [
            index.add(texts.where(batch_id == batch)) for batch in range(batches)
        ]
    spans = find_duplicate_spans(
        texts, reduce(DataFrame.union, matches), window, max_family
    )
    return _remove_spans(texts, spans)


def deduplicate_substrings_incrementally(
    batches: Iterable[DataFrame],
    capacity: int,
    window: int = 100,
    max_family: int = 1024,
) -> Iterator[DataFrame]:
    """Deduplicate each batch against itself and all earlier ones, as in `deduplicate_substrings`.

    Earlier batches are not reindexed. Ids must increase from batch to batch, and `capacity` is the
    expected total text size in bytes.
    """
    texts, matches = [], []
    with ExitStack() as stack:
        for docs in batches:
            if not texts:
                index = stack.enter_context(
                    SuffixIndex(docs.sparkSession, window, capacity)
                )
            texts.append(_encode_documents(docs))
            matches.append(index.add(texts[-1]))
            affected_families = matches[-1].select("family").distinct()
            suffixes = join_aggregate(
                reduce(DataFrame.union, matches), affected_families, "family"
            )
            spans = find_duplicate_spans(
                reduce(DataFrame.union, texts), suffixes, window, max_family
            )
            yield _remove_spans(texts[-1], spans)


def _encode_documents(docs: DataFrame) -> DataFrame:
    content = sanitized_text().cast("binary")
    # The 32-bit variant hash alone would likely collide at around 100,000 texts with a null id.
    surrogate_id = _MAX_DOC_ID - F.pmod(F.xxhash64(content), F.lit(_SURROGATE_ID_RANGE))
    return docs.select(
        F.col("doc_id").cast("long").alias("given_id"),
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc_id"),
        F.hash(content).alias("variant"),
        content.alias("content"),
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    joined = texts.join(spans, ["doc_id", "variant"], "left").select(
        "given_id", "content", "spans"
    )
    return joined.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return to_record_batches(
        (_remove_spans_from_document(**row) for row in rows), _RESULT_SCHEMA, "kept"
    )


def _remove_spans_from_document(
    given_id: int | None, content: bytes, spans: list[list[int]] | None
) -> dict:
    merged_spans: list[list[int]] = []
    for start, end in spans or ():
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    boundaries = [
        0,
        *(offset for span in merged_spans for offset in span),
        len(content),
    ]
    kept_bytes = b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {
        "doc_id": given_id,
        "n_bytes": len(content),
        "removed": [*map(tuple, merged_spans)],
        "kept": kept_bytes,
    }
