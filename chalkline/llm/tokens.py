"""Token counting with a pretrained tokenizer. Token ids never leave the Python worker."""

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chalkline.llm.batches import (
    BATCH_BYTES,
    TextFunction,
    slice_by_size,
    map_text_batches,
)

# Tokenizers that pre-tokenize into words all split at a single space between two alphanumeric
# characters. If the tokenizer adds a prefix space, that space must be dropped from the next chunk.
_SPACE_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_SPACE_OR_LINE_BOUNDARY = re.compile(r"(?<=[^\W_])(?= [^\W_])|(?<=\S\n)(?=[^\W_])")
_PROBE_TEXT = "Cutting this line of the text into  two, or more parts,\nmust not change größe 中文 it's 12"


class _Encoder(NamedTuple):
    lengths: Callable[[list[str]], list[int]]
    boundary: re.Pattern


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str,
    piece_chars: int = 512,
    batch_bytes: int = 16_384,
) -> DataFrame:
    """Add `n_tokens` using a local `tokenizers` .json file or SentencePiece .model file.

    No special tokens, padding or truncation are applied. Special tokens already in the text follow
    the library's default handling. Texts longer than `piece_chars` are encoded in chunks, split
    only at boundaries that preserve the count; a span with no such boundary is encoded whole. Null
    text has zero tokens. Rows are counted independently, so null ids and duplicates are allowed.

    Encoding uses many times the text's size in memory. The default sizes keep it in the CPU cache.

    An existing `n_tokens` column is replaced and all other columns are preserved. Empty input
    produces empty output.
    """
    load_encoder = _LOADERS.get(os.path.splitext(tokenizer_file)[1])
    if load_encoder is None:
        raise ValueError(f"{tokenizer_file} is neither a .json nor a .model file")
    with open(tokenizer_file, "rb") as file:
        definition = file.read()

    def build_token_counter() -> TextFunction:
        encoder = load_encoder(definition)
        chunk_chars = piece_chars if _supports_chunking(encoder) else None
        return lambda texts: _count(encoder, texts, chunk_chars, batch_bytes)

    return docs.withColumn(
        "n_tokens", map_text_batches(build_token_counter, pa.int64())
    )


def _count(
    encoder: _Encoder, texts: list[str], chunk_chars: int | None, batch_bytes: int
) -> np.ndarray:
    chunks_by_text = [
        list(_split_text(text, chunk_chars, encoder.boundary)) for text in texts
    ]
    chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
    batches = slice_by_size([len(chunk.encode()) for chunk in chunks], batch_bytes)
    lengths = [length for batch in batches for length in encoder.lengths(chunks[batch])]
    return np.add.reduceat(
        np.array(lengths, np.int64), np.cumsum([0, *map(len, chunks_by_text[:-1])])
    )


def _split_text(
    text: str, chunk_chars: int | None, boundary: re.Pattern
) -> Iterator[str]:
    start = 0
    while chunk_chars and (match := boundary.search(text, start + chunk_chars)):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def _supports_chunking(encoder: _Encoder) -> bool:
    """Return False if tokens can span words, in which case each text must be encoded whole."""
    full_count, chunked_count = (
        _count(encoder, [_PROBE_TEXT], size, BATCH_BYTES)[0] for size in (None, 1)
    )
    return full_count == chunked_count


def _load_json_encoder(definition: bytes) -> _Encoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _Encoder(
        lambda texts: [
            *map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ],
        _SPACE_OR_LINE_BOUNDARY,
    )


def _load_sentencepiece_encoder(definition: bytes) -> _Encoder:
    processor = SentencePieceProcessor(model_proto=definition)
    adds_prefix_space = processor.encode("a", out_type=str)[0].startswith("▁")
    return _Encoder(
        lambda texts: [*map(len, processor.encode(texts, num_threads=1))],
        _SPACE_BOUNDARY if adds_prefix_space else _SPACE_OR_LINE_BOUNDARY,
    )


_LOADERS = {".json": _load_json_encoder, ".model": _load_sentencepiece_encoder}
