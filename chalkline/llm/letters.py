"""Tokenization into lowercase code point arrays, for models that use hashed character features."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Unicode has no letters beyond its first four planes.
_CODE_POINTS = 0x40000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TokenizedChunk(NamedTuple):
    """A chunk of whole words. `codes` holds their code points, with 0 between words and at each end.

    Word i is `codes[starts[i]:ends[i]]`. It begins at `offsets[i]` in the text at index `owners[i]`.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


class WordTokenizer:
    """Splits texts into words, defined as runs of Unicode letters and combining marks."""

    def __init__(self) -> None:
        characters = [*map(chr, range(_CODE_POINTS))]
        is_word_char = [unicodedata.category(char)[0] in "LM" for char in characters]
        self._codes = (
            np.array([ord(char.lower()[0]) for char in characters], np.uint32)
            * is_word_char
        )

    def stretches(
        self, texts: Sequence[str], chunk_size: int = 2**18
    ) -> Iterator[TokenizedChunk]:
        """Yield all words of the texts in order, in chunks of about `chunk_size` characters."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        codes = self._codes.take(code_points, mode="clip")
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        chunk_start = 0
        while chunk_start < len(codes) - 1:
            chunk_end = min(chunk_start + chunk_size, len(codes) - 1)
            while codes[chunk_end]:
                chunk_end += (
                    int(np.argmin(codes[chunk_end : chunk_end + chunk_size] != 0))
                    or chunk_size
                )
            chunk_codes = codes[chunk_start : chunk_end + 1]
            boundaries = np.flatnonzero(np.diff(chunk_codes != 0)) + 1
            starts, ends = boundaries[::2], boundaries[1::2]
            text_indices = (
                np.searchsorted(text_starts, chunk_start + starts, "right") - 1
            )
            yield TokenizedChunk(
                chunk_codes,
                starts,
                ends,
                text_indices,
                chunk_start + starts - text_starts[text_indices],
            )
            chunk_start = chunk_end


def hash_slots(hashes: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """Map 32-bit hashes to 2^bits slots, using a different mapping for each salt."""
    mixed = (hashes + np.uint32(salt * 0x632BE5AB % 2**32)) * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> 16) * _HASH_MULTIPLIER >> (32 - bits)).view(np.int32)
