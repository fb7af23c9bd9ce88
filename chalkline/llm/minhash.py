"""Word shingling and MinHash signatures for individual texts.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
size produces a single shingle of all its words, and a text without words produces none.
"""

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_SHINGLE_BATCH_SIZE = 512
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their shingle Jaccard similarity is at least `percent`.

    With the default bands, the false negative rate is 1 in 200,000 at exactly 80% similarity and
    1 in 170 million at 85%. A lower threshold needs more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 6
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """Minimum signature matches: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - 5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = _tokenize(text)
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


class MinHasher:
    """Computes MinHash signatures using the universal hashes (a * x + b) mod 2^32, with odd a."""

    def __init__(self, similarity: SimilarityConfig):
        self._shingle_words = similarity.shingle_words
        rng = np.random.default_rng(similarity.seed)
        coefficients = rng.integers(
            2**32, size=(2, similarity.hashes, 1), dtype=np.uint32
        )
        self._factors = coefficients[0] | 1
        self._offsets = coefficients[1]

    def sketch(self, text: str) -> tuple[int, bytes | None, bytes | None]:
        """Return the distinct shingle count, a 128-bit digest of the shingle set, and the signature.

        The signature keeps one byte per minimum (b-bit MinHash; Li and König, 2010). Collisions
        occur with probability 1/256 per position and can only increase the number of matches.
        """
        shingle_hashes = self._shingle_hashes(_tokenize(text))
        if not len(shingle_hashes):
            return 0, None, None
        keys = (shingle_hashes >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hash_values = self._factors * keys[start : start + _SHINGLE_BATCH_SIZE]
            hash_values += self._offsets
            np.minimum(min_hashes, hash_values.min(axis=1), out=min_hashes)
        signature = (min_hashes * _HASH_MULTIPLIER_32 >> 24).astype(np.uint8)
        return (
            len(shingle_hashes),
            xxh3_128_digest(shingle_hashes.tobytes()),
            signature.tobytes(),
        )

    def _shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = word_hashes
        for offset in range(1, min(self._shingle_words, len(words))):
            shingles = (
                shingles[:-1] ^ shingles[:-1] >> 29
            ) * _HASH_MULTIPLIER_64 + word_hashes[offset:]
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().lower().split()
