"""Hashed word features, and inference of word labels from document labels."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from chalkline.llm.crf import SequenceBatch
from chalkline.llm.letters import WordTokenizer, TokenizedChunk, hash_slots

FEATURE_BITS = 20

_PREFIX_LENGTHS = (3, 5, 7)
_SUFFIX_LENGTH = 4
_HASH_BASE = 0x01000193
_CUE_PRECISION = 0.9
_FALSE_DISCOVERY_RATE = 0.5
_FAMILY_WISE_ERROR_RATE = 0.05
_EXPLAINED_SHARE = 0.9


class WordFeatures(NamedTuple):
    """Word positions and `hashes` (feature type x word) of each word, its prefixes and suffix."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def stems(self) -> np.ndarray:
        return self.hashes[: 1 + len(_PREFIX_LENGTHS)]

    def chains(self) -> SequenceBatch:
        """Build CRF features from each word's hashes and its bigram with the previous word."""
        word_hashes = self.hashes[0]
        previous_hashes = np.where(
            np.diff(self.owners, prepend=-1) == 0, np.roll(word_hashes, 1), 0
        )
        features = [*self.hashes, previous_hashes * np.uint32(0x85EBCA6B) + word_hashes]
        slots = [
            hash_slots(hashes, feature_type, FEATURE_BITS)
            for feature_type, hashes in enumerate(features)
        ]
        return SequenceBatch(np.stack(slots), self.owners)


def extract_word_features(
    tokenizer: WordTokenizer, texts: Sequence[str]
) -> WordFeatures:
    chunk_features = [
        (
            _polynomial_hashes(chunk),
            chunk.owners,
            chunk.offsets,
            chunk.ends - chunk.starts,
        )
        for chunk in tokenizer.stretches(texts)
    ]
    hashes, doc_indices, starts, lengths = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*chunk_features)
    )
    return WordFeatures(
        hashes,
        *(array.astype(np.int32) for array in (doc_indices, starts, starts + lengths))
    )


def infer_word_labels(
    batches: Sequence[tuple[WordFeatures, np.ndarray]],
) -> list[np.ndarray]:
    """Label words in positive documents that match a cue: a word or prefix typical of that class.

    A cue must occur in positive documents more often than expected by chance. Each distinct word
    counts once per document, so inflected forms add evidence for a stem but repeating a word does
    not. Cues that only co-occur with a stronger cue are dropped, such as a rare word in a
    duplicated document. Low-confidence cues are also dropped, unless they cover a document that has
    no stronger cue.
    """
    labels = np.concatenate([doc_labels for _, doc_labels in batches])
    stems, doc_indices = _positive_stem_document_pairs(batches)
    candidates, offsets, positives = np.unique(
        stems, return_index=True, return_counts=True
    )
    in_multiple_docs = doc_indices[offsets] != doc_indices[offsets + positives - 1]
    candidates = candidates[in_multiple_docs]
    offsets = offsets[in_multiple_docs]
    positives = positives[in_multiple_docs]
    negatives = np.zeros(len(candidates))
    for words, doc_labels in batches:
        negative_stems = (
            _packed_stem_document_pairs(words, ~doc_labels[words.owners], 0) >> 32
        )
        negatives += np.searchsorted(
            negative_stems, candidates, "right"
        ) - np.searchsorted(negative_stems, candidates)

    # Long documents contain more stems, so the base rate is measured per word and per document.
    in_positive_doc = np.concatenate(
        [doc_labels[words.owners] for words, doc_labels in batches]
    )
    base_rate = min(
        max(labels.mean(), in_positive_doc.sum() / (len(in_positive_doc) + 1), 1e-6),
        _CUE_PRECISION,
    )
    log_ratios = positives * np.log(_CUE_PRECISION / base_rate)
    log_ratios += negatives * np.log((1 - _CUE_PRECISION) / (1 - base_rate))

    is_high_confidence = log_ratios >= np.log1p(
        len(log_ratios) / _FAMILY_WISE_ERROR_RATE
    )
    cues: list[int] = []
    cues_by_doc: list[list[int]] = [[] for _ in labels]
    for i in _significant_log_ratios(log_ratios):
        matching_docs = np.unique(doc_indices[offsets[i] : offsets[i] + positives[i]])
        cooccurrences = np.bincount(
            [cue for doc in matching_docs for cue in cues_by_doc[doc]], minlength=1
        )
        is_eligible = is_high_confidence[i] or not all(
            cues_by_doc[doc] for doc in matching_docs
        )
        if is_eligible and cooccurrences.max() < _EXPLAINED_SHARE * len(matching_docs):
            for doc in matching_docs:
                cues_by_doc[doc].append(len(cues))
            cues.append(candidates[i])
    return [
        np.isin(words.stems, cues).any(axis=0) & doc_labels[words.owners]
        for words, doc_labels in batches
    ]


def _significant_log_ratios(log_ratios: np.ndarray) -> np.ndarray:
    """Return indices of the significant log likelihood ratios, largest ratio first.

    Uses the e-BH procedure (Wang and Ramdas, 2022).
    """
    order = np.argsort(-log_ratios, kind="stable")
    ranks = np.arange(1, len(order) + 1)
    meets_threshold = log_ratios[order] >= np.log(
        len(order) / (_FALSE_DISCOVERY_RATE * ranks)
    )
    return order[: ranks[meets_threshold].max(initial=0)]


def _positive_stem_document_pairs(
    batches: Sequence[tuple[WordFeatures, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    doc_offsets = np.cumsum([0, *(len(doc_labels) for _, doc_labels in batches)])
    batch_pairs = (
        _packed_stem_document_pairs(words, doc_labels[words.owners], doc_offset)
        for (words, doc_labels), doc_offset in zip(batches, doc_offsets)
    )
    pairs = np.sort(np.concatenate([*batch_pairs]))
    return pairs >> 32, pairs.astype(np.uint32)


def _packed_stem_document_pairs(
    words: WordFeatures, word_mask: np.ndarray, doc_offset: int
) -> np.ndarray:
    """Return sorted (stem, document) pairs, each packed into a uint64.

    Words selected by `word_mask` are deduplicated within each document.
    """
    doc_indices = (words.owners[word_mask] + doc_offset).astype(np.uint64)
    pairs = words.stems[:, word_mask].astype(np.uint64) << 32 | doc_indices
    pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
    # A short word equals its own prefix, so drop those prefixes to avoid double counting.
    word_pairs, prefix_pairs = pairs[0], pairs[1:]
    return np.sort(
        np.concatenate([word_pairs, prefix_pairs[prefix_pairs != word_pairs]])
    )


def _polynomial_hashes(chunk: TokenizedChunk) -> np.ndarray:
    """Compute polynomial hashes modulo 2^32, each as the difference of two prefix sums."""
    codes = chunk.codes
    starts = chunk.starts
    ends = chunk.ends
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint32), dtype=np.uint32)
    prefix_sums = np.cumsum(codes * powers, dtype=np.uint32)

    def hash_range(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        # Scale every substring to the same power, then divide it out, so hashes ignore position.
        aligned = (prefix_sums[end - 1] - prefix_sums[start - 1]) * powers[
            len(codes) - start
        ]
        return aligned * np.uint32(pow(_HASH_BASE, -len(codes), 2**32))

    prefixes = (
        hash_range(starts, np.minimum(starts + length, ends))
        for length in _PREFIX_LENGTHS
    )
    suffixes = hash_range(np.maximum(ends - _SUFFIX_LENGTH, starts), ends)
    return np.stack([hash_range(starts, ends), *prefixes, suffixes])
