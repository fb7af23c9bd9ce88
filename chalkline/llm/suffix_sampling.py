"""Sparse suffix arrays sampled by minimizers, stored as NumPy structured arrays.

Each window of a text selects the suffix within it whose prefix (`head`) has the smallest hash. The
selection depends only on the window's content, so equal windows select equal prefixes at the same
relative offset (Grabowski and Raniszewski, 2015). The sampled array therefore finds every repeated
window, using about one entry per 35 bytes where a full suffix array needs one per byte.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chalkline.llm.batches import positions_in_runs

_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_MAX_COLLAPSED_WINDOWS = 1024


def suffix_dtype(window: int) -> np.dtype:
    """Return the dtype of a suffix record, which represents the windows from `start` to `end`.

    `matched` is set once another suffix with the same prefix is found. The prefix length is the
    largest power of two up to a third of the window: long enough to be selective while keeping the
    sample sparse.
    """
    prefix_bytes = 1 << (max(window // 3, 1).bit_length() - 1)
    location_fields = [
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
    return np.dtype([("head", f"S{prefix_bytes}"), *location_fields, ("matched", "?")])


def build_suffix_array(
    segments: list[tuple[int, int, int, bytes]], window: int
) -> np.ndarray:
    """Build a sorted array of sampled suffixes from (doc_id, variant, offset, text) segments.

    Each segment must be at least `window` bytes long.
    """
    doc_ids, variants, offsets, texts = zip(*segments)
    content = np.frombuffer(b"".join(texts), np.uint8)
    segment_ends = np.cumsum([*map(len, texts)])
    prefix_dtype = suffix_dtype(window)["head"]
    minimizers = _minimizers(content, prefix_dtype.itemsize, window)
    for end in segment_ends[:-1]:
        minimizers[end - window + 1 : end] = -1

    boundaries = np.flatnonzero(np.diff(minimizers, prepend=-2, append=-2))
    within_segment = minimizers[boundaries[:-1]] >= 0
    starts = boundaries[:-1][within_segment]
    stops = boundaries[1:][within_segment]
    prefixes = (
        sliding_window_view(content, prefix_dtype.itemsize)[minimizers[starts]]
        .view(prefix_dtype)
        .ravel()
    )

    # Periodic text selects the same prefix repeatedly, so collapse each run into one suffix.
    continues_run = (prefixes[1:] == prefixes[:-1]) & (starts[1:] == stops[:-1])
    continues_run &= np.diff(starts // _MAX_COLLAPSED_WINDOWS) == 0
    first_idx = np.flatnonzero(np.r_[True, ~continues_run])
    last_idx = np.flatnonzero(np.r_[~continues_run, True])

    segment_idx = np.searchsorted(segment_ends, starts[first_idx], "right")
    shift = (np.array(offsets) - np.r_[0, segment_ends[:-1]])[segment_idx]
    suffixes = np.empty(len(first_idx), suffix_dtype(window))
    suffixes["head"], suffixes["matched"] = prefixes[first_idx], last_idx > first_idx
    suffixes["doc_id"], suffixes["variant"] = (
        np.array(doc_ids)[segment_idx],
        np.array(variants)[segment_idx],
    )
    suffixes["start"], suffixes["end"] = (
        starts[first_idx] + shift,
        stops[last_idx] + window - 1 + shift,
    )
    return merge_suffixes(suffixes)


def merge_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix, merging any sorted runs, and mark equal prefixes as matched."""
    merged = suffixes.take(np.argsort(suffixes["head"], kind="stable"))
    same_prefix = merged["head"][1:] == merged["head"][:-1]
    merged["matched"][1:] |= same_prefix
    merged["matched"][:-1] |= same_prefix
    return merged


def merge_scan(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return previously unmatched suffixes whose prefix occurs in both sorted arrays."""
    combined = np.concatenate([left, right])
    order = np.argsort(combined["head"], kind="stable")
    prefixes = combined["head"][order]
    same_prefix = prefixes[1:] == prefixes[:-1]
    matches = combined.take(
        order[np.r_[same_prefix, False] | np.r_[False, same_prefix]]
    )
    return matches[~matches["matched"]]


def hash_prefixes(suffixes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each suffix's prefix."""
    num_words = -(-suffixes["head"].itemsize // 8)
    hashes = np.zeros(len(suffixes), np.uint64)
    for word in (
        suffixes["head"]
        .astype(f"S{8 * num_words}")
        .view(np.uint64)
        .reshape(-1, num_words)
        .T
    ):
        hashes = (hashes ^ hashes >> 29 ^ word) * _HASH_MULTIPLIER_64
    return hashes


def assign_shards(suffixes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each suffix in a sorted array.

    Only the first suffix with a given prefix is sharded by its unsalted hash. The rest are already
    matched, so they are salted to avoid skew from very common passages.
    """
    run_lengths = np.diff(
        np.flatnonzero(np.r_[True, suffixes["head"][1:] != suffixes["head"][:-1], True])
    )
    salted = hash_prefixes(suffixes) + positions_in_runs(run_lengths).astype(np.uint64)
    return (((salted ^ salted >> 29) * _HASH_MULTIPLIER_64 >> 32) % num_shards).astype(
        np.int64
    )


def _minimizers(content: np.ndarray, prefix_bytes: int, window: int) -> np.ndarray:
    """Return the offset of the leftmost prefix with the smallest hash in each window.

    Both the hashing and the sliding minimum double their width on each iteration.
    """
    hashes, width = content.astype(np.uint32), 1
    while width < prefix_bytes:
        mixed = hashes * _HASH_MULTIPLIER_32
        hashes = (mixed ^ mixed >> 15)[:-width] * _HASH_MULTIPLIER_32 + hashes[width:]
        width *= 2

    sort_keys = (hashes * _HASH_MULTIPLIER_32).astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    num_candidates = window - prefix_bytes + 1
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        width += step
    return sort_keys.astype(np.int32)
