"""Brute-force reference implementations of the exact corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
            return (
                13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(lowercase_ascii(text))
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def near_duplicate_components(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 5 * n_shared >= 4 * (len(a) + len(b) - n_shared)

    return connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )


def text_statistics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def remove_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if (substring := content[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
    return results


def benchmark_overlap(
    texts: dict, items: list[tuple], window: int = 13
) -> dict[int, tuple]:
    """Return each document's word count, matched word count and sorted matching item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for start in range(max(len(tokens) - window + 1, 1)):
                item_ids_by_ngram[tokens[start : start + window]].add(item_id)
    results = {}
    ngram_lengths = {*map(len, item_ids_by_ngram)}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results
