"""Detect and remove benchmark contamination using only Spark's built-in functions.

The benchmark's word n-grams are hashed and broadcast. Each document n-gram probes that set during
the corpus scan, and hash matches are verified by comparing the words. Only matches are shuffled.
A benchmark too large for one broadcast is split into chunks, with one corpus scan per chunk.
N-grams are deduplicated, so a prompt shared by thousands of items is only stored once.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.arrays import bind
from chalkline.llm.frames import (
    broadcast_if_small,
    document_key,
    extract_matches,
    unpack_with_text,
    pack_row,
    sanitized_text,
)
from chalkline.operators.joins import join_aggregate
from chalkline.workspace import materialize_to_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_WINDOW_SET_BYTES = 128 * 1024 * 1024

# Java regexes use a lookup table for single characters but test ranges one by one, at 7x the cost.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


class _NgramMatches(NamedTuple):
    """N-gram matches in the corpus, and the benchmark items that contain each n-gram.

    `found` has key, n_words, gram_no, start and length; `owners` has gram_no and item_id.
    """

    found: DataFrame
    owners: DataFrame

    def hits(self) -> DataFrame:
        """Return key, n_words, matched word positions (`places`) and n_hit per matched document."""
        positions = "explode(sequence(start, start + length - 1)) AS place"
        by_document = self.found.selectExpr("key", "n_words", positions).groupBy(
            "key", "n_words"
        )
        hits = by_document.agg(F.collect_set("place").alias("places"))
        return hits.withColumn("n_hit", F.size("places").cast("long"))

    def quoted_items(self) -> DataFrame:
        matches = (
            self.found.select("key", "gram_no").distinct().join(self.owners, "gram_no")
        )
        return matches.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_set_bytes: int = MAX_WINDOW_SET_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, matched benchmark `items` and `contaminated` for each row.

    `benchmark` has item_id and text. An item shorter than `ngram_size` forms one n-gram, and an
    item without words forms none. A word is a hit if a matching n-gram covers it. `items` holds the
    distinct ids as sorted strings; items with a null id produce hits but aren't listed. Document
    ids may be null or duplicated, since each row is evaluated on its own text.

    A document is contaminated if at least `min_hit_percent` percent of its words are hits, and
    never if it has no words. Null text has no words, and long text is scanned in full. Other
    columns are ignored. An empty corpus gives no rows, and an empty benchmark gives no hits.
    """
    matches = _find_ngram_matches(docs, benchmark, ngram_size, max_set_bytes)
    hits = matches.hits().select("key", "n_hit").join(matches.quoted_items(), "key")
    word_counts = docs.select(
        "doc_id",
        document_key(docs).alias("key"),
        F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    overlap = join_aggregate(word_counts, hits, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )
    return overlap.withColumn("contaminated", _is_contaminated(min_hit_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_set_bytes: int = MAX_WINDOW_SET_BYTES,
) -> DataFrame:
    """Drop rows that `compute_benchmark_overlap` flags as contaminated, leaving the rest as is."""
    hits = _find_ngram_matches(docs, benchmark, ngram_size, max_set_bytes).hits()
    contaminated = hits.filter(_is_contaminated(min_hit_percent)).select("key")
    keys_to_drop = broadcast_if_small(materialize_to_table(contaminated), row_bytes=96)
    return docs.join(
        keys_to_drop, document_key(docs) == keys_to_drop["key"], "left_anti"
    )


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_set_bytes: int = MAX_WINDOW_SET_BYTES,
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows and columns."""
    hits = (
        _find_ngram_matches(docs, benchmark, ngram_size, max_set_bytes)
        .hits()
        .select("key", "places")
    )
    packed = docs.select(pack_row(), document_key(docs).alias("key"))
    text = F.col("row.text")

    def remove_hits(words: Column) -> Column:
        unmatched_positions = F.array_except(
            F.sequence(F.lit(1), F.size(words)), "places"
        )
        return F.array_join(
            F.transform(unmatched_positions, lambda pos: F.element_at(words, pos)), ""
        )

    prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    body = bind(extract_matches(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"), remove_hits)
    cleaned_text = F.when(F.col("places").isNull(), text).otherwise(
        F.concat(prefix, body)
    )
    return unpack_with_text(packed.join(hits, "key", "left"), cleaned_text)


def _is_contaminated(min_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )


def _tokenize() -> Column:
    lowercased = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return extract_matches(lowercased, _WORD_PATTERN).alias("words")


def _explode_ngrams(df: DataFrame, *passthrough_columns: str | Column) -> DataFrame:
    """Explode `words` into n-grams of size `length`, each with its 1-based `start` and its hash."""
    last_start = F.size("words") - F.col("length") + 1
    starts = F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start))).alias(
        "start"
    )
    ngram = F.slice("words", F.col("start"), F.col("length")).alias("gram")
    ngrams = df.select("*", starts).select(
        *passthrough_columns, "start", "length", ngram
    )
    return ngrams.withColumn("hash", F.xxhash64("gram"))


def _index_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark's distinct n-grams, keyed by `gram_no`, and their mapping to items."""
    items = benchmark.select(F.col("item_id").cast("string"), _tokenize())
    items = items.withColumn(
        "length", F.expr(f"greatest(least(size(words), {ngram_size}), 1)")
    )
    ngrams = _explode_ngrams(items, "item_id")
    distinct = ngrams.select("hash", "gram", "length").distinct()
    indexed = materialize_to_table(
        distinct.withColumn("gram_no", F.monotonically_increasing_id())
    )
    return indexed, ngrams.join(indexed, "gram").select("gram_no", "item_id").distinct()


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_set_bytes: int
) -> _NgramMatches:
    benchmark_ngrams, ngram_items = _index_benchmark_ngrams(benchmark, ngram_size)
    row_bytes = F.octet_length(F.concat_ws("", "gram")) + 16 * F.col("length") + 96
    lengths, total_bytes = benchmark_ngrams.agg(
        F.collect_set("length"), F.sum(row_bytes)
    ).first()
    n_chunks = math.ceil((total_bytes or 1) / max_set_bytes)

    ngram_length = F.explode(F.lit(sorted(lengths)).cast("array<int>")).alias("length")
    tokenized = docs.select(document_key(docs).alias("key"), _tokenize()).select(
        "*", ngram_length
    )
    doc_ngrams = _explode_ngrams(
        tokenized, "key", F.size("words").cast("long").alias("n_words")
    )

    def match_chunk(chunk_index: int) -> DataFrame:
        chunk = benchmark_ngrams.filter(F.pmod("hash", F.lit(n_chunks)) == chunk_index)
        lookup = F.broadcast(chunk.selectExpr("hash", "gram AS wanted_gram", "gram_no"))
        # A plain equality would make the words part of the broadcast hash join key.
        same_words = F.array_contains(F.array("wanted_gram"), F.col("gram"))
        matches = doc_ngrams.join(lookup, "hash").filter(same_words)
        return materialize_to_table(
            matches.select("key", "n_words", "gram_no", "start", "length")
        )

    return _NgramMatches(
        reduce(DataFrame.union, map(match_chunk, range(n_chunks))), ngram_items
    )
