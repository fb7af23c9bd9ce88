"""Quality filtering with fixed rules and robust multivariate outlier detection in Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.arrays import bind
from chalkline.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    document_key,
    extract_matches,
    sanitized_text,
)
from chalkline.llm.robust import chi_square_quantile, fit_mcd
from chalkline.operators.joins import join_aggregate
from chalkline.workspace import materialize_to_table

# Maps each feature expression to its minimum standard deviation. Log and square root transforms
# stabilize the variances. The minimums stop a single "%" or a repeated heading from producing an
# outlier in a source where most documents have none. The duplicate line ratio is noisy for
# documents with few lines, so it is shrunk towards zero.
_FEATURES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.03,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.025,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    `tail` is the probability of rejecting a normally distributed feature vector. Real text has
    much heavier tails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-9
    support: float = 0.75
    min_group_size: int = 30


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, key, lang, source and the following counts for each row.

    - n_words, word_chars: words and their total length
    - n_symbols: characters in #*$%&|<>
    - n_capitals: uppercase letters
    - n_lines, n_dup_lines: lines that contain a word, and those that duplicate an earlier line
    - n_repeat_words: words covered by a word trigram that occurs more than once

    All counts are 0 for a null or empty text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    id_columns = ("doc_id", "key", "lang", "source")
    texts = docs.select(
        "doc_id",
        document_key(docs).alias("key"),
        "lang",
        "source",
        sanitized_text().alias("text"),
    )
    parsed = texts.withColumns(
        {
            "words": extract_matches(text),
            "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, bind(words, _count_repeated_words)
        ).otherwise(0),
    }
    return parsed.select(
        *id_columns, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `compute_text_statistics` plus `base_failed`, the Mahalanobis `distance` and `kept`.

    Documents that are too short or repetitive fail the base rules and are excluded from fitting
    and scoring. The rest are scored against a robust model of their language and source. A group
    with too few documents falls back to its language's model, then to the corpus-wide model; if
    the corpus is also too small, its documents are kept. A null language or source forms its own
    group. Ids do not affect the result and may be null. Exact duplicates get the same result and
    count only once when fitting a model.

    Null and empty texts fail as too short, and long texts are not truncated. A document exactly at
    a threshold is kept. Other columns are ignored, and empty input returns no rows.
    """
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    base_failed = F.expr(f"n_words < {max(rules.min_words, 1)} OR {too_repetitive}")
    statistics = materialize_to_table(compute_text_statistics(docs)).withColumn(
        "base_failed", base_failed
    )
    features = [f"IF(base_failed, NULL, {x}) AS x{i}" for i, x in enumerate(_FEATURES)]
    scopes = [_scope_key("lang", "source"), _scope_key("lang"), F.lit(0).cast("long")]

    passed = statistics.filter("NOT base_failed").withColumn("scopes", F.array(*scopes))
    # Deduplicate with the text hash, as different texts often have equal counts, especially clean ones.
    deduplicated = passed.selectExpr("scopes", "key.text_hash", *features).distinct()
    training_data = materialize_to_table(deduplicated.drop("text_hash"))
    scope_mapping = materialize_to_table(
        _select_narrowest_scopes(training_data, rules.min_group_size)
    )
    used_scopes = scope_mapping.select("scope").distinct()
    points = training_data.withColumn("scope", F.explode("scopes")).drop("scopes")
    points = materialize_to_table(
        join_aggregate(points, used_scopes, "scope", "left_semi")
    )
    models = fit_mcd(points, [*_FEATURES.values()], rules.support)

    scoped = statistics.withColumn("own_scope", scopes[0]).join(
        scope_mapping, "own_scope", "left"
    )
    scored = models.with_distance(scoped.selectExpr("*", *features))
    is_outlier = F.nvl("distance2", F.lit(0)) > chi_square_quantile(
        1 - rules.tail, len(_FEATURES)
    )
    return scored.select(
        *statistics.columns,
        F.sqrt("distance2").alias("distance"),
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass `evaluate_quality`, unchanged."""
    rejected = materialize_to_table(
        evaluate_quality(docs, rules).filter("NOT kept").select("key")
    )
    rejected_keys = broadcast_if_small(rejected, row_bytes=96)
    return docs.join(
        rejected_keys, document_key(docs) == rejected_keys["key"], "left_anti"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by 64-bit hash to make duplicates adjacent."""

    def hash_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("run"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["run"].isin(
                F.get(trigrams, i - 1)["run"], F.get(trigrams, i + 1)["run"]
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return bind(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
        ),
        count_covered_words,
    )


def _scope_key(*columns: str) -> Column:
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def _select_narrowest_scopes(training_data: DataFrame, min_size: int) -> DataFrame:
    """Map each group's `own_scope` to its narrowest scope with at least `min_size` documents."""
    group_counts = training_data.groupBy("scopes").count()
    candidates = group_counts.selectExpr(
        "scopes[0] AS own_scope", "posexplode(scopes) AS (width, scope)", "count"
    )
    large_scopes = (
        candidates.groupBy("scope")
        .agg(F.sum("count").alias("size"))
        .filter(f"size >= {min_size}")
    )
    eligible = join_aggregate(candidates, large_scopes, "scope")
    return eligible.groupBy("own_scope").agg(F.min_by("scope", "width").alias("scope"))
