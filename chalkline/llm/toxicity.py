"""Toxic span detection and document scoring with a conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import slice_by_size, with_text_results
from chalkline.llm.crf import LinearChainCRF, fit_crf
from chalkline.llm.frames import sanitized_text
from chalkline.llm.letters import WordTokenizer
from chalkline.llm.word_features import (
    FEATURE_BITS,
    WordFeatures,
    infer_word_labels,
    extract_word_features,
)
from chalkline.workspace import materialize_to_table

_STEPS_PER_EPOCH = 64
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "toxic_spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for the training sample. Documents are sampled by hash within these limits.

    Texts larger than one eighth of the byte budget are skipped, never truncated.
    """

    toxic_documents: int = 2500
    clean_documents: int = 7500
    text_bytes: int = 24 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and a `calibration` mapping aggregated marginals to a toxicity probability."""

    alphabet: WordTokenizer
    tagger: LinearChainCRF | None = None
    calibration: np.ndarray | None = None

    def assess(self, texts: list[str]) -> list[tuple[float, list[tuple]]]:
        if self.tagger is None:
            return [(0.0, [])] * len(texts)
        words = extract_word_features(self.alphabet, texts)
        marginals, _ = self.tagger.marginals(words.chains())
        features = _calibration_features(marginals, words.owners, len(texts))
        scores = _sigmoid(features @ self.calibration) * np.isin(
            range(len(texts)), words.owners
        )
        return list(zip(scores, _extract_toxic_spans(words, marginals, len(texts))))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
) -> ToxicityModel:
    """Fit the tagger on a bounded sample of the documents in `labels` (doc_id, toxic).

    If `labels` has `toxic_spans`, a list of (start, end) code point offsets, words overlapping a
    span are labelled toxic. Otherwise word labels are inferred from document labels. Null labels
    and ids are ignored, and conflicting labels resolve to toxic. If no toxic words are found, the
    model scores every text 0.
    """
    tokenizer = WordTokenizer()
    sample = _sample_training_data(docs, labels, bounds)
    sizes = pc.binary_length(sample["text"]).to_numpy()
    is_toxic = sample["toxic"].to_numpy()
    batch_slices = list(slice_by_size(sizes, sizes.sum() // _STEPS_PER_EPOCH))
    batches = [
        extract_word_features(tokenizer, sample["text"][rows].to_pylist())
        for rows in batch_slices
    ]
    if not batches:
        return ToxicityModel(tokenizer)
    if "toxic_spans" in sample.column_names:
        spans = (sample["toxic_spans"][rows].to_pylist() for rows in batch_slices)
        word_labels = [*map(_spans_to_word_labels, batches, spans)]
    else:
        word_labels = infer_word_labels(
            [(words, is_toxic[rows]) for words, rows in zip(batches, batch_slices)]
        )
    if not any(batch_labels.any() for batch_labels in word_labels):
        return ToxicityModel(tokenizer)

    sequence_batches = [batches.pop(0).chains() for _ in batch_slices]
    tagger = fit_crf([*zip(sequence_batches, word_labels)], 2**FEATURE_BITS)
    features = [
        _calibration_features(
            tagger.marginals(batch)[0], batch.owners, rows.stop - rows.start
        )
        for batch, rows in zip(sequence_batches, batch_slices)
    ]
    calibration = _fit_logistic(
        np.vstack(features), is_toxic, sample["weight"].to_numpy()
    )
    return ToxicityModel(tokenizer, tagger, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` in [0, 1] and `toxic_spans`, the runs of words with toxic probability >= 0.5.

    Each span has start and end code point offsets and its maximum marginal probability. Text with
    no words scores 0. Only `text` is read, row by row, so null ids and duplicates are allowed.

    Null text has no words, and long text is tagged as a single sequence. Existing `score` and
    `toxic_spans` columns are replaced and all others are preserved. Empty input produces empty
    output.
    """
    return with_text_results(docs, lambda: model.assess, _RESULT_TYPE)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> pa.Table:
    """Sample distinct texts with `toxic` and a `weight` that corrects for class oversampling."""
    has_spans = dict(labels.dtypes).get("toxic_spans", "").startswith("array<struct")
    label_columns = ["toxic", "toxic_spans"] if has_spans else ["toxic"]
    label_aggs = [F.max(name).alias(name) for name in label_columns]
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = (
        valid_labels.withColumn("toxic", F.col("toxic").cast("boolean"))
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    toxic_rate = valid_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0

    hash_ordered = valid_labels.orderBy(F.xxhash64("doc_id"))
    toxic_labels = hash_ordered.filter("toxic").limit(bounds.toxic_documents)
    sampled_labels = toxic_labels.union(
        hash_ordered.filter("NOT toxic").limit(bounds.clean_documents)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = _collect_within_budget(
        texts.groupBy("text").agg(*label_aggs), bounds.text_bytes
    )

    is_toxic = sample["toxic"].to_numpy()
    sample_toxic_rate = (is_toxic.sum() + 0.5) / (len(sample) + 1)
    weights = np.where(
        is_toxic,
        toxic_rate / sample_toxic_rate,
        (1 - toxic_rate) / (1 - sample_toxic_rate),
    )
    return sample.append_column("weight", pa.array(weights))


def _collect_within_budget(texts: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the sizes first, then as many texts as fit in `max_bytes`, in hash order."""
    with_sizes = texts.withColumns(
        {"lot": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    candidates = materialize_to_table(
        with_sizes.filter(F.col("size") <= max_bytes // 8)
    )
    sizes = candidates.select("lot", "size").toArrow().sort_by("lot")
    selected_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    max_hash = int(selected_hashes.max(initial=-(2**63)))
    return candidates.filter(F.col("lot") <= max_hash).toArrow().sort_by("lot")


def _spans_to_word_labels(
    words: WordFeatures, spans: list[list[dict] | None]
) -> np.ndarray:
    labels = np.zeros(len(words.owners), bool)
    doc_offsets = np.searchsorted(words.owners, np.arange(len(spans) + 1))
    for lo, hi, doc_spans in zip(doc_offsets, doc_offsets[1:], spans):
        starts = words.starts[lo:hi]
        ends = words.ends[lo:hi]
        for span in filter(None, doc_spans or ()):
            labels[lo:hi] |= (starts < (span["end"] or 0)) & (
                ends > (span["start"] or 0)
            )
    return labels


def _calibration_features(
    marginals: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Return each document's intercept, maximum marginal, and log toxic word count and rate.

    The count sums squared marginals so that many small values in a long text don't add up to toxic
    words. The rate distinguishes a short insult from a long text containing an ambiguous word.
    """
    max_marginals = np.zeros(num_docs)
    np.maximum.at(max_marginals, doc_indices, marginals)
    toxic_count = np.bincount(doc_indices, marginals**2, num_docs)
    toxic_percent = (
        100 * toxic_count / np.maximum(np.bincount(doc_indices, minlength=num_docs), 1)
    )
    return np.column_stack(
        [
            np.ones(num_docs),
            max_marginals,
            np.log1p(toxic_count),
            np.log1p(toxic_percent),
        ]
    )


def _extract_toxic_spans(
    words: WordFeatures, marginals: np.ndarray, num_docs: int
) -> list[list[tuple]]:
    spans: list[list[tuple]] = [[] for _ in range(num_docs)]
    is_toxic = marginals >= 0.5
    for i in np.flatnonzero(is_toxic):
        doc_spans = spans[words.owners[i]]
        start = words.starts[i]
        probability = marginals[i]
        if doc_spans and is_toxic[i - 1]:
            start, _, previous_max = doc_spans.pop()
            probability = max(probability, previous_max)
        doc_spans.append((int(start), int(words.ends[i]), probability))
    return spans


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, with a small L2 penalty to prevent divergence on separable data."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (labels - probabilities)) - penalty @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + penalty
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
