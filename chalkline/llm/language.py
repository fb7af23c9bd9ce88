"""Language identification with a mixture model (Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximization (EM) estimates each document's language proportions. Languages are added
greedily, as long as they improve the log likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import BATCH_BYTES, slice_by_size, with_text_results
from chalkline.llm.frames import sanitized_text
from chalkline.llm.letters import WordTokenizer, TokenizedChunk, hash_slots
from chalkline.operators.shape import conform_to_schema

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024 * 1024

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.05
_EM_STEPS = 12
# Cap each word's evidence so that names, quotations and loanwords cannot dominate the prediction.
_MAX_WORD_EVIDENCE = 6.0
_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model. `log_likelihoods` has shape (hash slots, languages)."""

    languages: list[str]
    log_likelihoods: np.ndarray
    alphabet: WordTokenizer

    def word_evidence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log likelihoods, relative to its best language, and its text index."""
        bits = len(self.log_likelihoods).bit_length() - 1
        chunk_scores, text_indices = [], []
        for chunk in self.alphabet.stretches(texts, 2**18 // len(self.languages)):
            position_scores = sum(
                self.log_likelihoods.take(slots, 0)
                for slots in _hash_ngrams(chunk, bits)
            )
            # Each character appears in several n-grams, so scale down to avoid overcounting.
            word_scores = (
                np.add.reduceat(position_scores, chunk.starts) / _MAX_NGRAM_LENGTH
            )
            chunk_scores.append(np.ascontiguousarray(word_scores.T))
            text_indices.append(chunk.owners)
        scores = np.concatenate(chunk_scores, axis=1)
        return np.maximum(
            scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE
        ), np.concatenate(text_indices)


def fit_language_model(docs: DataFrame, bits: int = 18) -> LanguageModel:
    """Fit a model from n-gram counts per `lang` in 2^bits hash slots, ignoring unlabelled rows.

    Model size depends only on the number of languages and slots, and is validated before counting.
    """
    tokenizer = WordTokenizer()
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    max_languages = MAX_MODEL_BYTES // (4 << bits)
    distinct_languages = (
        labelled_docs.filter(F.col("text").rlike(r"\p{L}")).select("lang").distinct()
    )
    languages = [
        lang for (lang,) in distinct_languages.orderBy("lang").take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise ValueError(
            f"a model of more than {max_languages} languages needs fewer than {bits} bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 2**bits + 1), np.int64)
        for batch in batches:
            lang_indices = pc.index_in(batch["lang"], pa.array(languages, pa.string()))
            for lang_index in lang_indices.drop_null().unique():
                texts = batch["text"].filter(pc.equal(lang_indices, lang_index))
                for batch_slice in slice_by_size(
                    pc.binary_length(texts).to_numpy(), 4 * BATCH_BYTES
                ):
                    for chunk in tokenizer.stretches(texts[batch_slice].to_pylist()):
                        slots = np.concatenate([*_hash_ngrams(chunk, bits)])
                        counts[lang_index.as_py()] += np.bincount(
                            slots, minlength=2**bits + 1
                        )
        language, slot = np.nonzero(counts[:, :-1])
        yield pa.record_batch(
            {"language": language, "slot": slot, "n": counts[language, slot]}
        )

    partial_counts = labelled_docs.mapInArrow(
        count_ngrams, "language long, slot long, n long"
    )
    merged_counts = partial_counts.groupBy("language", "slot").agg(
        F.sum("n").alias("n")
    )
    totals = conform_to_schema(
        merged_counts, "language int, slot int, n float"
    ).toArrow()
    counts = np.zeros((2**bits, len(languages)), np.float32)
    counts[totals["slot"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return LanguageModel(languages, _smoothed_log_likelihoods(counts), tokenizer)


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages` (each language's word share, in descending order).

    Each additional language must improve the log likelihood by `penalty` * log(1 + word count).
    The score is the top language's share times the probability that no excluded language fits the
    text better. Ties are broken by code point order. Null texts and texts without letters are
    labelled "und" with score 0, as are all texts if the model has no languages.

    Rows are processed independently using only `text`, so null ids and duplicate rows are allowed.
    Long texts are not truncated. Existing columns with the three output names are overwritten, and
    empty input produces empty output.
    """

    def predict_languages(texts: list[str]) -> list[tuple]:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        scorable_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if scorable_indices and model.languages:
            word_scores, text_indices = model.word_evidence(
                [texts[i] for i in scorable_indices]
            )
            word_counts = np.bincount(text_indices)
            weights = select_mixtures(word_scores, word_counts, penalty)
            total_scores = _sum_per_text(word_scores, word_counts)
            for i, text_weights, text_scores in zip(
                scorable_indices, weights.T, total_scores.T
            ):
                results[i] = _build_prediction(
                    model.languages, text_weights, text_scores
                )
        return results

    return with_text_results(docs, lambda: predict_languages, _RESULT_TYPE)


def select_mixtures(
    word_scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return mixture weights (languages, texts) from word log likelihoods (languages, words)."""
    likelihoods = np.exp(word_scores)
    text_indices = np.arange(len(word_counts))
    total_scores = _sum_per_text(word_scores, word_counts)
    weights = np.zeros(total_scores.shape)
    weights[total_scores.argmax(axis=0), text_indices] = 1
    best_scores = total_scores.max(axis=0)
    min_gain = penalty * np.log1p(word_counts)

    # A mixture's log likelihood is at most 0, so skip texts that cannot gain more than the penalty.
    active = best_scores + min_gain < 0
    while active.any():
        active_likelihoods = likelihoods[:, np.repeat(active, word_counts)]
        active_counts = word_counts[active]
        language_mask = weights[:, active] > 0
        gradients = _sum_per_text(
            active_likelihoods
            / _mixture_likelihoods(
                active_likelihoods, active_counts, weights[:, active]
            ),
            active_counts,
        )
        language_mask[
            np.where(language_mask, -1, gradients).argmax(axis=0),
            np.arange(len(active_counts)),
        ] = True
        new_weights, new_scores = _fit_mixture_weights(
            active_likelihoods, active_counts, language_mask
        )
        improved = (new_scores > (best_scores + min_gain)[active]) & (
            weights[:, active] == 0
        ).any(axis=0)
        active[active] = improved
        weights[:, active], best_scores[active] = (
            new_weights[:, improved],
            new_scores[improved],
        )
    return weights


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the selected languages and return each text's weights and log likelihood."""
    weights = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        previous_weights = weights
        weights = weights * _sum_per_text(
            likelihoods / _mixture_likelihoods(likelihoods, word_counts, weights),
            word_counts,
        )
        weights /= weights.sum(axis=0)
        if np.abs(weights - previous_weights).max() < 1e-7:
            break
    return weights, _sum_per_text(
        np.log(_mixture_likelihoods(likelihoods, word_counts, weights)), word_counts
    )


def _mixture_likelihoods(
    likelihoods: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        np.repeat(weights.astype(np.float32), word_counts, axis=1) * likelihoods
    ).sum(axis=0)


def _sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        values, np.cumsum(word_counts) - word_counts, axis=-1
    ).astype(np.float64)


def _build_prediction(
    languages: list[str], weights: np.ndarray, total_scores: np.ndarray
) -> tuple:
    ranking = [i for i in np.argsort(-weights, kind="stable") if weights[i] > 0]
    excluded_odds = np.exp(
        np.minimum(total_scores[weights == 0] - total_scores[ranking[0]], 0)
    ).sum()
    mixture = [(languages[i], weights[i]) for i in ranking]
    return languages[ranking[0]], weights[ranking[0]] / (1 + excluded_odds), mixture


def _hash_ngrams(chunk: TokenizedChunk, bits: int) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the hash slot of the n-gram ending at each position.

    An n-gram may include the boundary on either side of its word. Positions without a valid n-gram
    get the sentinel slot 2^bits.
    """
    codes = chunk.codes
    in_word = codes != 0
    hashes = codes
    valid = in_word
    interior_in_word = np.roll(in_word, 1)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        yield np.where(valid, hash_slots(hashes, length, bits), 2**bits)
        hashes = np.roll(hashes, 1) * np.uint32(0x01000193) + codes
        if length == 1:
            valid = in_word | interior_in_word
        else:
            valid = interior_in_word
            interior_in_word = interior_in_word & np.roll(interior_in_word, 1)


def _smoothed_log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Smooth towards the mean across languages, so that unseen n-grams favour no language."""
    frequencies = counts / np.maximum(counts.sum(axis=0, dtype=np.float64), 1).astype(
        np.float32
    )
    background = (
        frequencies.sum(axis=1, keepdims=True) / max(counts.shape[1], 1) + 1e-12
    )
    log_ratios = np.log((1 - _SMOOTHING) * frequencies / background + _SMOOTHING)
    return np.vstack([log_ratios, np.zeros_like(log_ratios[:1])])
