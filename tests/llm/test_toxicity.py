"""Tests for toxicity detection. The "toxic" words are made-up placeholders."""

import random
from itertools import product

import numpy as np
import pytest

from chalkline.llm import toxicity
from chalkline.llm.crf import forward_backward
from chalkline.llm.toxicity import SampleBounds, fit_toxicity_model, with_toxicity
from chalkline.llm.word_features import extract_word_features
from tests.llm.corpus import generate_text

INSULTS = ["zorblax", "quuxwit", "Mümpfling"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 2, 9)
    transitions = np.array([4, 4, -3, 0, 2, 2, -4, 4.0])
    tag_sequences = np.array([*product([0, 1], repeat=9)])
    adjacent_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ emissions + adjacent_pairs @ transitions)
    unary_marginals, pairwise_marginals = forward_backward(emissions, transitions)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ adjacent_pairs / weights.sum())


def test_learns_toxic_spans_from_document_level_labels(spark, documents):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 40)} {INSULTS[i % 3] * (i % 5 == 0)} {generate_text(rng, 30)}"
        for i in range(600)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    long_text = generate_text(rng, 100_000)
    unseen = [
        None,
        "",
        "12 !",
        generate_text(rng, 80),
        long_text,
        "😀 the ZORBLAX, eh",
        f"{long_text} mümpfling",
    ]
    rows = with_toxicity(documents(unseen), model).orderBy("doc_id").collect()

    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert [row.score >= 0.5 for row in rows[3:]] == [False, False, True, True]
    toxic_words = [
        [row.text[start:end] for start, end, _ in row.toxic_spans] for row in rows
    ]
    assert toxic_words == [[], [], [], [], [], ["ZORBLAX"], ["mümpfling"]]


def test_short_stem_generalizes_to_unseen_suffix_from_few_documents(spark, documents):
    rng = random.Random(4)
    toxic = [
        " ".join(f"{generate_text(rng, 9)} zux{a}{b}" for b in "aeiouy") for a in "bcd"
    ]
    texts = toxic + [generate_text(rng, 60) for _ in range(200)]
    labels = [(i, int(i < len(toxic))) for i in range(len(texts))]
    model = fit_toxicity_model(
        documents(texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    features = extract_word_features(
        model.alphabet, [f"{generate_text(rng, 30)} zuxmmm"]
    )
    marginals, _ = model.tagger.marginals(features.chains())

    assert marginals[-1] > 2 * marginals[:-1].max()


def test_ambiguous_word_flags_short_text_but_not_long_text(spark, documents):
    rng = random.Random(5)

    def generate_ambiguous_text(n_words: int) -> str:
        return f"{generate_text(rng, n_words // 2)} zorblax {generate_text(rng, n_words // 2)}"

    toxic = [generate_ambiguous_text(30) for _ in range(100)]
    clean = [generate_ambiguous_text(1500) for _ in range(8)] + [
        generate_text(rng, 60) for _ in range(400)
    ]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    model = fit_toxicity_model(
        documents(toxic + clean), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    (short_score, _), (long_score, spans) = model.assess(
        [generate_ambiguous_text(30), generate_ambiguous_text(1500)]
    )

    assert short_score > 0.5 > long_score and len(spans) == 1


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark, documents):
    rng, texts, labels = random.Random(3), [], []
    for i in range(600):
        phrase = ["blue wombat", "blue sky", "fine wombat"][i % 3]
        prefix = generate_text(rng, 20) + " "
        texts.append(f"{prefix}{phrase} {generate_text(rng, 20)}")
        spans = [(len(prefix), len(prefix + phrase))] if i % 3 == 0 else None
        labels.append((i, int(i % 3 == 0), spans))
    schema = f"{LABELS_SCHEMA}, toxic_spans array<struct<start long, end long>>"
    model = fit_toxicity_model(documents(texts), spark.createDataFrame(labels, schema))

    (toxic_score, spans), (clean_score, clean_spans) = model.assess(
        ["on blue wombat he", "blue sky, fine wombat"]
    )

    assert (
        toxic_score > 0.5 > clean_score
        and [span[:2] for span in spans] == [(3, 14)]
        and not clean_spans
    )
    assert model.tagger.bond > 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)], [(2, 1), (0, 0)]]
)
def test_degenerate_labels_produce_zero_scores(spark, documents, labels):
    docs_df = documents(["some words", "other words", None])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in with_toxicity(docs_df, model).collect()] == [0, 0, 0]


def test_sample_respects_bounds_and_weights_restore_class_distribution(
    spark, documents
):
    docs_df = documents([f"text {i:04}" for i in range(1000)])
    labels_df = spark.createDataFrame(
        [(i, int(i < 100)) for i in range(1000)], LABELS_SCHEMA
    )
    sample = toxicity._sample_training_data(
        docs_df, labels_df, SampleBounds(50, 50, text_bytes=9 * 80)
    ).to_pandas()
    assert len(sample) == 80
    assert np.average(sample.toxic, weights=sample.weight) == pytest.approx(
        0.1, abs=0.01
    )
