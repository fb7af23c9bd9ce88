import random

import numpy as np

from chalkline.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from chalkline.llm.robust import fit_mcd
from tests.llm import brute_force
from tests.llm.corpus import generate_text
from tests.support.plans import final_plan


def distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_statistics_match_brute_force_without_python_udf_or_shuffle(documents):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        " ",
    ]
    texts = [None, "", "\n \n \n", "a a a", "a a a a", generate_text(rng, 100_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    stats_df = compute_text_statistics(documents(texts))
    for row in stats_df.collect():
        assert (
            brute_force.text_statistics(texts[row.doc_id]).items()
            <= row.asDict().items()
        )
    assert "Python" not in final_plan(stats_df) and "Exchange" not in final_plan(
        stats_df
    )


def test_base_rule_thresholds_when_corpus_is_too_small_to_fit_model(documents):
    repeated_prefix = f"{distinct_words(15)} {distinct_words(15)} "
    texts = [None, distinct_words(49), distinct_words(50)]
    texts += [
        repeated_prefix + distinct_words(30, "v"),
        repeated_prefix + distinct_words(29, "v"),
    ]
    rows = evaluate_quality(documents(texts)).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [True, True, False, False, True]
    assert all(row.kept != row.base_failed and row.distance is None for row in rows)


def test_per_source_models_are_robust_to_outliers(documents):
    rng = random.Random(2)

    def generate_prose() -> str:
        return generate_text(rng, rng.randrange(60, 400))

    def generate_markup() -> str:
        return generate_prose().replace(" ", "<> ")

    inliers = [(generate_prose(), "en", "web") for _ in range(160)]
    inliers += [(generate_markup(), "en", "code") for _ in range(32)]
    inliers += [(generate_prose(), "en", None) for _ in range(200)] + [
        (generate_prose(), None, "tiny")
    ]
    outliers = [(generate_markup(), "en", "web") for _ in range(40)]
    outliers += [
        (generate_prose().upper(), "en", "tiny"),
        (generate_prose(), "en", "code"),
    ]
    outliers += outliers[:1] * 500
    docs_df = documents([(i, *row) for i, row in enumerate(inliers + outliers)])
    assert (
        sorted(drop_low_quality(docs_df).collect()) == docs_df.collect()[: len(inliers)]
    )


def test_model_fitting_deduplicates_by_text_not_by_statistics(documents):
    # Both the shuffled prose and the low-quality markup are synthetic.
    rng = random.Random(4)
    word_lists = [generate_text(rng, rng.randrange(60, 200)).split() for _ in range(10)]
    clean = [
        " ".join(rng.sample(words, len(words)))
        for words in word_lists
        for _ in range(24)
    ]
    outliers = [
        generate_text(rng, rng.randrange(60, 200)).replace(" ", "<> ")
        for _ in range(60)
    ]
    assert len(set(clean)) == 240
    assert (
        len({tuple(brute_force.text_statistics(text).values()) for text in clean}) == 10
    )

    rows = evaluate_quality(documents(clean + outliers + outliers[:1] * 300)).collect()

    assert len(rows) == 600 and not any(row.base_failed for row in rows)
    assert sorted(row.doc_id for row in rows if row.kept) == list(range(len(clean)))


def test_mcd_recovers_correlated_gaussian_despite_clustered_outliers(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, -0.3], [0.0, -0.3, 2.0]])
    inliers = rng.multivariate_normal([5, 0, -5], covariance, 4000)
    outliers = rng.normal([8, -3, -5], 0.1, (400, 3))
    rows = [(1, *map(float, x)) for x in np.vstack([inliers, outliers])] + [
        (2, 1.0, 1.0, 1.0)
    ] * 9
    points_df = spark.createDataFrame(
        rows, "scope long, x0 double, x1 double, x2 double"
    )

    scored_pdf = (
        fit_mcd(points_df, ridge=[0.01] * 3).with_distance(points_df).toPandas()
    )

    assert (scored_pdf[scored_pdf.scope == 2].distance2 < 1e-9).all()
    scored_pdf = scored_pdf[scored_pdf.scope == 1]
    centred = scored_pdf[["x0", "x1", "x2"]].to_numpy() - [5, 0, -5]
    expected_distance2 = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
    )
    ratios = (scored_pdf.distance2 / expected_distance2)[expected_distance2 > 2]
    assert 0.65 < ratios.min() and ratios.max() < 1.15
