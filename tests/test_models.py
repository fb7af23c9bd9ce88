import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chalkline.models.categories import (
    project_category_model,
    predict_categories,
    train_category_model,
)
from chalkline.models.completion import (
    project_completion_model,
)
from chalkline.models.leniency import observer_leniency_adjustment
from chalkline.models.recommendations import project_template_recommendations, recommend
from chalkline.models.segments import DOMAINS, school_strength_segments
from tests.support.tables import read_rows, utc

CUT_OFF = utc("2024-10-01")


def read_non_deleted_projects(data_dir):
    return {
        row["project_id"]: row
        for row in read_rows(data_dir, "projects")
        if not row["is_deleted"]
    }


def is_before_cutoff(project):
    return project["created_at"] is not None and project["created_at"] < CUT_OFF


def test_completion_model_scores_all_new_projects_despite_missing_data(
    spark, hostile_dir, make_tables
):
    expected_ids = [
        project_id
        for project_id, row in read_non_deleted_projects(hostile_dir).items()
        if row["created_at"] and not is_before_cutoff(row)
    ]
    predictions = project_completion_model(spark, hostile_dir).collect()
    assert sorted(row.project_id for row in predictions) == sorted(expected_ids)
    assert all(0 < row.probability < 1 for row in predictions)

    no_history_dir = make_tables(projects=[{"project_id": "p", "created_at": CUT_OFF}])
    assert tuple(project_completion_model(spark, no_history_dir).first()) == (
        "p",
        False,
        0.5,
    )


def given_area(project):
    first_category = (project["categories"] or [None])[0] or {}
    return (first_category.get("name") or "").strip(" ").lower() or None


def test_category_model_accuracy_on_held_out_projects(spark, large_sample_dir):
    labelled_rows = (
        project_category_model(spark, large_sample_dir)
        .where("given_area IS NOT NULL")
        .collect()
    )
    assert len(labelled_rows) >= 500
    assert (
        np.mean([row.given_area == row.predicted_area for row in labelled_rows]) >= 0.9
    )


def test_category_model_predicts_known_label_for_all_non_training_projects(
    spark, hostile_dir, make_tables
):
    projects = read_non_deleted_projects(hostile_dir)
    training_labels = {
        project_id: given_area(row)
        for project_id, row in projects.items()
        if given_area(row) and is_before_cutoff(row)
    }
    predictions = project_category_model(spark, hostile_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (project_id, given_area(row))
        for project_id, row in projects.items()
        if project_id not in training_labels
    )
    assert all(
        row.predicted_area in training_labels.values() and 0 < row.confidence <= 1
        for row in predictions
    )

    project_without_text = {
        "project_id": "old",
        "created_at": utc("2024-01-01"),
        "categories": [{"name": "Only"}],
    }
    for history, expected_area in (([], None), ([project_without_text], "only")):
        (row,) = project_category_model(
            spark, make_tables(projects=[*history, {"project_id": "p"}])
        ).collect()
        assert row.predicted_area == expected_area


def test_rare_token_determines_category_with_many_classes_and_large_vocabulary(spark):
    def make_projects(ids_df, tokens_sql):
        return ids_df.selectExpr(
            "string(id) AS project_id",
            "concat('area ', id) AS given_area",
            f"array({tokens_sql}, '<project>') AS words",
        )

    unique_tokens_sql = ", ".join(
        f"concat('{letter}', id)" for letter in "abcdefghijklmno"
    )
    model = train_category_model(
        make_projects(spark.range(20_000), f"'school', {unique_tokens_sql}")
    )
    test_df = make_projects(
        spark.range(19_997, 20_000), "'school', 'unheard', concat('o', id)"
    )
    predictions = predict_categories(model, test_df).collect()
    assert len(predictions) == 3 and all(
        row.predicted_area == row.given_area for row in predictions
    )
    assert all(row.confidence == pytest.approx(0.7, abs=0.001) for row in predictions)


def assert_effects_converged(spark, data_dir):
    completed_ratings = [
        (row["entity_id"], row["created_by"], row["points_based_percentage_score"])
        for row in read_rows(data_dir, "observation_submissions")
        if row["completed_date"]
    ]
    valid_ratings = [
        rating
        for rating in completed_ratings
        if None not in rating and 0 <= rating[2] <= 100
    ]
    rows = observer_leniency_adjustment(spark, data_dir).collect()
    effects = {row[:2]: row.effect for row in rows}
    global_mean = np.mean([score for *_, score in valid_ratings])
    residuals_by_key = defaultdict(list)
    for entity, observer, score in valid_ratings:
        residuals_by_key["entity", entity].append(
            score - global_mean - effects["observer", observer]
        )
        residuals_by_key["observer", observer].append(
            score - global_mean - effects["entity", entity]
        )
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(residuals)) for key, residuals in residuals_by_key.items()
    )
    for key, residuals in residuals_by_key.items():
        assert effects[key] == pytest.approx(
            sum(residuals) / (len(residuals) + 5), abs=0.0051
        )


def test_leniency_effects_converge(spark, data_dir):
    assert_effects_converged(spark, data_dir)


def test_leniency_effects_converge_with_skewed_observer_entity_pair(spark, make_tables):
    rng = random.Random(1)
    ratings = [("same id", "same id", 95.0)] * 4000
    ratings += [
        (f"e{rng.randrange(300)}", f"u{rng.randrange(200)}", rng.uniform(0, 80))
        for _ in range(8000)
    ]
    columns = ("entity_id", "created_by", "points_based_percentage_score")
    rows = [
        {
            "submission_id": str(n),
            "completed_date": CUT_OFF,
            **dict(zip(columns, rating, strict=True)),
        }
        for n, rating in enumerate(ratings)
    ]
    assert_effects_converged(spark, make_tables(observation_submissions=rows))


def test_leniency_model_avoids_broadcast_joins(spark, make_tables, stored_plans):
    rows = [
        {
            "submission_id": str(n),
            "completed_date": CUT_OFF,
            "entity_id": f"e{n % 5}",
            "created_by": f"u{n % 3}",
            "points_based_percentage_score": float(n * n % 100),
        }
        for n in range(20)
    ]
    assert_effects_converged(spark, make_tables(observation_submissions=rows))
    assert len(stored_plans) > 1 and not any(
        "Broadcast" in plan for plan in stored_plans
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_segment_quality_is_comparable_to_reference_k_means(spark, large_sample_dir):
    rows = school_strength_segments(spark, large_sample_dir).collect()
    points = np.array([row[1:6] for row in rows])
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert len(rows) >= 100 and list(centroids.sum(axis=1)) == sorted(
        centroids.sum(axis=1)
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 1.1 * min(
        reference_k_means_cost(points, seed) for seed in range(10)
    )


def test_only_entities_with_all_domains_are_segmented(spark, make_tables):
    def make_submission(submission_id, entity_id, score, *overrides):
        domain_scores = [*((domain, score) for domain in DOMAINS), *overrides]
        themes = [
            {"external_id": domain, "score_achieved": value}
            for domain, value in domain_scores
        ]
        return {
            "submission_id": str(submission_id),
            "entity_id": entity_id,
            "completed_date": CUT_OFF,
            "themes": themes,
        }

    submissions = [
        make_submission(1, "a", 10.0),
        make_submission(2, "a", 30.0, ("DOM1", math.nan)),
        make_submission(3, "twin", 20.0, ("DOM1", 10.0)),
        make_submission(4, "strong", 90.0),
        make_submission(5, "partial", 50.0, ("DOM5", 101.0)),
        make_submission(6, None, 50.0),
    ]
    assert sorted(
        map(
            tuple,
            school_strength_segments(
                spark, make_tables(observation_submissions=submissions)
            ).collect(),
        )
    ) == [
        ("a", 10.0, 20.0, 20.0, 20.0, 20.0, 0),
        ("strong", 90.0, 90.0, 90.0, 90.0, 90.0, 1),
        ("twin", 10.0, 20.0, 20.0, 20.0, 20.0, 0),
    ]


def collect_and_validate_recommendations(spark, data_dir):
    train_by_user = defaultdict(set)
    holdout_by_user = defaultdict(set)
    recommendations = defaultdict(list)
    for row in read_non_deleted_projects(data_dir).values():
        if None not in (row["user_id"], row["project_template_id"], row["created_at"]):
            (train_by_user if is_before_cutoff(row) else holdout_by_user)[
                row["user_id"]
            ].add(row["project_template_id"])
    for row in sorted(project_template_recommendations(spark, data_dir).collect()):
        recommendations[row.user_id].append(row)
    catalog = set().union(*train_by_user.values())
    assert recommendations.keys() <= train_by_user.keys()
    for user, seen in train_by_user.items():
        templates = {row.project_template_id for row in recommendations[user]}
        scores = [row.score for row in recommendations[user]]
        assert templates <= catalog - seen and len(templates) == min(
            5, len(catalog - seen)
        )
        assert [row.choice_rank for row in recommendations[user]] == list(
            range(1, len(templates) + 1)
        )
        assert scores == sorted(scores, reverse=True)
    return (
        train_by_user,
        holdout_by_user,
        {
            user: {row.project_template_id for row in rows}
            for user, rows in recommendations.items()
        },
    )


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    train_by_user, holdout_by_user, recommendations = (
        collect_and_validate_recommendations(spark, large_sample_dir)
    )
    counts = Counter(template for seen in train_by_user.values() for template in seen)
    popular_templates = sorted(
        counts, key=lambda template: (-counts[template], template)
    )
    baseline_hits = sum(
        bool(
            holdout_by_user[user].intersection(
                [t for t in popular_templates if t not in seen][:5]
            )
        )
        for user, seen in train_by_user.items()
    )
    assert len(recommendations) >= 500
    assert (
        sum(
            bool(holdout_by_user[user] & recommendations[user])
            for user in train_by_user
        )
        > baseline_hits
    )


def test_small_catalog_yields_fewer_recommendations(spark, hostile_dir):
    collect_and_validate_recommendations(spark, hostile_dir)
    interactions_df = spark.createDataFrame(
        [
            ("all", "a"),
            ("all", "b"),
            ("all", "c"),
            ("one", "a"),
            ("one", "a"),
            ("two", "a"),
            ("two", "c"),
        ],
        "user_id string, template string",
    )
    recommendations = recommend(interactions_df, 5).collect()
    assert sorted(row[:2] for row in recommendations) == [
        ("one", 1),
        ("one", 2),
        ("two", 1),
    ]
    assert sorted(row[:3:2] for row in recommendations) == [
        ("one", "b"),
        ("one", "c"),
        ("two", "b"),
    ]


def test_recommender_trains_on_all_interactions_of_heavy_users(spark):
    def make_interactions(user_id_sql, *range_args):
        return spark.range(*range_args).selectExpr(
            f"{user_id_sql} AS user_id", "string(id) AS template"
        )

    heavy_users_df = make_interactions("concat('heavy ', id % 2)", 4000)
    new_users_df = make_interactions("string(id)", 0, 4000, 101)
    recommendations_df = recommend(
        heavy_users_df.union(new_users_df), 5, tastes=2
    ).where("user_id NOT LIKE 'heavy%'")
    pairs = recommendations_df.select("user_id", "project_template_id").collect()
    assert len(pairs) == 200 and all(
        int(user) % 2 == int(template) % 2 for user, template in pairs
    )


def test_recommends_remaining_templates_when_user_has_seen_most_of_large_catalog(spark):
    heavy_user_df = spark.range(3, 20_000).selectExpr(
        "'shared' AS user_id", "string(id) AS template"
    )
    other_users_df = spark.range(20_000).selectExpr("string(id DIV 2)", "string(id)")
    recommendations = (
        recommend(heavy_user_df.union(other_users_df), 5).toPandas().groupby("user_id")
    )
    templates_by_user = recommendations["project_template_id"].apply(set)
    assert templates_by_user.pop("shared") == {"0", "1", "2"}
    assert len(templates_by_user) == 10_000 and set(map(len, templates_by_user)) == {5}


def test_recommends_top_scoring_templates_even_if_not_top_in_any_latent_factor(
    spark, monkeypatch
):
    # Synthetic factors with integer values, so scores are exact and ties are common.
    rng = np.random.default_rng(5)
    single_factor_items = np.repeat(np.eye(3), 200, axis=0) * rng.integers(
        48, 65, (600, 1)
    )
    balanced_items = rng.integers(36, 45, (10, 3))
    low_score_items = rng.integers(0, 9, (1390, 3))
    item_factors = rng.permutation(
        np.vstack([single_factor_items, balanced_items, low_score_items])
    )
    user_factors = np.vstack(
        [np.zeros(3), np.ones(3), np.eye(3), rng.integers(0, 9, (35, 3))]
    )
    factor_dfs = (
        spark.createDataFrame(
            [*enumerate(user_factors.tolist())], "user int, liking array<float>"
        ),
        spark.createDataFrame(
            [*enumerate(item_factors.tolist())], "item int, appeal array<float>"
        ),
    )
    monkeypatch.setattr(
        "chalkline.models.recommendations._factorize", lambda *_: factor_dfs
    )
    interactions = [(f"{item % 40:02}", f"{item:04}") for item in range(2000)]

    recommendations_df = recommend(
        spark.createDataFrame(interactions, "user_id string, template string"), 5, 3
    )

    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        unseen_items = [
            item for item in np.argsort(-scores, kind="stable") if item % 40 != user
        ]
        for rank, item in enumerate(unseen_items[:5], 1):
            expected.append((f"{user:02}", rank, f"{item:04}", scores[item]))
    assert sorted(map(tuple, recommendations_df.collect())) == expected
