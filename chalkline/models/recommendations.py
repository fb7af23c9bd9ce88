"""Recommend library project templates using collaborative filtering.

Implicit-feedback alternating least squares (ALS) learns user and template vectors with `tastes`
latent factors from all interactions. A user's interactions are never self-joined.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.documents import is_live
from chalkline.models.training import TRAIN_BEFORE, created_before
from chalkline.operators.joins import join_aggregate
from chalkline.operators.ordered import top_n_per_group, with_row_numbers
from chalkline.operators.shape import conform_to_schema, filter_not_null
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

COLUMNS = "user_id string, choice_rank int, project_template_id string, score double"

# Number of ranks fetched per shuffled row in a deep search. Does not affect the results.
_PAGE_SIZE = 128


def project_template_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    limit: int = 5,
    tastes: int = 6,
) -> DataFrame:
    """Recommend the top unseen templates to each user who has used a library template."""
    projects = filter_not_null(
        Tables(spark, data_dir).read("projects"), "user_id", "project_template_id"
    )
    training_projects = projects.filter(is_live() & created_before(train_before))
    interactions = training_projects.selectExpr(
        "user_id", "project_template_id AS template"
    )
    return recommend(interactions, limit, tastes)


def recommend(interactions: DataFrame, limit: int, tastes: int = 6) -> DataFrame:
    """Return the top `limit` unseen templates per `user_id`, breaking ties by lowest template id.

    For a user with n interactions, the first n + `limit` entries of any factor's ranking contain
    `limit` unseen templates, or all that exist. The best of these form a shortlist. The rankings
    are then searched deep enough to find every template that outranks its last entry.
    """
    history = materialize_to_table(
        with_row_numbers(interactions.distinct(), ["user_id"], ["template"], "place")
    )
    if history.isEmpty():
        return conform_to_schema(history, COLUMNS)
    user_ids = history.filter("place = 0").select("user_id")
    users = materialize_to_table(with_row_numbers(user_ids, [], ["user_id"], "user"))
    template_ids = history.select("template").distinct()
    items = materialize_to_table(
        with_row_numbers(template_ids, [], ["template"], "item")
    )
    user_factors, item_factors = _factorize(
        history.join(users, "user_id").join(items, "template"), tastes
    )
    user_vectors = materialize_to_table(
        users.join(user_factors, "user").select("user_id", "liking")
    )
    rankings = materialize_to_table(
        _rank_templates_by_factor(items.join(item_factors, "item"))
    )

    def select_top_unseen(candidates: DataFrame) -> DataFrame:
        unseen = candidates.distinct().join(
            history, ["user_id", "template"], "left_anti"
        )
        return top_n_per_group(
            unseen, ["user_id"], [F.desc("score"), "template"], limit, "choice_rank"
        )

    initial_candidates = _initial_candidates(
        history.join(user_vectors, "user_id"), rankings, limit, tastes
    )
    shortlist = materialize_to_table(select_top_unseen(initial_candidates))
    thresholds = shortlist.filter(F.col("choice_rank") == limit).join(
        user_vectors, "user_id"
    )
    extra_candidates = _candidates_above_threshold(
        thresholds, rankings, items.count(), tastes
    )
    ranked = select_top_unseen(
        shortlist.drop("choice_rank").unionByName(extra_candidates)
    )
    return conform_to_schema(
        ranked.withColumnRenamed("template", "project_template_id"), COLUMNS
    )


def _factorize(interactions: DataFrame, tastes: int) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the non-negative user factors (`liking`) and item factors (`appeal`)."""
    num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
    als = ALS(rank=tastes, implicitPrefs=True, nonnegative=True, seed=0)
    model = als.setNumBlocks(num_blocks).fit(
        interactions.selectExpr("user", "item", "1 AS rating")
    )
    return model.userFactors.toDF("user", "liking"), model.itemFactors.toDF(
        "item", "appeal"
    )


def _rank_templates_by_factor(templates: DataFrame) -> DataFrame:
    """Assign each template a 0-based `rank` per latent factor (`taste`) by descending `weight`."""
    weights = templates.selectExpr(
        "template", "appeal", "posexplode(appeal) AS (taste, weight)"
    )
    return with_row_numbers(weights, ["taste"], [F.desc("weight"), "template"], "rank")


def _score(item_vector: Column | Sequence[Column], tastes: int) -> Column:
    """Compute the dot product. Bounds use it too, so rounding cannot push a score above them."""
    return sum(
        (F.col("liking")[factor] * item_vector[factor]).cast("double")
        for factor in range(tastes)
    )


def _initial_candidates(
    history: DataFrame, rankings: DataFrame, limit: int, tastes: int
) -> DataFrame:
    """Score the top n + `limit` templates of every factor for a user with n interactions."""
    factor_index = F.explode(F.sequence(F.lit(0), F.lit(tastes - 1))).alias("taste")
    offset_rank = F.col("place") + limit
    ranks = F.sequence(
        F.when(F.col("place") == 0, 0).otherwise(offset_rank), offset_rank
    )
    rank_lookups = history.select(
        "user_id", "liking", factor_index, F.explode(ranks).alias("rank")
    )
    score = _score(F.col("appeal"), tastes).alias("score")
    return rank_lookups.join(rankings, ["taste", "rank"]).select(
        "user_id", "template", score
    )


def _candidates_above_threshold(
    thresholds: DataFrame, rankings: DataFrame, num_items: int, tastes: int
) -> DataFrame:
    """Return all templates that outrank the one in each user's row of `thresholds`."""
    depth = _search_depth(rankings, num_items, tastes).alias("depth")
    searches = thresholds.select(
        "user_id", "liking", F.struct("score", "template").alias("last"), depth
    )
    # Each ranking contains every template, so a full scan needs only one ranking.
    page_lookups = searches.selectExpr(
        "*",
        f"explode(sequence(0, IF(depth < {num_items}, {tastes - 1}, 0))) AS taste",
        f"explode(sequence(0, (depth - 1) DIV {_PAGE_SIZE})) AS page",
    )
    pages = rankings.groupBy(
        "taste", F.expr(f"rank DIV {_PAGE_SIZE}").alias("page")
    ).agg(F.collect_list(F.struct("template", "appeal")).alias("entries"))
    user_pages = join_aggregate(page_lookups, pages, ["taste", "page"])
    candidates = user_pages.select("user_id", "liking", "last", F.inline("entries"))
    scored = candidates.withColumn("score", _score(F.col("appeal"), tastes))
    above_threshold = scored.filter(
        "score > last.score OR (score = last.score AND template < last.template)"
    )
    return above_threshold.select("user_id", "template", "score")


def _search_depth(rankings: DataFrame, num_items: int, tastes: int) -> Column:
    """Return how many ranks to scan per factor to find all templates reaching a user's `score`.

    A template beyond that depth in every ranking scores at most the dot product of `liking` and
    the weights at that depth. The depth doubles until this upper bound drops below `score`, or a
    full scan is cheaper.
    """
    doubling_depths = (
        _PAGE_SIZE << exponent for exponent in range(num_items.bit_length())
    )
    depths = [depth for depth in doubling_depths if depth * tastes < num_items]
    boundary_rows = (
        rankings.filter(F.col("rank").isin(depths))
        .select("rank", "taste", "weight")
        .collect()
    )
    weights = {
        (rank, factor): F.lit(weight).cast("float")
        for rank, factor, weight in boundary_rows
    }

    def is_bound_below_threshold(depth: int) -> Column:
        return _score(
            [weights[depth, factor] for factor in range(tastes)], tastes
        ) < F.col("score")

    return F.coalesce(
        *(F.when(is_bound_below_threshold(depth), depth) for depth in depths),
        F.lit(num_items),
    )
