"""Naive Bayes classifier that predicts a project's improvement area from its text.

The model is a table with one row per observed (word, area) pair, and projects are scored by joining
against it. There is no limit on vocabulary size or the number of areas.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.functions.documents import is_live
from chalkline.functions.text import folded, null_if_blank
from chalkline.models.training import TRAIN_BEFORE, created_before, words
from chalkline.operators.joins import join_aggregate
from chalkline.operators.shape import alias_columns, deduplicate_projects
from chalkline.sinks.published import publish_table
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

# Weight of the corpus-wide word distribution in Jelinek-Mercer smoothing. A word then contributes
# nothing to the score of areas it never occurred in, so the model needs no rows for those pairs.
_BACKGROUND_SHARE = 0.3

# Appended to every project's word list so that the most frequent area is always a candidate.
_BIAS_TOKEN = "<project>"


def category_features(projects: DataFrame) -> DataFrame:
    """Return `project_id`, `created_at`, `given_area` and distinct `words` per live project."""
    text = F.concat_ws(
        " ", "title", "description", "meta_information.goal", "tasks.name"
    )
    return deduplicate_projects(
        projects.filter(is_live()),
        "created_at",
        *alias_columns(
            given_area=null_if_blank(folded(arrays.first("categories.name"))),
            words=F.array_append(F.array_distinct(words(text)), _BIAS_TOKEN),
        ),
    )


def train_category_model(examples: DataFrame) -> DataFrame:
    """Return model rows of `word`, `area`, the area's `prior` and the word's log `weight`."""
    counts = materialize_to_table(
        examples.selectExpr("explode(words) AS word", "given_area AS area")
        .groupBy("word", "area")
        .count()
    )
    is_bias = F.col("word") == _BIAS_TOKEN
    count = F.col("count")
    count_aggs = alias_columns(
        projects=F.sum(F.when(is_bias, count)), words=F.sum(F.when(~is_bias, count))
    )
    total_projects, total_words = counts.agg(*count_aggs).first()
    background_rates = counts.groupBy("word").agg(
        (F.sum(count) / F.lit(total_words)).alias("general_rate")
    )
    majority_class = counts.filter(is_bias).orderBy(count.desc(), "area").limit(1)

    pairs = join_aggregate(
        counts.filter(~is_bias).union(majority_class), background_rates, "word"
    )
    pairs = join_aggregate(pairs, counts.groupBy("area").agg(*count_aggs), "area")
    lift = count / F.col("words") / F.col("general_rate")
    weight = F.when(is_bias, 0.0).otherwise(F.log1p(lift * (1 / _BACKGROUND_SHARE - 1)))
    prior = F.col("projects") / F.lit(total_projects)
    return pairs.select("word", "area", *alias_columns(prior=prior, weight=weight))


def predict_categories(model: DataFrame, projects: DataFrame) -> DataFrame:
    """Predict the most likely area and its probability for each row of `category_features`."""
    project_keys = ["project_id", "given_area"]
    project_words = projects.select(*project_keys, F.explode("words").alias("word"))
    candidates = project_words.join(model, "word", "left").groupBy(
        *project_keys, "area", "prior"
    )
    scored = candidates.agg((F.log("prior") + F.sum("weight")).alias("score"))
    max_score = F.max("score").over(Window.partitionBy(project_keys))
    # Areas that share no words with a project contribute only their priors to the normalizer.
    unmatched_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(-F.max("score"))
    normalizer = F.sum(F.exp(F.col("score") - F.col("best"))) + unmatched_mass
    predicted_area = F.min(
        F.when(F.col("score") >= F.col("best") - 1e-9, F.col("area"))
    )
    return (
        scored.withColumn("best", max_score)
        .groupBy(project_keys)
        .agg(
            *alias_columns(
                predicted_area=predicted_area,
                confidence=F.nvl(1 / normalizer, F.lit(0.0)),
            )
        )
    )


def project_category_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on older labelled projects, publish the model, and predict areas for all others."""
    projects = Tables(spark, data_dir).read("projects", tasks=["name"])
    features = materialize_to_table(category_features(projects))
    is_training_row = F.isnotnull("given_area") & created_before(train_before)
    trained_model = train_category_model(features.filter(is_training_row))
    model = publish_table(trained_model, output_dir, "project_category_model")
    return predict_categories(model, features.filter(~is_training_row))
