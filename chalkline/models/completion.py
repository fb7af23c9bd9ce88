"""Predict project completion using only the features known when a project starts."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions import arrays
from chalkline.functions.documents import is_completed, is_live
from chalkline.functions.text import folded, is_true
from chalkline.models.training import TRAIN_BEFORE, ModelStore, created_before
from chalkline.operators.shape import (
    filter_not_null,
    alias_columns,
    deduplicate_projects,
    union_by_name,
)
from chalkline.operators.users import with_profile
from chalkline.sinks.published import output_path
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table

FEATURES = (
    "from_library",
    "in_program",
    "accepted_terms",
    "duration",
    "workload",
    "job",
    "state",
)


def completion_features(projects: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `project_id`, `created_at`, the `completed` label and `FEATURES` per live project."""
    project_features = deduplicate_projects(
        filter_not_null(projects, "created_at").filter(is_live()),
        "user_id",
        "created_at",
        *alias_columns(
            completed=is_completed(),
            from_library=F.isnotnull("project_template_id"),
            in_program=F.isnotnull("program_id"),
            accepted_terms=is_true("has_accepted_t_and_c"),
            duration=folded("meta_information.duration"),
            # tanh is roughly linear for typical task counts and saturates for outliers.
            workload=F.tanh(arrays.length("tasks") / 12) * 4,
        ),
    )
    return with_profile(
        project_features,
        profiles,
        "user_id",
        "left",
        job="user_sub_type",
        state="state",
    )


def train_completion_model(training_data: DataFrame) -> PipelineModel:
    """Fit a logistic regression, using feature hashing to keep the model size fixed.

    One row with null features is added per class, so the model is still defined when the
    training data is empty or contains a single class.
    """
    prior_rows = training_data.sparkSession.sql(
        "VALUES (true), (false) AS even_odds(completed)"
    )
    labelled = union_by_name(training_data, prior_rows).withColumn(
        "label", F.col("completed").cast("double")
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(
            family="binomial", regParam=0.002, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score_completion(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the completion probability for rows from `completion_features`."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(features).select("project_id", "completed", probability)


def project_completion_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the model on older projects, then score newer ones for mentor follow-up."""
    tables = Tables(spark, data_dir)
    projects = tables.read("projects", tasks=["task_id"])
    features = materialize_to_table(
        completion_features(projects, tables.read("user_profiles"))
    )
    model = train_completion_model(features.filter(created_before(train_before)))
    ModelStore(spark, output_path(spark, output_dir, "project_completion_model")).save(
        model
    )
    return score_completion(model, features.filter(~created_before(train_before)))
