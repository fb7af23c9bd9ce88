"""Cluster entities into segments with similar domain scores."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.rubric import domain_scores
from chalkline.operators.shape import filter_not_null, alias_columns
from chalkline.sources.tables import Tables
from chalkline.workspace import materialize_to_table, side_by_side

DOMAINS = ("DOM1", "DOM2", "DOM3", "DOM4", "DOM5")
RESTARTS = 5


def school_strength_segments(
    spark: SparkSession,
    data_dir: str,
    domains: Sequence[str] = DOMAINS,
    segments: int = 4,
) -> DataFrame:
    """Return each entity's mean domain scores and k-means segment, numbered weakest to strongest.

    Only entities with a score from 0 to 100 in every domain are included.
    """
    observations = Tables(spark, data_dir).observations(
        themes=["external_id", "score_achieved"]
    )
    scores = domain_scores(filter_not_null(observations, "entity_id", "completed_date"))
    domain_means = {
        domain.lower(): F.avg(
            F.when(F.col("domain_external_id") == domain, F.col("score"))
        )
        for domain in domains
    }
    entity_means = (
        scores.filter(F.col("score").between(0, 100))
        .groupBy("entity_id")
        .agg(*alias_columns(domain_means))
    )
    profiles = materialize_to_table(filter_not_null(entity_means, *domain_means))
    # Spark's k-means fails when it is asked for more clusters than there are distinct points.
    segments = profiles.select(*domain_means).distinct().limit(segments).count()
    if segments <= 1:
        return profiles.withColumn("segment", F.lit(0))

    points = profiles.withColumn("features", array_to_vector(F.array(*domain_means)))
    model = _fit_best_kmeans(points, segments)
    sort_keys = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    return model.transform(points).select(
        "entity_id",
        *domain_means,
        F.get(segment_by_cluster, "prediction").alias("segment")
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit several seeds concurrently and keep the lowest-cost model, to avoid poor local optima."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(points)

    models = side_by_side(
        points.sparkSession, [partial(fit, seed) for seed in range(RESTARTS)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
