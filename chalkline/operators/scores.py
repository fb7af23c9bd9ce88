"""Percentage scores of finished observations."""

from pyspark.sql import DataFrame

from chalkline.functions.documents import is_finished
from chalkline.functions.numbers import is_finite
from chalkline.operators.shape import filter_not_null

# Sort keys for visits. The id breaks ties, so the latest visit is deterministic.
VISIT_ORDER = ("completed_date", "submission_id")


def scored_observations(observations: DataFrame, *keys: str) -> DataFrame:
    """Select `keys`, `VISIT_ORDER` and `score` from finished observations.

    Rows with a null key or without a finite score are dropped.
    """
    finished = filter_not_null(observations, *keys).filter(is_finished())
    visits = finished.selectExpr(
        *keys, *VISIT_ORDER, "points_based_percentage_score AS score"
    )
    return visits.filter(is_finite("score"))
