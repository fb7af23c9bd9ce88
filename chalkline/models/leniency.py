"""Separate entity performance from observer leniency.

A score is modelled as the global mean plus an entity effect plus an observer effect, with a ridge
penalty that shrinks effects with few observations towards zero. Entity effects have a closed form
given the observer effects, which leaves a linear system in the latter. It is solved with the
preconditioned conjugate gradient method: each iteration runs two joins over the observer-entity
pairs and collects only a few scalar aggregates to the driver. Alternating updates would need
hundreds of iterations when one account submits thousands of reports for one school.

All joins are sort-merge joins. The materialized tables look small enough to broadcast, which would
collect them on the driver several times per iteration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.joins import join_aggregate
from chalkline.operators.scores import scored_observations
from chalkline.operators.shape import alias_columns
from chalkline.sources.tables import Tables
from chalkline.workspace import IterationStateStore, materialize_to_table

MAX_ITERATIONS = 500


def observer_leniency_adjustment(
    spark: SparkSession, data_dir: str, penalty: float = 5.0, tolerance: float = 0.005
) -> DataFrame:
    """Return the effect on the percentage score and the submission count per entity and observer.

    Every effect is within `tolerance` of its optimum given all the others.
    """
    observations = scored_observations(
        Tables(spark, data_dir).observations(), "created_by", "entity_id"
    )
    scores = observations.filter(F.col("score").between(0, 100))
    pairs = materialize_to_table(_aggregate_observer_entity_pairs(scores, penalty))
    observer_effects = _solve_observer_effects(pairs, penalty, tolerance)
    entity_effects = (
        pairs.join(
            observer_effects.select("observer", "effect").hint("merge"), "observer"
        )
        .groupBy("entity")
        .agg(
            F.sum("visits").alias("submissions"),
            F.expr("sum((excess - visits * effect) / entity_weight) AS effect"),
        )
    )
    return _select_effects(entity_effects, "entity").union(
        _select_effects(observer_effects, "observer")
    )


def _select_effects(effects: DataFrame, kind: str) -> DataFrame:
    return effects.select(
        *alias_columns(kind=F.lit(kind), subject_id=kind), "submissions", "effect"
    )


def _aggregate_observer_entity_pairs(scores: DataFrame, penalty: float) -> DataFrame:
    """Count `visits` and sum the mean-centred scores (`excess`) per observer-entity pair."""
    global_mean = scores.agg(F.avg("score")).first()[0] or 0.0
    deviation_sum = F.sum(F.col("score") - global_mean)
    pairs = scores.groupBy(
        *alias_columns(observer="created_by", entity="entity_id")
    ).agg(*alias_columns(visits=F.count("*"), excess=deviation_sum))
    entity_totals = scores.groupBy(*alias_columns(entity="entity_id")).agg(
        *alias_columns(
            entity_weight=F.count("*") + penalty, entity_excess=deviation_sum
        )
    )
    return join_aggregate(pairs, entity_totals.hint("merge"), "entity")


def _solve_observer_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    scaled_residual = F.col("residual") / F.col("weight")
    state = pairs.groupBy("observer").agg(
        *alias_columns(
            submissions=F.sum("visits"),
            weight=F.sum("visits") + penalty,
            residual=F.expr("sum(excess - visits * entity_excess / entity_weight)"),
            effect=F.lit(0.0),
            direction=F.lit(0.0),
        )
    )
    state_store = IterationStateStore()
    previous_error = None
    for _ in range(MAX_ITERATIONS):
        error, max_residual = state.agg(
            F.sum(scaled_residual * F.col("residual")), F.max(F.abs(scaled_residual))
        ).first()
        if error is None or max_residual <= tolerance:
            return state
        beta = error / previous_error if previous_error else 0.0
        state = state.withColumn(
            "direction", scaled_residual + F.col("direction") * beta
        )
        state = state_store.store(_with_matrix_vector_product(state, pairs))
        step_size = error / state.agg(F.expr("sum(direction * response)")).first()[0]
        updates = {
            "effect": F.col("effect") + F.col("direction") * step_size,
            "residual": F.col("residual") - F.col("response") * step_size,
        }
        state = state.withColumns(updates).drop("response")
        previous_error = error
    raise RuntimeError(f"observer effects did not settle within {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `response`, the product of the system matrix and the search `direction`."""
    pair_directions = pairs.join(
        state.select("observer", "direction").hint("merge"), "observer"
    )
    entity_shifts = pair_directions.groupBy("entity").agg(
        F.expr("sum(visits * direction / entity_weight) AS shift")
    )
    corrections = (
        join_aggregate(pairs, entity_shifts.hint("merge"), "entity")
        .groupBy("observer")
        .agg(F.expr("sum(visits * shift) AS absorbed"))
        .hint("merge")
    )
    product = F.expr("weight * direction - absorbed")
    return (
        state.join(corrections, "observer")
        .withColumn("response", product)
        .drop("absorbed")
    )
