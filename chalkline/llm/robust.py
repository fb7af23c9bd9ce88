"""Per-group minimum covariance determinant (MCD) estimation in plain Spark SQL.

The estimate is the mean and covariance of the most concentrated subset of a group's points. It is
computed with concentration steps (Rousseeuw and Van Driessen, 1999), initialized from the medians:
select the points closest to the current estimate, then refit on them. As in regularized MCD
(Boudt et al., 2020), a ridge term keeps the covariance invertible for near-constant features.

Each step aggregates moments by group and distance bin, so a task receives only a few hundred rows
per group, regardless of its size. Models are stored one row per group and are never collected.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.llm.frames import MAX_BROADCAST_BYTES
from chalkline.workspace import materialize_to_table

_BINS_PER_LOG_UNIT = 32
_NORMAL_IQR = 1.349


class RobustModels:
    """Fitted models per `scope`: mean m0.., covariance Cholesky factor l0_0.., and `log_det`."""

    def __init__(self, table: DataFrame, dimensions: int):
        self.table = materialize_to_table(table)
        self.dimensions = dimensions
        self.count, self.mean_log_det = self.table.selectExpr(
            "count(*)", "avg(log_det)"
        ).first()

    def with_distance(self, points: DataFrame) -> DataFrame:
        """Add `distance2`, the squared Mahalanobis distance of x0.. (null without a model)."""
        can_broadcast = (
            self.count * (8 * len(self.table.columns) + 64) <= MAX_BROADCAST_BYTES
        )
        joined = points.join(
            F.broadcast(self.table) if can_broadcast else self.table, "scope", "left"
        )
        axes = range(self.dimensions)
        for i in axes:
            solved_terms = "".join(f" - l{i}_{k} * z{k}" for k in range(i))
            joined = joined.selectExpr(
                "*", f"(x{i} - m{i}{solved_terms}) / l{i}_{i} AS z{i}"
            )
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in axes)
        return joined.selectExpr(*points.columns, f"{sum_of_squares} AS distance2")


def fit_mcd(
    points: DataFrame,
    ridge: Sequence[float],
    support: float = 0.75,
    max_steps: int = 12,
    tolerance: float = 0.01,
) -> RobustModels:
    """Fit an MCD model to the columns x0, x1, ... for each value of the integer column `scope`.

    `ridge` is the minimum standard deviation of each feature, and `support` is the fraction of
    points to fit on. Iteration stops when the mean log determinant changes by less than
    `tolerance`, or after `max_steps` steps.
    """
    models = RobustModels(
        _cholesky_factorize(_initial_estimates(points, len(ridge)), ridge), len(ridge)
    )
    for _ in range(max_steps if models.count else 0):
        moments = _trimmed_moments(models.with_distance(points), len(ridge), support)
        previous = models
        models = RobustModels(_cholesky_factorize(moments, ridge), len(ridge))
        if abs(previous.mean_log_det - models.mean_log_det) < tolerance:
            break
    return models


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's full covariance to its trimmed covariance."""
    dof = dimensions + 2
    variance = 2 / (9 * dof)
    cube_root = (chi_square_quantile(support, dimensions) / dof) ** (1 / 3)
    return support / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return each scope's medians and a diagonal covariance based on interquartile ranges.

    Values are rounded to reduce cardinality, so exact quartiles need little memory.
    """
    axes = range(dimensions)
    quartile_exprs = (
        f"percentile(rint(x{i} * 200) / 200, array(0.25, 0.5, 0.75)) AS q{i}"
        for i in axes
    )
    quartiles = points.groupBy("scope").agg(*map(F.expr, quartile_exprs))
    return quartiles.selectExpr(
        "scope",
        *(f"q{i}[1] AS m{i}" for i in axes),
        *(f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2) AS c{i}_{i}" for i in axes),
        *(f"0D AS c{i}_{j}" for i, j in _lower_triangle_indices(dimensions) if i != j),
    )


def _trimmed_moments(scored: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Return the mean and covariance of the closest `support` fraction of each scope's points.

    The distance bin at the cutoff gets a fractional weight.
    """
    pairs = _lower_triangle_indices(dimensions)
    terms = {f"m{i}": f"x{i}" for i in range(dimensions)}
    terms |= {f"p{i}_{j}": f"x{i} * x{j}" for i, j in pairs}
    distance_bin = F.floor(F.log1p("distance2") * _BINS_PER_LOG_UNIT).alias("band")
    bins = scored.groupBy("scope", distance_bin).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    scope_window = Window.partitionBy("scope")
    preceding_count = F.sum("n").over(scope_window.orderBy("band")) - F.col("n")
    remaining_count = F.ceil(support * F.sum("n").over(scope_window)) - preceding_count
    weighted_bins = bins.withColumn(
        "part", F.least(remaining_count / F.col("n"), F.lit(1.0))
    ).filter("part > 0")
    means = weighted_bins.groupBy("scope").agg(
        *(F.expr(f"sum(part * {name}) / sum(part * n) AS {name}") for name in terms)
    )
    factor = _consistency_factor(support, dimensions)
    return means.selectExpr(
        "scope",
        *(f"m{i}" for i in range(dimensions)),
        *(f"{factor}D * (p{i}_{j} - m{i} * m{j}) AS c{i}_{j}" for i, j in pairs),
    )


def _cholesky_factorize(moments: DataFrame, ridge: Sequence[float]) -> DataFrame:
    """Replace each covariance with its ridge-regularized Cholesky factor and log determinant."""
    axes = range(len(ridge))

    def build_residual_expr(i: int, j: int) -> str:
        return f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))

    for j in axes:
        diagonal = f"sqrt({build_residual_expr(j, j)} + {ridge[j] ** 2}D)"
        below_diagonal = (
            f"({build_residual_expr(i, j)}) / {diagonal} AS l{i}_{j}"
            for i in axes[j + 1 :]
        )
        moments = moments.selectExpr("*", f"{diagonal} AS l{j}_{j}", *below_diagonal)
    return moments.selectExpr(
        "scope",
        *(f"m{i}" for i in axes),
        *(f"l{i}_{j}" for i, j in _lower_triangle_indices(len(ridge))),
        "2 * (" + " + ".join(f"ln(l{i}_{i})" for i in axes) + ") AS log_det",
    )
