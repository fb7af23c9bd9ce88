"""Order-dependent operations that scale to large or skewed groups.

A window function sends a whole group to one task. These operators give the same results while
distributing a large group across tasks in proportion to its row count.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName
from chalkline.operators.shape import alias_columns, union_by_name
from chalkline.workspace import materialize_to_table

# A bucket has at most 32,768 rows.
_BUCKET_BITS = 15


class RunningAggregate(NamedTuple):
    """A column and an aggregate, such as `F.sum` or `F.max`, that can merge its partial results."""

    combine: Callable[[str], Column]
    column: str


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *aggregates: RunningAggregate,
) -> DataFrame:
    """Add `<column>_before`, over the group's preceding rows, and `<column>_total` per aggregate.

    The sorted rows are split into contiguous buckets (`slice`). The aggregate of all preceding
    buckets is computed from per-bucket partial aggregates and prepended to each as an offset row.
    """
    # Ids increase in sort order. Materializing keeps the buckets stable across reads and retries.
    bucket_id = F.shiftright(F.monotonically_increasing_id(), _BUCKET_BITS)
    bucketed = materialize_to_table(
        df.orderBy(*group_by, *order_by).withColumn("slice", bucket_id)
    )
    preceding_frame = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*group_by)
    preceding_buckets = group_window.orderBy("slice").rowsBetween(*preceding_frame)
    bucket_totals = bucketed.groupBy(*group_by, "slice").agg(
        *alias_columns({column: combine(column) for combine, column in aggregates})
    )
    offset_rows = bucket_totals.select(
        *group_by,
        "slice",
        F.lit(True).alias("is_carried_in"),
        *alias_columns(
            {
                column: combine(column).over(preceding_buckets)
                for combine, column in aggregates
            }
        ),
        *alias_columns(
            {
                f"{column}_total": combine(column).over(group_window)
                for combine, column in aggregates
            }
        ),
    )

    bucket_window = Window.partitionBy(*group_by, "slice").orderBy(
        F.desc("is_carried_in"), *order_by
    )
    preceding_rows = bucket_window.rowsBetween(*preceding_frame)
    running_cols = {}
    for combine, column in aggregates:
        running_cols[f"{column}_before"] = combine(column).over(preceding_rows)
        running_cols[f"{column}_total"] = F.first(f"{column}_total").over(
            preceding_rows
        )
    accumulated = union_by_name(bucketed, offset_rows).withColumns(running_cols)
    return accumulated.filter("is_carried_in IS NULL").drop("is_carried_in", "slice")


def with_previous_value(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Add `<column>_before`, the previous row's value (lag) in the group sorted by `column`."""
    return with_running_aggregates(
        df, group_by, [column], RunningAggregate(F.max, column)
    ).drop(f"{column}_total")


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number within each group as `output_col`."""
    counted = with_running_aggregates(
        df.withColumn(output_col, F.lit(1)),
        group_by,
        order_by,
        RunningAggregate(F.sum, output_col),
    )
    return counted.select(
        *df.columns, F.nvl(f"{output_col}_before", F.lit(0)).alias(output_col)
    )


def value_statistics(
    value_counts: DataFrame, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact statistics per group from the `count` of each distinct `value`.

    Returns `values`, `nulls`, `least`, `greatest`, `mean`, the sample `stddev` and the named
    quantiles, which are interpolated linearly. Null values count only towards `nulls`.
    """
    value = F.col("value")
    weight = F.col("weight")
    total_count = F.col("weight_total")
    weighted = value_counts.withColumns(
        {
            "weight": F.when(value.isNotNull(), F.col("count")),
            "amount": value * F.col("count"),
        }
    )
    ranked = with_running_aggregates(
        weighted,
        group_by,
        ["value"],
        RunningAggregate(F.sum, "weight"),
        RunningAggregate(F.sum, "amount"),
    )
    preceding_count = F.coalesce("weight_before", F.lit(0))

    def value_at(rank: Column) -> Column:
        return F.max(F.when(preceding_count <= rank, value))

    def quantile(fraction: float) -> Column:
        rank = (total_count - 1) * fraction
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    mean = F.col("amount_total") / total_count
    return ranked.groupBy(*group_by).agg(
        *alias_columns(
            values=F.coalesce(F.sum(weight), F.lit(0)),
            nulls=F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)),
            least=F.min(value),
            greatest=F.max(value),
            mean=F.max(mean),
            stddev=F.sqrt(
                F.try_divide(F.sum(weight * (value - mean) ** 2), F.sum(weight) - 1)
            ),
        ),
        *alias_columns(
            {name: quantile(fraction) for name, fraction in quantiles.items()}
        ),
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Each task shuffles only its latest rows."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )
