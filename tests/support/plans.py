"""Helpers for inspecting Spark query plans."""

from pyspark.sql import DataFrame


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan", 1)[0]
    )
