"""Column expressions that use only built-in Spark functions and run in the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache a large, static expression for the lifetime of the Spark application.

    Building one takes hundreds of JVM calls, which a stream would otherwise repeat per micro-batch.
    """

    @lru_cache(maxsize=1)
    def build_cached(_application_id: str) -> Built:
        return build()

    @wraps(build)
    def wrapper() -> Built:
        return build_cached(SparkSession.active().sparkContext.applicationId)

    return wrapper
