"""Validation helpers for scores, which devices sometimes store as NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, as_column


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so it is excluded too."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: ColumnOrName) -> Column:
    return F.when(is_finite(number), as_column(number))
