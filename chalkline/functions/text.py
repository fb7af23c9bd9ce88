"""String cleaning helpers and report defaults for missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from chalkline.functions import ColumnOrName, as_column


def blank_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_blank(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def try_parse(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Cast text to `data_type`, returning null on failure.

    `try_cast` incurs an exception on every failure, so empty strings, which are common, are
    converted to null first.
    """
    return null_if_blank(text).try_cast(data_type)


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition for text that is neither null nor empty."""
    return as_column(text) != ""


def folded(text: ColumnOrName) -> Column:
    """Normalise user-entered text for comparison by trimming and lowercasing it."""
    return F.lower(F.trim(text))


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)


def flag_to_string(flag: ColumnOrName) -> Column:
    return is_true(flag).cast("string")
