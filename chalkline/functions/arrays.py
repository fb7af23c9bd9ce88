"""Array column helpers. Null arrays are treated as empty, and any element may be null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName, as_column


def length(items: ColumnOrName) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def first(items: ColumnOrName) -> Column:
    return F.get(items, 0)


def last(items: ColumnOrName) -> Column:
    return F.try_element_at(items, F.lit(-1))


def find_last_by_field(items: ColumnOrName, field: str, value: Column) -> Column:
    """Return the last element whose `field` equals `value`. Nulls never match.

    Avoids lambdas so that codegen still applies and the array isn't copied for every row.
    """
    items = as_column(items)
    reverse_position = F.array_position(F.reverse(items[field]), value).cast("int")
    return F.get(items, F.size(items) - reverse_position)


def deduplicate_by_key(items: ColumnOrName, key: str) -> Column:
    """Keep the last element for each `key`, dropping elements with a null key."""
    items = as_column(items)

    def keep_last(reversed_keys: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return (
                F.array_position(reversed_keys, item[key])
                == F.size(reversed_keys) - index
            )

        return F.filter(items, is_last)

    return bind(F.reverse(items[key]), keep_last)


def position(items: ColumnOrName, value: Column) -> Column:
    """Return the 1-based position of the first occurrence of `value`, or null if not found."""
    return F.nullif(F.array_position(items, value), F.lit(0)).cast("int")


def flatten_null_safe(arrays: ColumnOrName) -> Column:
    """Flatten nested arrays, skipping null inner arrays that would make `flatten` return null."""
    return F.flatten(F.array_compact(arrays))


def flat_map(items: ColumnOrName, func: Callable[..., Column]) -> Column:
    return flatten_null_safe(F.transform(items, func))


def total(
    items: ColumnOrName, func: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    """Sum `func` over the elements, treating null results and null arrays as 0."""
    zero = F.lit(0).cast(data_type)
    summed = F.aggregate(
        items, zero, lambda acc, item: acc + F.coalesce(func(item), zero)
    )
    return F.coalesce(summed, zero)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it once however often it is referenced."""
    return first(F.transform(F.array(value), lambda bound: func(bound)))
