"""Small helpers around Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def make_struct(**fields: Column) -> Column:
    """Build a struct column with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def size_or_zero(items: Column | str) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0))


def count_at_most(items: Column, field: str, limit: Column) -> Column:
    """Count the structs with `field` <= `limit` using binary search. `items` must be sorted ascending by `field`."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(items, candidate - 1)[field] <= limit, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.log2(F.size(items) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )
