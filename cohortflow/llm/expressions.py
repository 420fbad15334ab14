"""Building blocks for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, which inside a higher-order function means
    once per array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def binary_search_last(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest count that satisfies ``predicate``, or 0 if none does.

    ``upper_bound`` must be at least 1, and ``predicate`` must not be true for any count above it.
    """

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(candidate), candidate).otherwise(count)

    return aggregate(
        sequence(log2(upper_bound + 0.5).cast("int"), lit(0)), lit(0), advance
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in a non-empty array sorted in ascending order."""
    return binary_search_last(
        size(sorted_array), lambda count: get(sorted_array, count - 1) < value
    )
