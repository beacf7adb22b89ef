"""Statistics over short array columns that hold one series per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    greatest,
    least,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)


def generate_array(length: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``element_fn(0)`` through ``element_fn(length - 1)``; empty unless ``length`` is positive."""
    return F.transform(array_repeat(lit(0), length), lambda _, index: element_fn(index))


def take_last(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    slice_length = greatest(least(lit(count), size(values)), lit(0))
    return F.slice(values, size(values) - slice_length + 1, slice_length)


def array_mean(
    values: Column, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the mean of ``transform(value)``, or null if the array is empty or contains a null."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + transform(value)),
        size(values),
    )


def sum_squared_deviations(values: Column) -> Column:
    """Return the sum of squared deviations from the mean, using two passes to keep small variances accurate."""
    return aggregate(
        values,
        array(array_mean(values), lit(0.0)),
        lambda acc, value: array(acc[0], acc[1] + (value - acc[0]) * (value - acc[0])),
        lambda acc: acc[1],
    )


def array_std(values: Column) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two elements or any is null."""
    return when(
        size(values) > 1, sqrt(sum_squared_deviations(values) / (size(values) - 1))
    )


def is_constant(values: Column) -> Column:
    """Return true if the array contains at most one distinct non-null value."""
    return array_min(values).eqNullSafe(array_max(values))
