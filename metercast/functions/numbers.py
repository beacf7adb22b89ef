"""Numeric helpers for null handling, rounding and floating-point noise."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, isnan, lit, log, rint, when

ZERO_TOLERANCE = 1e-6
LOG_OFFSET = 1e-6


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_columns(columns: Iterable[Column | str]) -> Column:
    """Sum columns row-wise, treating nulls as 0.

    Uses pairwise summation: each addition increases decimal precision by one, and decimals over 18 digits are slow.
    """
    terms = [null_to_zero(column) for column in columns]
    while len(terms) > 1:
        terms = [*terms[2:], terms[0] + terms[1]]
    return terms[0]


def exact_sum(column: str) -> Column:
    """Sum values with two decimal places, returning the double nearest to the exact total.

    Values are scaled to whole hundredths, so totals up to 9e13 are exact in floating point regardless of row order.
    """
    return expr(f"sum(rint(CAST(`{column}` AS double) * 100)) / 100")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def is_nonzero(value: Column) -> Column:
    """Return true if the value is not null, NaN or 0."""
    return coalesce((value != 0) & ~isnan(value), lit(False))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0 to remove floating-point noise."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def two_decimals(value: Column) -> Column:
    """Round a forecast half-to-even to two decimals for publishing. Null and -0.0 become 0.0."""
    return rint(null_to_zero(value) * 100) / 100 + 0.0


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0. Null also becomes 0."""
    return greatest(value, lit(0.0))


def to_log_scale(value: Column) -> Column:
    """Log-transform a reading, adding a small offset to avoid log(0). Use ``exp`` to transform back."""
    return log(value + LOG_OFFSET)
