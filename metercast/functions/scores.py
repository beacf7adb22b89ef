"""Forecast accuracy metrics, as aggregates over rows and as expressions over per-series arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from metercast.functions.arrays import array_mean, is_constant, sum_squared_deviations
from metercast.functions.numbers import ZERO_TOLERANCE, snap_to_zero

METRIC_NAMES = ("mae", "rmse", "r2")
FLAT_CV_THRESHOLD = 0.01


def _build_metrics(
    n_samples: Column,
    mae: Column,
    mse: Column,
    variance: Column,
    is_constant_target: Column,
) -> dict[str, Column]:
    """Build the metric columns. R2 is null for one sample; for constant actuals it is 1 if the fit is perfect, else 0."""
    rmse = sqrt(mse)
    r2 = when(is_constant_target, (rmse < ZERO_TOLERANCE).cast("double")).otherwise(
        snap_to_zero(1 - try_divide(mse, variance))
    )
    return {
        "mae": snap_to_zero(mae),
        "rmse": snap_to_zero(rmse),
        "r2": when(n_samples > 1, r2),
    }


def aggregate_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Compute ``mae``, ``rmse`` and ``r2`` per group, skipping rows with a null actual."""
    error = actual - predicted
    is_constant_target = F.min(actual) == F.max(actual)
    return _build_metrics(
        count(error),
        avg(F.abs(error)),
        avg(error * error),
        var_pop(actual),
        is_constant_target,
    )


def array_metrics(actuals: Column, errors: Column) -> dict[str, Column]:
    """Compute ``mae``, ``rmse`` and ``r2`` from two parallel arrays. All are null for empty arrays."""
    n_samples = size(actuals)
    mse = array_mean(errors, lambda error: error * error)
    variance = try_divide(sum_squared_deviations(actuals), n_samples)
    return _build_metrics(
        n_samples, array_mean(errors, F.abs), mse, variance, is_constant(actuals)
    )


def coefficient_of_variation(mean: Column, std: Column) -> Column:
    """Return the standard deviation divided by the absolute mean, or null if the mean is effectively 0."""
    return snap_to_zero(try_divide(std, F.abs(snap_to_zero(mean))))


def is_flat(mean: Column, std: Column) -> Column:
    """Return true if a forecast's coefficient of variation is below 1%, a sign of underfitting."""
    return coalesce(coefficient_of_variation(mean, std) < FLAT_CV_THRESHOLD, lit(False))
