"""Yearly seasonal decomposition of time series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    exists,
    greatest,
    isnull,
    lit,
    month,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from metercast.functions.arrays import (
    array_mean,
    array_std,
    is_constant,
    generate_array,
)
from metercast.functions.numbers import ZERO_TOLERANCE, null_to_zero
from metercast.kernels.stl import seasonal_component
from metercast.names import MONTHS_PER_YEAR
from metercast.operators.batches import apply_batch_udf

MIN_MONTHS_TO_DECOMPOSE = 2 * MONTHS_PER_YEAR
MIN_REMAINING_SPREAD = 0.05
_MONTHS_PER_BATCH = 20_000


def _compute_seasonal_batch(batch: pd.DataFrame) -> dict[str, np.ndarray]:
    return {"seasonal": seasonal_component(np.stack(batch["kwh_values"]))}


def _subtract_seasonal(values: Column, seasonal: Column) -> Column:
    return zip_with(values, seasonal, lambda value, effect: value - effect)


def decompose(series: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add ``seasonal_values``, ``deseasoned_values`` and ``decomposed``, using robust STL over consecutive rows.

    The seasonal component is 0 for series that are shorter than two years, contain nulls or do not match ``condition``.
    It is also 0 if it would explain nearly all the variance, which indicates overfitting on short series.
    """
    values = col("kwh_values")
    months = col("months")
    is_eligible = (
        (months >= MIN_MONTHS_TO_DECOMPOSE)
        & ~is_constant(values)
        & ~exists(values, isnull)
    )
    stl_result = apply_batch_udf(
        _compute_seasonal_batch,
        "seasonal array<double>",
        {"kwh_values": values},
        where=is_eligible if condition is None else condition & is_eligible,
        alike=months,
        batch_share=months / _MONTHS_PER_BATCH,
    )
    seasonal = col("estimate.seasonal")
    has_residual_variance = array_std(col("remainder")) >= greatest(
        lit(ZERO_TOLERANCE), MIN_REMAINING_SPREAD * array_std(values)
    )
    components = {
        "seasonal_values": when(col("decomposed"), seasonal).otherwise(
            array_repeat(lit(0.0), months)
        ),
        "deseasoned_values": when(col("decomposed"), col("remainder")).otherwise(
            values
        ),
    }
    return (
        series.withColumn("estimate", stl_result)
        .withColumn("remainder", _subtract_seasonal(values, seasonal))
        .withColumn("decomposed", seasonal.isNotNull() & has_residual_variance)
        .withColumns(components)
        .drop("estimate", "remainder")
    )


def _seasonal_values_by_month() -> Column:
    """Group a decomposed series' seasonal values into 12 arrays by calendar month, starting with January."""
    return generate_array(
        lit(MONTHS_PER_YEAR),
        lambda month_index: F.filter(
            "seasonal_values",
            lambda _, i: month(col("month_starts")[i]) == month_index + 1,
        ),
    )


def mean_seasonal_effects() -> Column:
    """Return the mean seasonal effect per calendar month, starting with January; unobserved months are 0."""
    means = transform(
        _seasonal_values_by_month(), lambda effects: null_to_zero(array_mean(effects))
    )
    return when(col("decomposed"), means).otherwise(
        array_repeat(lit(0.0), MONTHS_PER_YEAR)
    )


def compute_seasonal_profile(decomposed: DataFrame) -> DataFrame:
    """Return 12 rows per series with ``month_no``, the number of ``observations`` and the mean ``seasonal_kwh``."""
    exploded = decomposed.select(
        "*", posexplode(_seasonal_values_by_month()).alias("position", "seasons")
    )
    profile_exprs = {
        "month_no": col("position") + 1,
        "observations": size("seasons"),
        "seasonal_kwh": null_to_zero(array_mean(col("seasons"))),
    }
    return exploded.withColumns(profile_exprs).drop("position", "seasons")
