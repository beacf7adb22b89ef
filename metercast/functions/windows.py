"""Lag and rolling features. Each builder returns a dict of named columns and excludes the current row.

The input must have one row per series and month, so window partition size is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    count,
    floor,
    lit,
    sort_array,
    stddev_samp,
    when,
)

from metercast.functions.arrays import generate_array
from metercast.names import MONTHS_PER_YEAR


def monthly_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ``month_index``."""
    return Window.partitionBy(*keys).orderBy("month_index")


def row_lags(
    value: Column, series: WindowSpec, lags: Sequence[int]
) -> dict[str, Column]:
    """Build ``lag_K`` columns with the value K rows earlier, ignoring gaps between months."""
    return {f"lag_{lag}": F.lag(value, lag).over(series) for lag in lags}


def calendar_lags(
    value: Column, series: WindowSpec, lags: Sequence[int]
) -> dict[str, Column]:
    """Build ``lag_K`` columns with the value exactly K months earlier, or null if that month is missing."""
    return {
        f"lag_{lag}": F.max(value).over(series.rangeBetween(-lag, -lag)) for lag in lags
    }


def rolling_stats(
    value: Column, series: WindowSpec, sizes: Sequence[int]
) -> dict[str, Column]:
    """Compute ``mean_K`` and ``std_K`` over the previous K rows; null unless all K values are non-null."""
    stats = {}
    for size in sizes:
        frame = series.rowsBetween(-size, -1)
        is_full = count(value).over(frame) == size
        stats[f"mean_{size}"] = when(is_full, avg(value).over(frame))
        stats[f"std_{size}"] = when(is_full, stddev_samp(value).over(frame))
    return stats


def calendar_rolling_stats(
    value: Column, series: WindowSpec, sizes: Sequence[int]
) -> dict[str, Column]:
    """Compute ``mean_K`` and ``std_K`` over the available values in the previous K months."""
    stats = {}
    for size in sizes:
        frame = series.rangeBetween(-size, -1)
        stats[f"mean_{size}"] = avg(value).over(frame)
        stats[f"std_{size}"] = stddev_samp(value).over(frame)
    return stats


def extend_with_yearly_lags(base_lags: Sequence[int], months_ahead: Column) -> Column:
    """Return the sorted union of the base lags (or window sizes) and every multiple of 12 up to ``months_ahead``."""
    years = floor(months_ahead / MONTHS_PER_YEAR).cast("int")
    yearly_lags = generate_array(years, lambda year: (year + 1) * MONTHS_PER_YEAR)
    return sort_array(array_union(lit(list(base_lags)), yearly_lags))
