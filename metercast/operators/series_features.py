"""Build training features for the per-series tree models, whose lags and rolling windows vary by series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    exists,
    flatten,
    forall,
    format_string,
    inline_outer,
    isnull,
    left,
    lit,
    repeat,
    struct,
    transform,
    when,
)

from metercast.functions.arrays import array_mean, array_std, generate_array
from metercast.functions.dates import CALENDAR_FEATURES, calendar_terms
from metercast.functions.numbers import null_to_zero
from metercast.functions.windows import extend_with_yearly_lags
from metercast.names import MONTHS_PER_YEAR
from metercast.operators.screening import gap_months
from metercast.operators.seasonality import decompose

# Base lags and rolling window sizes for per-series models, used regardless of horizon.
SERIES_LAGS = (1, 2, 3, 6)
SERIES_WINDOWS = (3, 6)


def with_feature_spec(series: DataFrame) -> DataFrame:
    """Add ``months_to_end`` (months until the horizon ends) and the ``lags`` and ``windows`` shorter than the series."""
    spec_exprs = {
        name: F.filter(
            extend_with_yearly_lags(base_sizes, col("months_to_end")),
            lambda size: size < col("months"),
        )
        for name, base_sizes in (("lags", SERIES_LAGS), ("windows", SERIES_WINDOWS))
    }
    return series.withColumn(
        "months_to_end", gap_months() + col("horizon_months")
    ).withColumns(spec_exprs)


def calendar_features(month: Column) -> Column:
    """Return a month's calendar features as an array of floats."""
    return array(*calendar_terms(month).values())


def _drop_empty_features(series: DataFrame) -> DataFrame:
    """Drop the lags and windows that cannot be computed for any row of the series because of nulls."""
    # Build a non-null mask with one character per row, excluding the last row, which no feature reads.
    non_null_flags = transform(
        F.slice("kwh_values", 1, col("months") - 1),
        lambda value: value.isNotNull().cast("int"),
    )
    non_null_mask = col("present")
    usable_features = {
        "lags": F.filter(
            "lags", lambda lag: left(non_null_mask, col("months") - lag).contains("1")
        ),
        "windows": F.filter(
            "windows", lambda size: non_null_mask.contains(repeat(lit("1"), size))
        ),
    }
    return (
        series.withColumn("present", array_join(non_null_flags, ""))
        .withColumns(usable_features)
        .drop("present")
    )


def _yearly_lags() -> Column:
    return F.filter("lags", lambda lag: lag % MONTHS_PER_YEAR == 0)


def _feature_names() -> Column:
    def rolling_stat_names(size: Column) -> Column:
        return array(format_string("mean_%d", size), format_string("std_%d", size))

    return concat(
        transform("lags", lambda lag: format_string("lag_%d", lag)),
        flatten(transform("windows", rolling_stat_names)),
        lit(list(CALENDAR_FEATURES)),
        transform(_yearly_lags(), lambda lag: format_string("lag_%d_sin", lag)),
    )


def _build_feature_row(position: Column) -> Column:
    values = col("deseasoned_values")
    month = col("month_starts")[position]
    windows = transform(
        "windows", lambda size: F.slice(values, position - size + 1, size)
    )
    calendar = calendar_features(month)
    features = concat(
        transform("lags", lambda lag: values[position - lag]),
        flatten(
            transform(
                windows, lambda window: array(array_mean(window), array_std(window))
            )
        ),
        calendar,
        transform(_yearly_lags(), lambda lag: values[position - lag] * calendar[0]),
    )
    return struct(
        month.alias("month_start"),
        col("kwh_values")[position].alias("kwh"),
        col("seasonal_values")[position].alias("seasonal"),
        values[position].alias("deseasoned"),
        features.alias("features"),
    )


def _has_complete_features(position: Column) -> Column:
    values = col("kwh_values")
    max_window = null_to_zero(array_max("windows"))
    has_lags = forall("lags", lambda lag: values[position - lag].isNotNull())
    return has_lags & ~exists(
        F.slice(values, position - max_window + 1, max_window + 1), isnull
    )


def with_feature_rows(series: DataFrame, condition: Column) -> DataFrame:
    """Decompose the series matching ``condition`` and add their ``feature_names`` and ``feature_rows``.

    Each feature row contains ``month_start``, ``kwh``, ``seasonal``, ``deseasoned`` and the ``features`` of the
    seasonally adjusted series: row-based lags, rolling means and standard deviations, calendar features, and each
    yearly lag multiplied by the month's sine term. Rows with a missing value or feature are dropped; ``positions``
    holds the indices of the remaining rows in the series. ``reach`` is the maximum feature lookback in months.
    """
    prepared = _drop_empty_features(with_feature_spec(decompose(series, condition)))
    prepared = prepared.withColumn(
        "reach", null_to_zero(array_max(concat("lags", "windows")))
    )
    positions = generate_array(col("months") - col("reach"), lambda i: i + col("reach"))
    valid_positions = when(
        exists("kwh_values", isnull), F.filter(positions, _has_complete_features)
    ).otherwise(positions)
    indexed = prepared.withColumn("positions", when(condition, valid_positions))
    feature_exprs = {
        "feature_names": _feature_names(),
        "feature_rows": transform("positions", _build_feature_row),
    }
    return indexed.withColumns(feature_exprs)


def explode_feature_rows(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the feature rows of all series and explode them into a flat table."""
    # Use inline_outer: with inline, the optimizer would build the rows a second time just to check for an empty array.
    exploded = with_feature_rows(series, lit(True)).select(
        *keys, "feature_names", inline_outer("feature_rows")
    )
    return exploded.filter(col("month_start").isNotNull())
