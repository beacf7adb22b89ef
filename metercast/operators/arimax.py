"""Regression with ARIMA errors on calendar features and yearly lags, for a horizon of any length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    get,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from metercast.functions.arrays import array_mean, take_last, generate_array
from metercast.functions.dates import calendar_months_between
from metercast.functions.numbers import finite_or_null
from metercast.names import MONTHS_PER_YEAR
from metercast.operators.arima import calendar_months, forecast_arima, has_constant
from metercast.operators.features import CALENDAR_REGRESSORS, YEARLY_LAGS
from metercast.operators.screening import is_accepted
from metercast.operators.series import forecasts_or_zeros


def _regressor_names() -> Column:
    constant = array_repeat(lit("constant"), has_constant().cast("int"))
    lag_names = transform("lags", lambda lag: format_string("lag_%d", lag))
    return concat(constant, lit(list(CALENDAR_REGRESSORS)), lag_names)


def _build_regressors(future_values: Column) -> Column:
    """Build one array per regressor over the history and horizon, extending the series with ``future_values``."""
    total_months = col("months") + col("horizon_months")
    mean = array_mean(col("kwh_values"))
    return concat(
        array_repeat(array_repeat(lit(1.0), total_months), has_constant().cast("int")),
        array(
            *[
                col("own_months")[name].cast("array<double>")
                for name in CALENDAR_REGRESSORS
            ]
        ),
        transform(
            "lags",
            lambda lag: F.slice(
                concat(array_repeat(mean, lag), "kwh_values", future_values),
                1,
                total_months,
            ),
        ),
    )


def _apply_lag_feedback() -> Column:
    """The forecasts, which took the lags inside the horizon as 0, with what those lags add to them month by month."""
    lag_weights = take_last(col("weights"), size("lags"))

    def append_forecast(adjusted: Column, forecast: Column) -> Column:
        lag_terms = zip_with(
            "lags",
            lag_weights,
            lambda lag, weight: weight * get(adjusted, size(adjusted) - lag),
        )
        return array_append(
            adjusted,
            aggregate(array_compact(lag_terms), forecast, lambda acc, term: acc + term),
        )

    return aggregate("forecasts", array().cast("array<double>"), append_forecast)


def forecast_arimax(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Run :func:`forecast_arima` with monthly ``calendar`` regressors on series with no gap before their horizon.

    ``regressor_names`` lists the constant (if the model has one), the ``CALENDAR_REGRESSORS``, and the
    ``YEARLY_LAGS`` for which the series has at least a year of values. Lags before the start of the series are
    imputed with its mean, so no training months are dropped. Lags inside the horizon use that month's forecast.
    The errors do not depend on future regressors, so a single fit covers the whole horizon.

    ``weights`` is aligned with the names, and ``regressors`` holds their values for each horizon month. Both are
    null for series that are not ``fitted``, including those whose forecasts diverge.
    """
    months = calendar_months(calendar)
    horizon = col("horizon_months")
    fitted = col("fitted")
    start_index = (
        calendar_months_between(months[0].month_start, col("month_starts")[0]) + 1
    )
    temp_columns = {
        "lags": F.filter(
            lit(list(YEARLY_LAGS)), lambda lag: lag <= col("months") - MONTHS_PER_YEAR
        ),
        "own_months": when(
            is_accepted(), F.slice(months, start_index, col("months") + horizon)
        ),
    }
    model_input = series.withColumns(temp_columns).withColumn(
        "regressors", _build_regressors(array_repeat(lit(0.0), horizon))
    )

    def regressors_at(step: Column) -> Column:
        return transform("regressors", lambda values: values[col("months") + step])

    weights = coalesce("coefficients", array_repeat(lit(0.0), size("regressors")))
    has_diverged = exists("forecasts", lambda value: finite_or_null(value).isNull())
    post_fit_columns = {
        "fitted": fitted & ~has_diverged,
        "failure": when(has_diverged, "the forecasts grow beyond all bounds").otherwise(
            col("failure")
        ),
        "regressors": _build_regressors(col("forecasts")),
    }
    estimates = {
        "weights": col("weights"),
        "terms": col("terms"),
        "regressors": generate_array(horizon, regressors_at),
    }
    return (
        forecast_arima(model_input, regressors="regressors")
        .withColumn("weights", weights)
        .withColumn("forecasts", forecasts_or_zeros(fitted, _apply_lag_feedback()))
        .withColumns(post_fit_columns)
        .withColumns({name: when(fitted, values) for name, values in estimates.items()})
        .withColumns(
            {
                "forecasts": forecasts_or_zeros(fitted, col("forecasts")),
                "regressor_names": _regressor_names(),
            }
        )
        .drop(
            *temp_columns, "coefficients", "lower_bounds", "upper_bounds", "std_errors"
        )
    )
