"""Baseline forecasters that need no fitting, implemented as column expressions over series DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_repeat,
    avg,
    col,
    concat,
    exp,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from metercast.functions.arrays import (
    array_mean,
    array_std,
    is_constant,
    take_last,
    generate_array,
)
from metercast.functions.numbers import ZERO_TOLERANCE, snap_to_zero, to_log_scale
from metercast.names import MONTHS_PER_YEAR, SERIES_KEYS
from metercast.operators.screening import (
    gap_months,
    is_accepted,
    reject_negative_series,
)
from metercast.operators.series import (
    recent_month_values,
    with_scores,
    forecasts_or_zeros,
)

BACKTEST_MODELS = ("seasonal", "last", "mean")

OneStepModel = Callable[[dict[str, Column]], Column]


def with_mean_level(series: DataFrame) -> DataFrame:
    """Add ``level``, the mean of the series."""
    return series.withColumn("level", snap_to_zero(array_mean(col("kwh_values"))))


def mean_forecast(series: DataFrame) -> DataFrame:
    """Forecast every horizon month as the mean of the series."""
    return with_mean_level(series).withColumn(
        "forecasts", array_repeat("level", col("horizon_months"))
    )


def naive_forecast(series: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """Repeat the last training value and score it on the holdout set. Single-value series get zeros."""
    values = col("kwh_values")
    months = col("months")
    level = col("level")
    holdout_months = greatest(floor(months * (1 - train_fraction)), lit(1)).cast("int")
    split = series.withColumns(
        {
            "level": get(values, months - holdout_months - 1),
            "held_out_values": take_last(values, holdout_months),
        }
    )
    scored = with_scores(
        split, col("held_out_values"), array_repeat(level, holdout_months)
    )

    is_perfect_fit = forall(
        "held_out_values",
        lambda value: F.abs(value - level) <= 1e-8 + 1e-5 * F.abs(level),
    )
    scores = {
        "mae": col("mae"),
        "rmse": col("rmse"),
        "r2": when(is_perfect_fit, 1.0).otherwise(col("r2")),
    }
    results = {
        name: when(level.isNotNull(), score).otherwise(0.0)
        for name, score in scores.items()
    }
    results["forecasts"] = forecasts_or_zeros(
        level.isNotNull(), array_repeat(level, col("horizon_months"))
    )
    return scored.withColumns(results).drop("held_out_values", "level")


def _seasonal_naive_values(values: Column, period: int, drift: bool) -> Column:
    """Forecast SARIMA (0,0,0)(0,1,0,s), or (0,1,0)(0,1,0,s) with drift, across any gap before the horizon."""
    months = col("months")
    seasonal_diff = values[months - 1] - values[months - 1 - period]

    def forecast_at(step: Column) -> Column:
        offset = step + col("gap_months")
        seasonal_value = values[months - period + offset % period]
        return (
            seasonal_value + (floor(offset / period) + 1) * seasonal_diff
            if drift
            else seasonal_value
        )

    return generate_array(col("horizon_months"), forecast_at)


def seasonal_naive_forecast(
    series: DataFrame,
    period: int = MONTHS_PER_YEAR,
    drift: bool = False,
    log_scale: bool = False,
) -> DataFrame:
    """Repeat the last ``period`` months of screened, gap-free series; rejected series get zeros.

    With ``drift``, every cycle adds the latest seasonal difference, so screening must require at least
    ``period + 1`` months. On the log scale that difference acts as a growth factor.
    """
    series = series.withColumn("gap_months", gap_months())
    if not log_scale:
        forecasts = _seasonal_naive_values(col("kwh_values"), period, drift)
        return series.withColumn(
            "forecasts", forecasts_or_zeros(is_accepted(), forecasts)
        )
    log_series = reject_negative_series(series).withColumn(
        "logs", when(is_accepted(), transform("kwh_values", to_log_scale))
    )
    forecasts = transform(
        _seasonal_naive_values(col("logs"), period, drift), lambda value: exp(value)
    )
    return log_series.withColumn(
        "forecasts", forecasts_or_zeros(is_accepted(), forecasts)
    ).drop("logs")


def score_seasonal_naive(series: DataFrame, period: int = MONTHS_PER_YEAR) -> DataFrame:
    """Score :func:`seasonal_naive_forecast` on up to the last ``horizon_months`` months; rejected series get 0."""
    values = col("kwh_values")
    max_pairs = when(is_accepted(), greatest(col("months") - period, lit(0))).otherwise(
        0
    )
    with_pair_count = series.withColumn("pairs", least(max_pairs, "horizon_months"))
    predictions = generate_array(
        col("pairs"), lambda i: values[col("months") - period - col("pairs") + i]
    )
    scored = with_scores(with_pair_count, take_last(values, col("pairs")), predictions)
    return scored.withColumns(
        {name: when(is_accepted(), col(name)).otherwise(0.0) for name in ("rmse", "r2")}
    )


def _build_step_features(
    recent_values: Column, lags: Sequence[int], windows: Sequence[int]
) -> dict[str, Column]:
    """Build lag and rolling-window features from an array with one entry per calendar month, latest first."""
    features = {f"lag_{lag}": recent_values[lag - 1] for lag in lags}
    for size in windows:
        non_null_values = array_compact(F.slice(recent_values, 1, size))
        features |= {
            f"mean_{size}": array_mean(non_null_values),
            f"std_{size}": array_std(non_null_values),
        }
    return features


def roll_forward(
    series: DataFrame, model: OneStepModel, lags: Sequence[int], windows: Sequence[int]
) -> DataFrame:
    """Forecast recursively with a one-step model, feeding each prediction into the next month's features.

    ``model`` maps the features ``lag_K``, ``mean_K`` and ``std_K``, computed by calendar month, to a
    prediction. The result has one row per series and horizon month, with the features and the ``forecast``.
    Only series with no gap before their horizon are included. The recursion is a single expression,
    regardless of the horizon length.
    """
    lookback = max([*lags, *windows])
    horizon = col("horizon_months")
    step_windows = aggregate(
        sequence(lit(1), horizon),
        recent_month_values("kwh_values", lit(lookback)),
        lambda acc, _: concat(
            array(model(_build_step_features(acc, lags, windows))), acc
        ),
        lambda acc: generate_array(
            horizon, lambda step: F.slice(acc, horizon - step, lookback + 1)
        ),
    )
    exploded = series.filter(gap_months() == 0).select(
        "*", posexplode(step_windows).alias("step", "window")
    )
    columns = {
        **_build_step_features(F.slice("window", 2, lookback), lags, windows),
        "forecast": col("window")[0],
    }
    return (
        exploded.withColumns(columns)
        .withColumns({name: snap_to_zero(col(name)) for name in columns})
        .withColumn("month_start", add_months("horizon_start", "step"))
        .drop("step", "window")
    )


def backtest(
    series: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    num_folds: int = 3,
    fold_months: int = 3,
) -> DataFrame:
    """Score ``BACKTEST_MODELS`` on the last folds of each gap-free series and flag the model with the lowest MAE.

    Each fold is predicted from the months before it. Constant series, and those with less than a year of
    history before the first fold, are excluded. Ties within tolerance go to the model listed first.
    """
    if fold_months > MONTHS_PER_YEAR:
        raise ValueError("A fold longer than a year would predict its own months")
    values = col("kwh_values")
    train_months = col("known_months")
    predictions = array(
        F.slice(values, train_months + 1 - MONTHS_PER_YEAR, fold_months),
        array_repeat(values[train_months - 1], fold_months),
        array_repeat(array_mean(F.slice(values, 1, train_months)), fold_months),
    )
    fold_starts = array(
        *[col("months") - fold_months * (fold + 1) for fold in range(num_folds)]
    )
    fold_predictions = (
        series.filter(
            ~is_constant(values)
            & (col("months") >= MONTHS_PER_YEAR + num_folds * fold_months)
        )
        .withColumn("known_months", explode(fold_starts))
        .withColumn("actuals", F.slice(values, train_months + 1, fold_months))
        .select(
            *keys, "actuals", posexplode(predictions).alias("model_no", "predictions")
        )
    )
    scores = (
        with_scores(fold_predictions, col("actuals"), col("predictions"))
        .groupBy(*keys, "model_no")
        .agg(
            snap_to_zero(avg("mae")).alias("mae"),
            snap_to_zero(avg("rmse")).alias("rmse"),
        )
    )
    series_window = Window.partitionBy(*keys)
    is_near_min_mae = col("mae") <= F.min("mae").over(series_window) + ZERO_TOLERANCE
    return scores.select(
        *keys,
        lit(list(BACKTEST_MODELS))[col("model_no")].alias("model"),
        "mae",
        "rmse",
        (
            col("model_no")
            == F.min(when(is_near_min_mae, col("model_no"))).over(series_window)
        ).alias("is_best"),
    )
