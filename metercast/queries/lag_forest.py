"""Queries for the pooled random forest that predicts the standard measure from month, year and three lags."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metercast.names import POD_KEYS, POD_MONTH_KEYS
from metercast.operators import explain, validation
from metercast.operators.features import (
    LAG_FEATURES,
    SHORT_LAGS,
    build_filled_lag_table,
)
from metercast.operators.grid_forests import GridTable, fit_grid_forests
from metercast.operators.pooled_recursion import forecast_recursively
from metercast.operators.series import explode_forecasts, observed_series
from metercast.operators.skew import repartition_for_compute
from metercast.queries.inputs import load_billed_series, load_monthly_readings
from metercast.sources.stores import ParquetStore

TARGET_MEASURE = "standard_kwh"


def _load_lag_table(spark: SparkSession, data_dir: str) -> GridTable:
    return GridTable.of(
        build_filled_lag_table(
            repartition_for_compute(load_monthly_readings(spark, data_dir), POD_KEYS),
            TARGET_MEASURE,
        )
    )


def pooled_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active pod's next year recursively, using each prediction as the next month's first lag."""
    series_df = load_billed_series(
        spark, data_dir, partial(observed_series, measures=[TARGET_MEASURE])
    )
    forecast_df = forecast_recursively(
        series_df, fit_grid_forests(_load_lag_table(spark, data_dir))
    )
    lag_cols = {f"lag_{lag}": f"lag_{lag}_values" for lag in SHORT_LAGS}
    return explode_forecasts(forecast_df, **lag_cols).select(
        *POD_MONTH_KEYS, *lag_cols, "forecast"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance and report their permutation importance (drop in R2)."""
    lag_table = _load_lag_table(spark, data_dir)
    return explain.compute_feature_importance(lag_table, fit_grid_forests(lag_table))


def shap_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's base value and per-feature SHAP values, and write the mean absolute SHAP values."""
    lag_table = _load_lag_table(spark, data_dir)
    shap_df = explain.compute_shap_values(lag_table, fit_grid_forests(lag_table))
    ParquetStore.scratch(spark).append(
        "mean_contributions", explain.compute_mean_abs_shap(shap_df, LAG_FEATURES)
    )
    shap_cols = [f"shap_{feature}" for feature in LAG_FEATURES]
    return shap_df.select(
        *POD_MONTH_KEYS, "kwh", "prediction", "base_value", *shap_cols
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence for the first three features and write ICE curves for a sample of rows."""
    lag_table = _load_lag_table(spark, data_dir)
    forest = fit_grid_forests(lag_table)
    grid_points = {
        feature: explain.get_feature_grid_points(lag_table, feature)
        for feature in LAG_FEATURES[:3]
    }
    ParquetStore.scratch(spark).append(
        "individual_curves", explain.individual_curves(lag_table, forest, grid_points)
    )
    return explain.partial_dependence(lag_table, forest, grid_points)


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination and return the cross-validated error at each step."""
    return validation.eliminate_features(_load_lag_table(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error by training set size."""
    return validation.compute_learning_curve(
        _load_lag_table(spark, data_dir), order_by=["month_start", *POD_KEYS]
    )


def oob_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-bag metrics by number of trees."""
    return validation.compute_oob_curve(_load_lag_table(spark, data_dir))
