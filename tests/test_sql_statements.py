"""Check that each query with a SQL equivalent matches it on sample tables with added edge-case rows."""

import pytest

from metercast.queries import (
    evaluation,
    features,
    forecasts,
    holidays,
    jobs,
    readings,
    requests,
    screening,
    tuning,
)
from tests.comparing import assert_matches_sql

STATEMENTS = {
    evaluation.flat_forecasts: evaluation.FLAT_FORECASTS_SQL,
    evaluation.fold_average: evaluation.FOLD_AVERAGE_SQL,
    evaluation.forecast_accuracy: evaluation.FORECAST_ACCURACY_SQL,
    evaluation.method_leaderboard: evaluation.METHOD_LEADERBOARD_SQL,
    evaluation.metrics_long: evaluation.METRICS_LONG_SQL,
    evaluation.metrics_pivot: evaluation.METRICS_PIVOT_SQL,
    evaluation.output_gate: evaluation.OUTPUT_GATE_SQL,
    features.calendar_lags: features.CALENDAR_LAGS_SQL,
    features.calendar_rolling_stats: features.CALENDAR_ROLLING_STATS_SQL,
    features.exogenous_features: features.EXOGENOUS_FEATURES_SQL,
    features.filled_lag_features: features.FILLED_LAG_FEATURES_SQL,
    features.frequency_encoding: features.FREQUENCY_ENCODING_SQL,
    features.impute_feature_means: features.IMPUTE_FEATURE_MEANS_SQL,
    features.lag_interactions: features.LAG_INTERACTIONS_SQL,
    features.pooled_feature_table: features.POOLED_FEATURE_TABLE_SQL,
    features.pooled_future_frame: features.POOLED_FUTURE_FRAME_SQL,
    features.rolling_stats: features.ROLLING_STATS_SQL,
    features.row_lags: features.ROW_LAGS_SQL,
    features.series_feature_spec: features.SERIES_FEATURE_SPEC_SQL,
    forecasts.backtest_model_choice: forecasts.BACKTEST_MODEL_CHOICE_SQL,
    forecasts.bridge_gap_forecast: forecasts.BRIDGE_GAP_FORECAST_SQL,
    forecasts.forecast_selected_measures: forecasts.FORECAST_SELECTED_MEASURES_SQL,
    forecasts.log_scale_forecast: forecasts.LOG_SCALE_FORECAST_SQL,
    forecasts.mean_forecast: forecasts.MEAN_FORECAST_SQL,
    forecasts.naive_forecast: forecasts.NAIVE_FORECAST_SQL,
    forecasts.recursive_forecast: forecasts.RECURSIVE_FORECAST_SQL,
    holidays.holiday_calendar: holidays.HOLIDAY_CALENDAR_SQL,
    holidays.upcoming_holidays_job: holidays.UPCOMING_HOLIDAYS_SQL,
    jobs.error_log_job: jobs.ERROR_LOG_SQL,
    jobs.history_snapshot_job: jobs.HISTORY_SNAPSHOT_SQL,
    jobs.metrics_table_job: jobs.METRICS_TABLE_SQL,
    jobs.seasonal_repeat_job: jobs.SEASONAL_REPEAT_SQL,
    jobs.upsert_corrected_readings: jobs.CORRECTED_READINGS_SQL,
    readings.collapse_repeated_months: readings.COLLAPSE_REPEATED_MONTHS_SQL,
    readings.dedup_history: readings.DEDUP_HISTORY_SQL,
    readings.densify_months: readings.DENSIFY_MONTHS_SQL,
    readings.monthly_actuals: readings.MONTHLY_ACTUALS_SQL,
    readings.resolve_pod_conflicts: readings.RESOLVE_POD_CONFLICTS_SQL,
    readings.split_last_months: readings.SPLIT_LAST_MONTHS_SQL,
    readings.split_pooled: readings.SPLIT_POOLED_SQL,
    readings.split_three_way: readings.SPLIT_THREE_WAY_SQL,
    readings.split_train_test: readings.SPLIT_TRAIN_TEST_SQL,
    readings.top_customer_readings: readings.TOP_CUSTOMER_READINGS_SQL,
    requests.input_gate: requests.INPUT_GATE_SQL,
    requests.preview_tasks: requests.PREVIEW_TASKS_SQL,
    requests.request_arima_orders: requests.REQUEST_ARIMA_ORDERS_SQL,
    requests.request_boosting_params: requests.REQUEST_BOOSTING_PARAMS_SQL,
    requests.request_entities: requests.REQUEST_ENTITIES_SQL,
    requests.request_forest_params: requests.REQUEST_FOREST_PARAMS_SQL,
    requests.request_history: requests.REQUEST_HISTORY_SQL,
    requests.request_horizons: requests.REQUEST_HORIZONS_SQL,
    requests.request_selections: requests.REQUEST_SELECTIONS_SQL,
    requests.resolve_tasks: requests.RESOLVE_TASKS_SQL,
    screening.dense_series_screen: screening.DENSE_SERIES_SCREEN_SQL,
    screening.pooled_measure_screen: screening.POOLED_MEASURE_SCREEN_SQL,
    screening.strict_series_validity: screening.STRICT_SERIES_VALIDITY_SQL,
    screening.tree_series_screen: screening.TREE_SERIES_SCREEN_SQL,
    tuning.best_params_store: tuning.BEST_PARAMS_SQL,
    tuning.modal_params: tuning.MODAL_PARAMS_SQL,
    tuning.tuning_candidates: tuning.TUNING_CANDIDATES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_without_python_udfs_or_cross_joins(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, STATEMENTS[query], odd_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if operator in plan
    ]
