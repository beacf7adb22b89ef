"""Test queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql.functions import expr
from metercast.operators.screening import screen_pooled_measures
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
from tests import building
from tests.building import month, numbered

JANUARY = "month_start = '2026-01-01'"
DECEMBER = "month_start = '2025-12-01'"
APRIL = "month_start = '2025-04-01'"
ARIMA, FOREST, BOOSTING = 1, 2, 3

BILLING_LINES = [
    *building.make_readings("three", [1, 2, 3]),
    *building.make_readings("ten", range(1, 11)),
    *building.make_readings("twelve", range(1, 13)),
    *building.make_readings("ramp", range(1, 25)),
    *building.make_readings("gap", [10, 20, ..., 40], last=-9),
    *building.make_readings("holed", [1, 2, ..., *range(4, 15)]),
    *building.make_readings("paused", range(1, 14), last=-3),
    *building.make_readings("standard", [5, None, 7], measure="standard_kwh"),
    *building.make_readings("split", [1.5], customer_id="7"),
    *building.make_readings("split", [2.25], customer_id="7"),
]
HISTORY = [
    *[
        row
        for value in (10, 30, 10, 0)
        for row in building.make_readings("again", [value], customer_id="d")
    ],
    *building.make_readings("five", [5, ..., 5]),
    *building.make_readings("twenty", range(20)),
]
SELECTION_FIELDS = {
    "customer_json": '{"a": [7, "7", 0, "0", null], "b": "c"}',
    "var_json": '{"VariableID": ["peak_kwh"]}',
}
REQUESTS = [
    {
        "method_id": ARIMA,
        "start_date": month(0),
        "end_date": month(23),
        **SELECTION_FIELDS,
    },
    {
        "method_id": ARIMA,
        "start_date": date(2024, 1, 15),
        "end_date": date(2024, 4, 15),
        "model_parameters": "(1,1)",
    },
    {"method_id": ARIMA, "model_parameters": "x( 1,0 ,2)(0,1,1,12)(9)"},
    *[
        {"method_id": FOREST, "model_parameters": raw_params}
        for raw_params in ("(9,3)", "(9,0,2,4,SQRT,tru)", "(0,1,2,1,x,1)")
    ],
    *[
        {"method_id": BOOSTING, "model_parameters": raw_params}
        for raw_params in (" ", "(7.9,-1,1e-1,1,2)", "(1,2,3)")
    ],
]
ARCHIVE = [
    *building.make_readings(
        "three", [9, 9, 9], request_id=1, written_at=datetime(2025, 1, 1)
    ),
    *building.make_readings(
        "three", [2, 2, 5], request_id=1, written_at=datetime(2025, 2, 1)
    )
    * 2,
    *building.make_readings(
        "unbilled", [0], request_id=2, written_at=datetime(2025, 2, 1)
    ),
]
FOLDS = [
    {
        "request_id": 4,
        "customer_id": "c",
        "pod_id": "p",
        "measure_name": "peak_kwh",
        "fold_no": fold_no,
    }
    | {
        "mae": mae,
        "rmse": rmse,
        "r2": r2,
        "best_params": [("n_estimators", n_estimators)],
    }
    for fold_no, mae, rmse, r2, n_estimators in [
        (2, 1.0, 4.0, 0.5, "9"),
        (1, 2.0, 2.0, nan, "5"),
        (3, 6.0, 6.0, 0.1, "5"),
    ]
]

# (query, row filter, selected columns, expected rows). Rows sort by month_start if present, then the selected columns.
EXAMPLES = [
    (
        evaluation.forecast_accuracy,
        "true",
        "pairs mae r2 baseline_r2",
        [(3, 1, -1.5, 0)],
    ),
    (
        evaluation.flat_forecasts,
        "true",
        "mean_kwh std_kwh is_flat",
        [(0, None, False), (3, 3**0.5, False)],
    ),
    (
        evaluation.method_leaderboard,
        "true",
        "method pairs mae relative_error method_rank",
        [("arima", 3, 1, 0.5, 1)],
    ),
    (
        evaluation.output_gate,
        "true",
        "request_id verdict",
        [(1, "AllZeroMetrics"), (2, "AllZeroForecast")],
    ),
    (evaluation.fold_average, "true", "folds mae rmse r2", [(3, 3, 4, None)]),
    (evaluation.metrics_long, "true", "mae rmse r2", [(2, 2, 0.5)]),
    (
        evaluation.metrics_pivot,
        "true",
        "model_name rmse_peak_kwh r2_avg r2_block1_kwh",
        [("Random Forest", 2, 0.5, None)],
    ),
    (
        forecasts.naive_forecast,
        f"pod_id = 'ten' AND {JANUARY}",
        "forecast mae r2",
        [(8, 1.5, -9)],
    ),
    (
        forecasts.mean_forecast,
        f"pod_id = 'gap' AND {JANUARY}",
        "months forecast",
        [(3, 70 / 3)],
    ),
    (
        forecasts.recursive_forecast,
        f"pod_id = 'three' AND {JANUARY}",
        "lag_12 mean_3 forecast",
        [(None, 2, 2.3)],
    ),
    (
        forecasts.bridge_gap_forecast,
        f"pod_id = 'paused' AND {JANUARY}",
        "gap_months status forecast",
        [(2, "bridged", 16)],
    ),
    (
        forecasts.log_scale_forecast,
        f"pod_id = 'ramp' AND {JANUARY}",
        "forecast",
        [(13 * 24 / 12,)],
    ),
    (
        forecasts.backtest_model_choice,
        "true",
        "mae model is_best",
        [(2, "last", True), (10.5, "mean", False), (12, "seasonal", False)],
    ),
    (
        forecasts.forecast_selected_measures,
        JANUARY,
        "pod_id peak_kwh block1_kwh",
        [("split", 0, None)],
    ),
    (
        jobs.seasonal_repeat_job,
        f"pod_id IN ('ramp', 'ten') AND {JANUARY}",
        "pod_id peak_kwh",
        [("ramp", 13), ("ten", 0)],
    ),
    (
        jobs.metrics_table_job,
        "pod_id = 'ramp'",
        "rmse_peak_kwh r2_peak_kwh rmse_avg",
        [(12, 1 - 12 * 144 / 143, 1.5)],
    ),
    (
        jobs.history_snapshot_job,
        "pod_id = 'five'",
        "row_seq sort_position",
        [(5, 5), (6, 6)],
    ),
    (
        jobs.upsert_corrected_readings,
        "pod_id = 'three'",
        "peak_kwh merge_action",
        [(1, "kept"), (2, "kept"), (40, "updated")],
    ),
    (
        jobs.error_log_job,
        "true",
        "known error_code severity message",
        [(False, "E9999", "critical", None), (True, "G", "low", "p stopped")],
    ),
    (features.row_lags, f"pod_id = 'gap' AND {APRIL}", "lag_1 lag_2", [(20, 10)]),
    (
        features.calendar_lags,
        f"pod_id = 'gap' AND {APRIL}",
        "lag_1 lag_2",
        [(None, 20)],
    ),
    (
        features.lag_interactions,
        f"pod_id = 'holed' AND {DECEMBER}",
        "lag_12 lag_12_sin lag_12_cos",
        [(2, 0, 2)],
    ),
    (
        features.rolling_stats,
        "pod_id = 'ten' AND kwh <= 5",
        "mean_3",
        [(None,), (None,), (None,), (2,), (3,)],
    ),
    (
        features.calendar_rolling_stats,
        f"pod_id = 'gap' AND {APRIL}",
        "mean_3 std_3",
        [(15, 50**0.5)],
    ),
    (
        features.impute_feature_means,
        "pod_id = 'three'",
        "lag_1 lag_3 imputed",
        [(1.5, None, 2), (1, None, 1), (2, None, 0)],
    ),
    (
        features.filled_lag_features,
        "true",
        "kwh month_no lag_1 lag_2",
        [(5, 10, 0, 0), (7, 12, 0, 5)],
    ),
    (
        features.exogenous_features,
        f"pod_id = 'ramp' AND {DECEMBER}",
        "lag_12 lag_24 month_cos holidays",
        [(12, None, 1, 4)],
    ),
    (
        features.frequency_encoding,
        "row_seq = 5",
        "customer_share pod_share tariff_share",
        [(22 / 26, 2 / 26, 1)],
    ),
    (
        features.series_feature_spec,
        "true",
        "months_to_end string(lags) string(windows)",
        [(24, "[1, 2, 3, 6, 12]", "[3, 6, 12]")],
    ),
    (features.series_feature_table, "true", "size(features)", [(15,)] * 8),
    (
        holidays.holiday_calendar,
        APRIL,
        "day(holiday_date) kind",
        [(18, "easter"), (21, "easter"), (27, "fixed"), (28, "observed")],
    ),
    (
        holidays.upcoming_holidays_job,
        "request_id = 2",
        "string(until_date) holiday_count",
        [("2025-01-15", 13)],
    ),
    (
        readings.monthly_actuals,
        "pod_id = 'split'",
        "peak_kwh block1_kwh",
        [(3.75, None)],
    ),
    (
        readings.dedup_history,
        "pod_id = 'again'",
        "row_seq copies",
        [(1, 2), (2, 1), (4, 1)],
    ),
    (
        readings.resolve_pod_conflicts,
        "pod_id = 'again'",
        "row_seq total_kwh candidates",
        [(2, 30, 4)],
    ),
    (
        readings.collapse_repeated_months,
        "pod_id = 'again'",
        "first_kwh sum_kwh mean_kwh",
        [(10, 50, 12.5)],
    ),
    (
        readings.densify_months,
        "pod_id = 'five'",
        "peak_kwh added",
        [(5, False), (0, True), (5, False)],
    ),
    (
        readings.top_customer_readings,
        "customer_id = '7'",
        "customer_rank kwh",
        [(2, 1.5), (2, 2.25)],
    ),
    (
        readings.split_last_months,
        "pod_id = 'gap'",
        "split",
        [("train",), ("test",), ("test",)],
    ),
    (
        readings.split_train_test,
        "pod_id = 'twelve'",
        "tail_split head_split",
        [("train",) * 2] * 9 + [("train", "test")] + [("test",) * 2] * 2,
    ),
    (
        readings.split_three_way,
        "pod_id = 'three'",
        "split floor_split",
        [(split, "train") for split in ("train", "validation", "test")],
    ),
    (
        readings.split_pooled,
        "split = 'test' AND month_start < '2025-11-01'",
        "pod_id",
        [("ten",), ("three",), ("twelve",)],
    ),
    (
        requests.resolve_tasks,
        "true",
        "task_id request_id method",
        [(1, 4, "randomforest"), (3, 1, "arima")],
    ),
    (
        requests.preview_tasks,
        "true",
        "task_id request_id",
        [(1, 1), (1, 4), (2, 99), (3, 1)],
    ),
    (
        requests.input_gate,
        "true",
        "task_id outcome",
        [(1, "EmptyQueryResult"), (2, "EmptyConfigResult"), (3, "ready")],
    ),
    (
        requests.request_horizons,
        "request_id = 2",
        "month(month_start) step",
        [(2, 1), (3, 2), (4, 3)],
    ),
    (
        requests.request_selections,
        "true",
        "kind item",
        [("customer", "0"), ("customer", "7"), ("measure", "peak_kwh")],
    ),
    (requests.request_history, "true", "request_id pod_id kwh", [(1, "split", 3.75)]),
    (
        requests.request_entities,
        "true",
        "customer_id reading_rows pods request_pods",
        [("c", 22, 2, 3), ("d", 4, 1, 3)],
    ),
    (
        requests.request_arima_orders,
        "true",
        "origin p d q seasonal_d period",
        [
            ("default", 3, 3, 3, None, None),
            ("given", 1, 0, 2, 1, 12),
            ("unparsed", 0, 0, 0, 0, 0),
        ],
    ),
    (
        requests.request_forest_params,
        "true",
        "origin trees max_depth feature_rule feature_value bootstrap",
        [
            ("default", 50, 10, "count", 3, True),
            ("given", 9, None, "sqrt", None, True),
            ("unparsed", 100, 10, "count", 5, True),
        ],
    ),
    (
        requests.request_boosting_params,
        "true",
        "origin trees max_depth learning_rate usable",
        [
            ("default", 5, 2, 0.3, True),
            ("given", 7, None, 0.1, False),
            ("unparsed", 0, None, 0, False),
        ],
    ),
    (
        screening.dense_series_screen,
        "pod_id = 'five'",
        "status",
        [("SplitConfigurationError",)],
    ),
    (screening.tree_series_screen, "pod_id = 'five'", "status", [("InvalidSeries",)]),
    (
        screening.strict_series_validity,
        "pod_id IN ('ramp', 'split')",
        "distinct_values reason",
        [(1, "constant"), (24, "too_short")],
    ),
    (
        screening.pooled_measure_screen,
        "true",
        "min_history total_kwh feature_rows",
        [(25, 250, 0)],
    ),
    (tuning.modal_params, "true", "param_value votes total_votes", [("5", 2, 3)]),
    (
        tuning.best_params_store,
        "request_id < 6 AND param_name = 'n_estimators'",
        "origin param_value",
        [("default", "100"), ("tuned", "9")],
    ),
    (
        tuning.tuning_candidates,
        "request_id = 4",
        "n_estimators max_depth min_samples_split",
        [(3, None, 2), (3, 5, 2)],
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    submissions = [
        (1, 1, datetime(2026, 1, 2)),
        (1, 4, None),
        (2, 99, None),
        (3, 1, None),
    ]
    correction = {
        "reporting_month": "2025-12-09",
        "customer_id": "c",
        "pod_id": " three",
        "peak_kwh": "4e1",
    }
    errors = [
        {"error_type": "Gap", "error_context": [("pod_id", "p\n")]},
        {"error_type": "gap"},
    ]
    catalog_entry = {
        "error_type": "Gap",
        "error_code": "G",
        "severity": "low",
        "message_template": "{pod_id} stopped",
    }
    methods = [{"method_name": name} for name in ("ARIMA", "Random Forest", "XGBoost")]
    return building.store(
        spark,
        tmp_path_factory.mktemp("examples"),
        actual_data=BILLING_LINES,
        predictive_input=numbered(row | {"request_id": 1} for row in HISTORY),
        forecast_requests=numbered(REQUESTS, "request_id"),
        forecast_methods=numbered(methods, "method_id"),
        forecast_tasks=[
            dict(zip(("task_id", "request_id", "created_at"), row))
            for row in submissions
        ],
        forecast_archive=ARCHIVE,
        fold_scores=FOLDS * 2,
        tuning_grids=[
            {
                "request_id": 4,
                "n_estimators": [3, 3, 0],
                "max_depth": [None, 5],
                "min_samples_split": [1],
            }
        ],
        reading_exports=numbered([correction], "unnamed_0"),
        error_events=numbered(errors, "error_id"),
        error_catalog=[catalog_entry],
        extra_holidays=[{"holiday_date": date(2025, 12, 1)}],
    ).folder


@pytest.mark.parametrize(
    ("query", "where", "columns", "expected"),
    EXAMPLES,
    ids=[example[0].__name__ for example in EXAMPLES],
)
def test_query_returns_expected_rows(spark, folder, query, where, columns, expected):
    result_df = query(spark, folder).filter(where)
    select_exprs = list(map(expr, columns.split()))
    if "measure_name" in result_df.columns:
        result_df = result_df.filter("measure_name = 'peak_kwh'")
    sort_cols = [*{"month_start"} & set(result_df.columns), *select_exprs]
    rows = (
        result_df.coalesce(1)
        .sortWithinPartitions(*sort_cols)
        .select(*select_exprs)
        .collect()
    )
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    assert actual == [pytest.approx(row) for row in expected]


def test_request_without_active_measures_keeps_all_feature_rows(spark):
    history_df = building.table(
        spark,
        "predictive_input",
        numbered(building.make_readings("p", [2, -2, 0], request_id=1)),
    )
    requests_df = building.table(
        spark, "forecast_requests", numbered(REQUESTS, "request_id")
    )
    screened_df = screen_pooled_measures(history_df, requests_df)
    assert screened_df.select("status", "feature_rows").distinct().collect() == [
        ("zero", 3)
    ]
