"""Tests for column pruning, shuffles, Python UDF evaluation and semi-join placement in physical plans."""

import re

import pytest

from metercast.names import POD_KEYS
from metercast.plans.upkeep import compute_pod_means
from metercast.queries import features, forecasts, requests
from metercast.queries.inputs import table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_measure_query_prunes_other_measure_columns(
    spark, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(features.filled_lag_features(spark, sample_dir)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "reporting_month",
        "customer_id",
        "pod_id",
        "standard_kwh",
    ]


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (features.rolling_stats, 0),
        (forecasts.backtest_model_choice, 0),
        (features.stl_decompose, 1),
        (forecasts.forecast_intervals, 1),
    ],
)
def test_series_queries_shuffle_only_for_monthly_and_pod_aggregations(
    spark, sample_dir, query, python_steps
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("EvalPython") == python_steps


def refreshed_means(spark, data_dir):
    readings_df = table(spark, data_dir, "actual_data")
    return compute_pod_means(
        readings_df, readings_df.select(*POD_KEYS).distinct().limit(3)
    )


@pytest.mark.parametrize("limit", ["10MB", "-1"])
@pytest.mark.parametrize(
    "query",
    [requests.request_history, forecasts.forecast_selected_measures, refreshed_means],
)
def test_semi_join_filters_readings_before_aggregation(
    spark, sample_dir, configure, query, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = get_executed_plan(query(spark, sample_dir))
    # The plan string lists each operator before its inputs.
    assert plan.index("partial_sum") < plan.index("LeftSemi") < plan.index("FileScan")
