"""Tests for model explanations of the pooled and per-series forecast jobs."""

import duckdb
import numpy as np
import pytest
from metercast.kernels.trees import Trees
from metercast.names import Method
from metercast.plans import diagnostics_run
from metercast.plans.diagnostics_run import (
    explain_pooled_forecasts,
    explain_series_forecasts,
)
from metercast.queries.features import series_feature_table
from metercast.sources.stores import ParquetStore
from tests.building import month, numbered, make_readings, seasonal_values, store, table

PODS = {f"pod {scale}": scale * seasonal_values(48, scale) for scale in range(1, 9)}

# Traverse every tree in each series' model for each feature row of that series.
NODE_WALK_SQL = """
WITH RECURSIVE walk AS (
    SELECT request_id, pod_id, month_start, features, nodes, node
    FROM models JOIN feature_rows USING (request_id, pod_id, measure_name), unnest(nodes) AS roots(node)
    WHERE node.is_root
    UNION ALL
    SELECT * REPLACE (nodes[node.left_child + 1 + (features[node.feature_index + 1] > node.threshold)::INT] AS node)
    FROM walk WHERE isfinite(node.threshold))
SELECT request_id, pod_id, month_start, sum(node.value) AS walked FROM walk WHERE isinf(node.threshold) GROUP BY ALL"""


def make_stump(feature: int, threshold: float, right_value: float) -> Trees:
    """Build a decision stump with equally weighted leaves that predicts ``right_value`` above the threshold, else 0."""
    node_fields = (
        [1, 1, 2],
        [feature, 0, 0],
        [threshold, np.inf, np.inf],
        [0, 0, right_value],
        [2.0, 1, 1],
    )
    return Trees(np.zeros(1, int), *map(np.array, node_fields))


def test_pooled_explanations_are_empty_with_insufficient_history(spark, tmp_path):
    readings_df = table(
        spark, "actual_data", make_readings("young", seasonal_values(5))
    )
    assert explain_pooled_forecasts(
        readings_df, ParquetStore(spark, tmp_path)
    ).isEmpty()


def test_series_explanations_use_small_arrow_batches(spark, tmp_path, monkeypatch):
    source = store(
        spark,
        tmp_path / "source",
        forecast_methods=[{"method_id": 1, "method_name": Method.BOOSTING}],
        forecast_requests=[
            {
                "request_id": 1,
                "method_id": 1,
                "start_date": month(0),
                "end_date": month(2),
            }
        ],
        forecast_tasks=[{"task_id": 1, "request_id": 1}],
        predictive_input=numbered(make_readings("a", PODS["pod 1"], request_id=1)),
    )
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    observed_limits = []
    materialize = diagnostics_run.materialize_wide
    original_limit = spark.conf.get(conf_key)

    def spy_materialize(df):
        observed_limits.append(spark.conf.get(conf_key))
        return materialize(df)

    monkeypatch.setattr(diagnostics_run, "materialize_wide", spy_materialize)
    assert not explain_series_forecasts(
        source, ParquetStore(spark, tmp_path / "sink")
    ).isEmpty()
    assert observed_limits == ["256"] and spark.conf.get(conf_key) == original_limit
