"""Queries that evaluate past forecasts and summarize cross-validation scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from metercast.names import (
    MEASURES,
    REQUEST_POD_KEYS,
    REQUEST_SERIES_KEYS,
    TIME_OF_USE_MEASURES,
)
from metercast.operators import evaluation
from metercast.plans.upkeep import publish_archived_runs
from metercast.queries import sql
from metercast.queries.inputs import load_requests, table
from metercast.session import materialize
from metercast.sources.stores import ParquetStore


def _load_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_latest_runs(table(spark, data_dir, "forecast_archive"))


def _load_forecast_actual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = materialize(_load_latest_runs(spark, data_dir))
    actuals = evaluation.get_actuals_for_forecasts(
        forecasts, table(spark, data_dir, "actual_data")
    )
    return evaluation.join_actuals(forecasts, actuals)


def flat_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived forecast's variation over its horizon. Near-zero variation suggests underfitting."""
    return evaluation.compute_forecast_variation(_load_latest_runs(spark, data_dir))


FLAT_FORECASTS_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT *, std_kwh / nullif(abs(mean_kwh), 0) AS variation, coalesce(variation < 0.01, false) AS is_flat
FROM (SELECT request_id, {sql.SERIES}, count(*)::INT AS months, avg(kwh) AS mean_kwh, stddev_samp(kwh) AS std_kwh
      FROM {sql.long_form("latest_runs")} WHERE kwh IS NOT NULL GROUP BY ALL)"""


def output_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived runs unless their forecasts or scores are all zero, and report each verdict."""
    sink = ParquetStore.scratch(spark)
    verdicts = publish_archived_runs(ParquetStore(spark, data_dir), sink)
    row_counts = (
        sink.read("published_forecasts")
        .groupBy("request_id")
        .agg(count("*").alias("rows_written"))
    )
    return verdicts.join(row_counts, "request_id", "left").fillna({"rows_written": 0})


OUTPUT_GATE_SQL = f"""
WITH {sql.SHARED_CTES},
runs AS (
    SELECT request_id, count(*) AS run_rows,
        bool_or({sql.format_per_measure("coalesce({m}, 0) <> 0", " OR ")}) AS has_forecast,
        request_id IN (
            SELECT request_id FROM fold_scores WHERE (rmse <> 0 AND NOT isnan(rmse)) OR (r2 <> 0 AND NOT isnan(r2))
        ) AS has_metrics
    FROM latest_runs GROUP BY request_id)
SELECT request_id, has_forecast, has_metrics,
    CASE WHEN NOT has_forecast THEN 'AllZeroForecast' WHEN NOT has_metrics THEN 'AllZeroMetrics'
         ELSE 'pass' END AS verdict,
    if(verdict = 'pass', run_rows, 0) AS rows_written
FROM runs"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past forecasts against billed actuals, alongside a baseline that predicts the mean of the actuals."""
    metrics = ("rmse", "mae", "r2")
    scored = evaluation.score_against_baseline(
        _load_forecast_actual_pairs(spark, data_dir)
    )
    return scored.select(
        *REQUEST_SERIES_KEYS,
        "pairs",
        *metrics,
        *[f"baseline_{metric}" for metric in metrics],
    )


FORECAST_ACCURACY_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT request_id, {sql.SERIES}, count(*) AS pairs, {sql.scores("actual_kwh", "forecast_kwh")},
    {sql.scores("actual_kwh", "mean_kwh", "baseline_")}
FROM (SELECT *, avg(actual_kwh) OVER (PARTITION BY request_id, {sql.SERIES}) AS mean_kwh FROM pairs) GROUP BY ALL"""


def method_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecast methods for each measure by their relative error against billed actuals."""
    return evaluation.rank_methods(
        _load_forecast_actual_pairs(spark, data_dir), load_requests(spark, data_dir)
    )


METHOD_LEADERBOARD_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT *,
    if(relative_error IS NULL, NULL, rank() OVER (PARTITION BY measure_name ORDER BY relative_error))::INT
        AS method_rank
FROM (SELECT method, measure_name, count(DISTINCT request_id) AS requests, count(*) AS pairs, avg(miss) AS mae,
          sqrt(avg(miss ** 2)) AS rmse, sum(miss * 100) / nullif(sum(abs(actual_kwh) * 100), 0) AS relative_error
      FROM (SELECT *, abs(forecast_kwh - actual_kwh) AS miss FROM pairs) JOIN requests USING (request_id)
      WHERE method IS NOT NULL GROUP BY ALL)"""


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of scores per time-of-use series, taking each score from the first fold where it is finite."""
    return evaluation.get_first_fold_scores(
        table(spark, data_dir, "fold_scores"), TIME_OF_USE_MEASURES
    )


_FIRST_SCORES_SQL = f"""
SELECT request_id, {sql.SERIES}, arg_min(mae, fold_no) FILTER (isfinite(mae)) AS mae,
    arg_min(rmse, fold_no) FILTER (isfinite(rmse)) AS rmse, arg_min(r2, fold_no) FILTER (isfinite(r2)) AS r2
FROM fold_scores GROUP BY ALL"""

METRICS_LONG_SQL = f"""
FROM ({_FIRST_SCORES_SQL})
WHERE measure_name IN ('peak_kwh', 'standard_kwh', 'offpeak_kwh') AND coalesce(mae, rmse, r2) IS NOT NULL"""


def metrics_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-series scores into the wide accuracy table, with one row per request and pod."""
    metrics = evaluation.PUBLISHED_SCORES
    first_scores = evaluation.get_first_fold_scores(
        table(spark, data_dir, "fold_scores"), MEASURES, metrics
    )
    pivoted = evaluation.with_model_name(
        evaluation.pivot_metrics(first_scores, REQUEST_POD_KEYS),
        load_requests(spark, data_dir),
    )
    metric_columns = [
        f"{metric}_{measure}" for metric in metrics for measure in MEASURES
    ]
    return pivoted.select(
        "model_name",
        "customer_id",
        "pod_id",
        "request_id",
        *metric_columns,
        "rmse_avg",
        "r2_avg",
    )


METRICS_PIVOT_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT method_name AS model_name, customer_id, pod_id, request_id,
    {sql.format_per_measure("max(rmse) FILTER (measure_name = '{m}') AS rmse_{m}")},
    {sql.format_per_measure("max(r2) FILTER (measure_name = '{m}') AS r2_{m}")}, avg(rmse) AS rmse_avg, avg(r2) AS r2_avg
FROM ({_FIRST_SCORES_SQL}) LEFT JOIN requests USING (request_id)
WHERE measure_name IN ({sql.MEASURE_NAMES}) AND coalesce(rmse, r2) IS NOT NULL GROUP BY ALL"""


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each series' scores across its cross-validation folds, returning null if any fold failed."""
    return evaluation.average_fold_scores(table(spark, data_dir, "fold_scores"))


FOLD_AVERAGE_SQL = f"""
SELECT request_id, {sql.SERIES}, count(*)::INT AS folds,
    if(count_if(isfinite(mae)) = count(*), avg(mae), NULL) AS mae,
    if(count_if(isfinite(rmse)) = count(*), avg(rmse), NULL) AS rmse,
    if(count_if(isfinite(r2)) = count(*), avg(r2), NULL) AS r2
FROM (SELECT DISTINCT * FROM fold_scores) GROUP BY ALL"""


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each score per measure, across all series and folds."""
    return evaluation.compute_score_quantiles(table(spark, data_dir, "fold_scores"))
