"""End-to-end jobs exposed as queries.

Each job writes its tables to a new path in the shared scratch directory and returns its results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from metercast.functions.naming import alias_columns
from metercast.functions.scores import METRIC_NAMES
from metercast.names import POD_KEYS, REQUEST_SERIES_KEYS, SERIES_KEYS, Method
from metercast.operators.deep_forest import DeepForest
from metercast.operators.pooled_boosting import PooledBoosting
from metercast.operators.pooled_features import pooled_features
from metercast.operators.pooled_models import (
    PooledForest,
    paired_predictions,
    predict,
    trainable_measures,
)
from metercast.operators.series import explode_forecasts
from metercast.operators.splits import split_pooled
from metercast.operators.tuning import TUNED_SETTINGS, saved_value, with_saved_params
from metercast.plans import ingest, request_runs, seasonal_runs
from metercast.plans.forecast_run import RunOptions, run_forecasts
from metercast.plans.pooled_run import run_pooled_forecast
from metercast.plans.tuning_run import SeriesTuning, best_params_table, tune_requests
from metercast.queries import sql
from metercast.queries.inputs import load_monthly_readings, table
from metercast.session import materialize, new_scratch_path
from metercast.sources.model_store import ModelStore
from metercast.sources.snapshots import HistorySnapshots
from metercast.sources.stores import ParquetStore

_SERIES_MONTH_KEYS = (*REQUEST_SERIES_KEYS, "month_start")
_RESULT_COLUMNS = ("fitted", "forecast", "rmse", "r2", "published")


def run_forecast_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each task with its request's forecast method and report the outcome per task."""
    return run_forecasts(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    ).task_report()


def _run_method(
    spark: SparkSession, data_dir: str, method: str, *extra_metric_cols: str
) -> DataFrame:
    run = run_forecasts(
        ParquetStore(spark, data_dir),
        ParquetStore.scratch(spark),
        RunOptions(methods=[method]),
    )
    return explode_forecasts(run.series_results()).select(
        *REQUEST_SERIES_KEYS,
        "month_start",
        "status",
        "fitted",
        "forecast",
        "rmse",
        "r2",
        *extra_metric_cols,
        "published",
    )


def arima_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ARIMA tasks and return one row per series and horizon month, with in-sample metrics."""
    return _run_method(spark, data_dir, Method.ARIMA)


def sarima_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal ARIMA tasks and return one row per series and horizon month, with in-sample metrics."""
    return _run_method(spark, data_dir, Method.SARIMA)


def forest_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the random forest tasks and return one row per series and horizon month, with holdout metrics."""
    return _run_method(spark, data_dir, Method.FOREST)


def boosted_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the boosted tree tasks and return one row per series and horizon month, with holdout and training metrics."""
    return _run_method(spark, data_dir, Method.BOOSTING, "train_r2")


def selected_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each task on the billing lines for its request's selected customers and measures."""
    run = request_runs.run_selected_forecasts(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )
    return explode_forecasts(run.series_results()).select(
        *_SERIES_MONTH_KEYS, "method", "status", *_RESULT_COLUMNS
    )


def request_pooled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tree tasks with one model per request and measure, trained on all of the request's pods."""
    run = request_runs.run_pooled_requests(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )
    return explode_forecasts(run.series_results()).select(
        *_SERIES_MONTH_KEYS, "status", "feature_rows", "stale", *_RESULT_COLUMNS
    )


def _run_tuned(source: ParquetStore, best_params_df: DataFrame) -> DataFrame:
    """Run the tree tasks with saved per-measure or per-series hyperparameters, returning those with the forecasts."""
    params_df = materialize(best_params_df)
    options = RunOptions(methods=Method.TREE_FAMILY)
    run = run_forecasts(
        source, ParquetStore.scratch(source.spark), options, tuned=params_df
    )

    tuning_cols = {"tuned": col("best_params").isNotNull()} | {
        name: saved_value(name) for name in TUNED_SETTINGS
    }
    series_df = with_saved_params(run.series_results(), params_df)
    return explode_forecasts(series_df).select(
        *_SERIES_MONTH_KEYS,
        "method",
        *alias_columns(tuning_cols),
        "status",
        *_RESULT_COLUMNS,
    )


def tuned_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree requests that enable tuning, save the best hyperparameters and run the tree tasks with them."""
    source = ParquetStore(spark, data_dir)
    best_params = best_params_table(spark, new_scratch_path(spark, "best-params"))
    for method in Method.TREE_FAMILY:
        tune_requests(source, best_params, method)
    return _run_tuned(source, best_params.read())


def series_tuned_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each series on its own history for requests with a parameter grid, then run the tuned tree tasks.

    Return one row per series and horizon month. A series with no tuning result falls back to its request's
    hyperparameters, and its tuned parameter columns are null.
    """
    source = ParquetStore(spark, data_dir)
    tuning = SeriesTuning(spark, new_scratch_path(spark, "series-tuning"))
    tuning.run(source)
    return _run_tuned(source, tuning.best_params.read())


def request_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ARIMA-family tasks and return coefficients and 95% prediction intervals per series and horizon month."""
    run = request_runs.run_interval_forecasts(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )
    model_cols = [col("terms").alias("coefficients"), "sigma2"]
    return request_runs.interval_rows(run.series_results()).select(
        *_SERIES_MONTH_KEYS,
        "status",
        "fitted",
        "forecast",
        *model_cols,
        "std_error",
        "lower_kwh",
        "upper_kwh",
        "published",
    )


def request_arimax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ARIMA-family tasks with regressors and return one row per series and horizon month, with coefficients."""
    run = request_runs.run_arimax_forecasts(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )
    series_df = run.series_results().withColumn(
        "regressors", coalesce("regressors", array())
    )
    forecast_df = explode_forecasts(series_df, regressors="regressors")
    model_cols = [
        "regressor_names",
        "regressors",
        "weights",
        col("terms").alias("coefficients"),
    ]
    return forecast_df.select(
        *_SERIES_MONTH_KEYS, "status", "fitted", *model_cols, *_RESULT_COLUMNS[1:]
    )


def holdout_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each task's model against the baseline on the three months before its horizon."""
    scored_df = request_runs.score_on_hold_out(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )
    baseline_cols = [f"{metric}_baseline" for metric in METRIC_NAMES]
    return scored_df.select(
        *_SERIES_MONTH_KEYS,
        "method",
        "status",
        "fitted",
        "actual",
        "forecast",
        *METRIC_NAMES,
        *baseline_cols,
    )


def pooled_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pod's next year with one random forest per measure, trained on all pods."""
    return run_pooled_forecast(
        table(spark, data_dir, "actual_data"),
        ParquetStore.scratch(spark),
        PooledForest(),
    )


SMALL_DEEP_FOREST = DeepForest(
    trees=5, max_depth=None, min_split=10, feature_rule="sqrt"
)


def pooled_deep_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pod's next year with five unlimited-depth trees per measure, requiring ten rows to split a node."""
    return run_pooled_forecast(
        table(spark, data_dir, "actual_data"),
        ParquetStore.scratch(spark),
        SMALL_DEEP_FOREST,
    )


def pooled_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pod's next year with one boosted model per measure, trained on all pods."""
    return run_pooled_forecast(
        table(spark, data_dir, "actual_data"),
        ParquetStore.scratch(spark),
        PooledBoosting(),
    )


def pooled_model_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions from newly trained pooled forests and from the same forests reloaded from storage."""
    features = pooled_features(table(spark, data_dir, "actual_data"))
    split_df = split_pooled(features.labelled)
    train_df, test_df = (
        split_df.filter(col("split") == split_name) for split_name in ("train", "test")
    )
    measures = trainable_measures(features, split_df)
    store = ModelStore(spark, new_scratch_path(spark, "models"))

    trained_models = store.load_or_train(
        train_df, features.columns, measures, PooledForest()
    )
    loaded_models = store.load_or_train(
        train_df, features.columns, measures, PooledForest()
    )

    # Chain both prediction passes on the same DataFrame to avoid materializing or joining predictions.
    scored_df = predict(
        test_df.dropna(subset=[*POD_KEYS, "month_start"]),
        features.columns,
        trained_models,
        keep_columns=True,
    )
    scored_df = scored_df.withColumnsRenamed(
        {f"predicted_{measure}": f"trained_{measure}" for measure in measures}
    )
    paired_df = paired_predictions(
        predict(scored_df, features.columns, loaded_models),
        measures,
        trained_prediction="trained_",
    )
    prediction_cols = "trained_prediction", col("prediction").alias("loaded_prediction")
    return paired_df.select(*SERIES_KEYS, "month_start", "actual", *prediction_cols)


def seasonal_repeat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a seasonal naive forecast of each pod's next year and return the output table."""
    sink = ParquetStore.scratch(spark)
    seasonal_runs.forecast_all_pods(ParquetStore(spark, data_dir), sink)
    return sink.read_written("pod_forecasts")


SEASONAL_REPEAT_SQL = f"""
WITH {sql.SHARED_CTES},
series AS (
    SELECT {sql.SERIES}, {sql.series_status_expr(sql.LATEST_MONTH)} AS status, list(kwh::DOUBLE ORDER BY month_start) AS v
    FROM dense GROUP BY {sql.SERIES}),
forecasts AS (
    SELECT *, if(status = 'ok', v[step - 13], 0) AS forecast
    FROM (SELECT *, {sql.NEXT_YEAR} AS month_start, unnest(range(1, 13)) AS step FROM series))
SELECT customer_id, pod_id, month_start, {sql.format_per_measure("max(forecast) FILTER (measure_name = '{m}') AS {m}")}
FROM forecasts WHERE EXISTS (FROM forecasts WHERE forecast <> 0) GROUP BY ALL"""


def metrics_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the repeat of last year on every pod's latest twelve months, and write the accuracy table."""
    return seasonal_runs.score_all_pods(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )


_SCORE_COLUMNS_SQL = """
max(rmse) FILTER (measure_name = '{m}') AS rmse_{m}, max(r2) FILTER (measure_name = '{m}') AS r2_{m}"""

METRICS_TABLE_SQL = f"""
WITH {sql.SHARED_CTES},
scored AS (
    SELECT {sql.SERIES}, {sql.scores("kwh", "last_year")}
    FROM (SELECT *, lead(kwh, 12) OVER latest_first AS last_year FROM dense
          WINDOW latest_first AS (PARTITION BY {sql.SERIES} ORDER BY month_start DESC)
          QUALIFY row_number() OVER latest_first <= 12 AND last_year IS NOT NULL)
    GROUP BY ALL),
series AS (
    SELECT {sql.SERIES}, if(status = 'ok', rmse, 0) AS rmse, if(status = 'ok', r2, 0) AS r2
    FROM (SELECT {sql.SERIES}, {sql.series_status_expr(sql.LATEST_MONTH)} AS status FROM dense GROUP BY {sql.SERIES})
    LEFT JOIN scored USING ({sql.SERIES}))
SELECT customer_id, pod_id, 'SARIMA' AS model_name, avg(rmse) AS rmse_avg, avg(r2) AS r2_avg,
    {sql.format_per_measure(_SCORE_COLUMNS_SQL)}
FROM series GROUP BY ALL"""


def history_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each request's history, then reload it from the snapshot without reading the source."""
    history_df = table(spark, data_dir, "predictive_input")
    snapshots = HistorySnapshots(spark, new_scratch_path(spark, "snapshots"))
    first_load_df = snapshots.load(history_df, lambda: history_df)
    return snapshots.load(first_load_df, lambda: history_df)


HISTORY_SNAPSHOT_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT row_seq, request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY pod_id, month_start, row_seq) AS sort_position,
    customer_id, pod_id, tariff_id, month_start, {sql.format_per_measure("{m}::DOUBLE AS {m}")}
FROM history"""


def upsert_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly history, upsert the exported corrections and return each row with its merge action."""
    monthly_table = ingest.get_monthly_table(spark, new_scratch_path(spark, "monthly"))
    monthly_table.replace(load_monthly_readings(spark, data_dir))
    return ingest.merge_corrections(
        monthly_table,
        table(spark, data_dir, "reading_exports"),
        ParquetStore.scratch(spark),
    )


_PARSE_NUMBER_SQL = (
    r"CASE WHEN regexp_full_match(text.{m}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
    "AND abs(TRY_CAST(text.{m} AS DOUBLE)) < 1e12 THEN TRY_CAST(text.{m} AS DOUBLE) END"
)

PARSED_EXPORTS_SQL = rf"""
SELECT unnamed_0 AS export_row,
    CASE WHEN regexp_full_match(reporting_month, '\d{{4}}-\d\d-\d\d') AND reporting_month >= '0001'
         THEN date_trunc('month', TRY_CAST(reporting_month AS DATE))::DATE END AS month_start,
    customer_id, pod_id, tariff_id, {sql.format_per_measure(_PARSE_NUMBER_SQL + " AS {m}")},
    (list_count([{sql.format_per_measure("text.{m}")}]) - list_count([{sql.format_per_measure(_PARSE_NUMBER_SQL)}]))::INT AS bad_values,
    CASE WHEN month_start IS NULL THEN 'bad_month' WHEN customer_id IS NULL OR pod_id IS NULL THEN 'missing_id'
         ELSE 'accepted' END AS outcome
FROM (SELECT unnamed_0, nullif(trim(COLUMNS(* EXCLUDE (unnamed_0)), ' '), '') FROM reading_exports) AS text"""

CORRECTED_READINGS_SQL = f"""
WITH {sql.SHARED_CTES},
corrections AS (
    FROM ({PARSED_EXPORTS_SQL}) WHERE outcome = 'accepted'
    QUALIFY export_row = max(export_row) OVER (PARTITION BY customer_id, pod_id, month_start))
SELECT customer_id, pod_id, month_start, {sql.format_per_measure("coalesce(corrections.{m}, monthly.{m}::DOUBLE) AS {m}")},
    CASE WHEN export_row IS NULL THEN 'kept' WHEN monthly.pod_id IS NULL THEN 'inserted'
         ELSE 'updated' END AS merge_action
FROM monthly FULL JOIN corrections USING (customer_id, pod_id, month_start)"""


def error_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sanitized error log from raw error events, enriched with error catalog details."""
    return ingest.log_error_events(
        ParquetStore(spark, data_dir), ParquetStore.scratch(spark)
    )


CLASSIFIED_ERRORS_SQL = """
SELECT raised.*, coalesce(error_code, 'E9999') AS error_code, coalesce(severity, 'critical') AS severity,
    coalesce(component, 'unknown') AS component, message_template
FROM (SELECT DISTINCT *, coalesce(error_type IN (SELECT error_type FROM error_catalog), false) AS known
      FROM error_events) AS raised
LEFT JOIN error_catalog ON error_catalog.error_type = if(known, raised.error_type, 'UnknownError')"""

ERROR_LOG_SQL = rf"""
SELECT error_id, task_id, error_type, known, error_code, severity, component,
    regexp_replace(
        if(len(pieces) > 0 AND list_count(pieces) = len(pieces), array_to_string(pieces, ''), message_template),
        '[^ -~]', '', 'g') AS message,
    regexp_replace(traceback, '[^ -~]', '', 'g') AS traceback
FROM (SELECT *, [
          if(len(token) = 1, token,
             [f.field_value FOR f IN error_context IF f.field_name = token[2:-2] AND f.field_value IS NOT NULL][1])
          FOR token IN regexp_extract_all(message_template, '(?s)\{{\w+\}}|.')] AS pieces
      FROM ({CLASSIFIED_ERRORS_SQL}))"""
