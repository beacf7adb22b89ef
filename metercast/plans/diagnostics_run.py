"""Explainability jobs for the same models that the tree forecast jobs use. No forecasts are published."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from metercast.names import MONTHS_PER_YEAR, POD_MONTH_KEYS, Method
from metercast.operators import series_diagnostics
from metercast.operators.deep_forest import DeepForest
from metercast.operators.measures import stack_measures
from metercast.operators.parted_diagnostics import PartedExplainer, PartedModels
from metercast.operators.pooled_boosting import PooledBoosting
from metercast.operators.pooled_diagnostics import Explainer
from metercast.operators.pooled_features import pooled_features
from metercast.operators.pooled_models import (
    PooledForest,
    PooledSettings,
    train_models,
    trainable_measures,
    tree_model_of,
)
from metercast.operators.screening import is_accepted, observed_request_series
from metercast.operators.series_trees import forecast_trees
from metercast.operators.shared_models import SharedModels, model_table
from metercast.operators.splits import split_pooled
from metercast.plans.forecast_run import (
    RunOptions,
    Submissions,
    runnable_requests,
    with_tree_settings,
)
from metercast.plans.publishing import Publisher
from metercast.session import run_concurrently, materialize_wide, temporary_settings
from metercast.sources.model_store import ModelStore
from metercast.sources.schemas import TABLES
from metercast.sources.stores import Store, create_empty_df

# Spark sizes Arrow batches by their input, but each output row includes all of a model's nodes, so keep them small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}


def _append_all(sink: Store, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        sink.spark, lambda name: sink.append(name, tables[name]), list(tables)
    )


def _build_rows_to_explain(
    test: DataFrame, columns: Sequence[str], settings: Sequence[PooledSettings]
) -> DataFrame:
    """Expand each test row into one row per method and non-null measure."""
    vectors = test.withColumn("features", array(*columns))
    rows = stack_measures(
        vectors, [*POD_MONTH_KEYS, "features"], lambda measure: {"actual": col(measure)}
    )
    method_col = explode(lit([config.method for config in settings]))
    return rows.filter(col("actual").isNotNull()).withColumn("method", method_col)


def explain_models(models: DataFrame, rows: DataFrame, sink: Store) -> DataFrame:
    """Explain pooled ``models`` on ``rows``, write the diagnostics and return the per-row feature contributions.

    Each row needs ``method``, ``measure_name``, the pod and month keys, ``actual`` and its model's ``features``.
    Appends to ``pooled_contributions``, ``pooled_importances``, ``pooled_dependence`` and ``pooled_row_curves``.
    """
    explainer = Explainer.of(SharedModels.of(models), rows, POD_MONTH_KEYS)
    contributions = materialize_wide(explainer.contributions())
    grids = explainer.grids()
    outputs = {
        "pooled_contributions": contributions,
        "pooled_importances": explainer.importances(contributions),
        "pooled_dependence": explainer.partial_dependence(grids),
        "pooled_row_curves": explainer.individual_curves(grids),
    }
    _append_all(sink, outputs)
    return contributions.select(*TABLES["pooled_contributions"])


def explain_pooled_forecasts(
    lines: DataFrame,
    sink: Store,
    settings: Sequence[PooledSettings] = (PooledForest(), PooledBoosting()),
    horizon_months: int = MONTHS_PER_YEAR,
    horizon_start: date | None = None,
    saved_models: ModelStore | None = None,
) -> DataFrame:
    """Train or load the pooled job's models for each entry in ``settings`` and explain them on the test set.

    The models are also appended to ``pooled_models``. Each method may appear at most once in ``settings``.
    """
    spark = lines.sparkSession
    features = pooled_features(lines, horizon_months, horizon_start)
    split = split_pooled(features.labelled)
    train, test = (
        split.filter(col("split") == split_name) for split_name in ("train", "test")
    )
    measures = trainable_measures(features, split)
    get_models = saved_models.load_or_train if saved_models else train_models
    by_method = run_concurrently(
        spark,
        lambda config: get_models(train, features.columns, measures, config),
        settings,
    )
    fitted = {
        (config.method, name): by_measure[name]
        for config, by_measure in zip(settings, by_method)
        for name in measures
    }
    exported = run_concurrently(
        spark, lambda model: tree_model_of(spark, model), list(fitted.values())
    )
    sink.append(
        "pooled_models",
        models := model_table(spark, dict(zip(fitted, exported)), features.columns),
    )
    return explain_models(
        models, _build_rows_to_explain(test, features.columns, settings), sink
    )


def explain_deep_forests(
    lines: DataFrame,
    sink: Store,
    settings: DeepForest,
    horizon_months: int = MONTHS_PER_YEAR,
    horizon_start: date | None = None,
    saved_models: ModelStore | None = None,
    shuffles: int = 1,
) -> DataFrame:
    """Train or load the pooled job's forests of any size and explain them on the test set, keeping them partitioned.

    Appends to ``pooled_importances`` (also returned), ``pooled_dependence`` and ``pooled_row_curves``. Each
    feature is permuted ``shuffles`` times. SHAP contributions are not computed, so ``mean_abs_shap`` is null.
    """
    spark = lines.sparkSession
    features = pooled_features(lines, horizon_months, horizon_start)
    split = split_pooled(features.labelled)
    train, test = (
        split.filter(col("split") == split_name) for split_name in ("train", "test")
    )
    measures = trainable_measures(features, split)
    get_models = saved_models.load_or_train if saved_models else train_models
    table_names = "pooled_importances", "pooled_dependence", "pooled_row_curves"
    outputs = {name: create_empty_df(spark, TABLES[name]) for name in table_names}
    if measures:
        models = PartedModels.of(
            spark,
            get_models(train, features.columns, measures, settings),
            features.columns,
        )
        explainer = PartedExplainer.of(
            models,
            _build_rows_to_explain(test, features.columns, [settings]),
            POD_MONTH_KEYS,
        )
        importances = explainer.importances(shuffles).withColumn(
            "mean_abs_shap", lit(None).cast("double")
        )
        grids = explainer.grids()
        outputs = {
            "pooled_importances": materialize_wide(importances),
            "pooled_dependence": explainer.partial_dependence(grids),
            "pooled_row_curves": explainer.individual_curves(grids),
        }
    _append_all(sink, outputs)
    return outputs["pooled_importances"].select(*TABLES["pooled_importances"])


def explain_series_forecasts(
    source: Store, sink: Store, options: RunOptions = RunOptions()
) -> DataFrame:
    """Fit per-series models for the selected tree tasks, as a forecast run does, and explain each model.

    Appends to ``series_models``, ``series_importances`` (also returned), ``series_contributions`` and
    ``series_row_curves``. All values are on the deseasonalized scale and computed on each model's training rows.
    """
    options, submissions = options.only(Method.TREE_FAMILY), Submissions.read(
        source, options.task_ids
    )
    history = submissions.delivered_history(source)
    requests = runnable_requests(submissions.checked(history, options, Publisher(sink)))
    series = observed_request_series(
        history, with_tree_settings(requests, options.methods)
    ).filter(is_accepted())
    with temporary_settings(source.spark, _SMALL_ARROW_BATCH_CONF):
        explained = materialize_wide(
            series_diagnostics.explain_series(forecast_trees(series, keep_models=True))
        )
    outputs = {
        "series_models": explained,
        "series_importances": series_diagnostics.feature_reports(explained),
        "series_contributions": series_diagnostics.row_contributions(explained),
        "series_row_curves": series_diagnostics.row_curves(explained),
    }
    _append_all(sink, outputs)
    return outputs["series_importances"].select(*TABLES["series_importances"])
