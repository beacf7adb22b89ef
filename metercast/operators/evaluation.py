"""Forecast evaluation: accuracy against actuals, fold score summaries, and the pre-publish quality gate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    exists,
    min_by,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from metercast.functions.arrays import array_mean
from metercast.functions.naming import alias_columns
from metercast.functions.numbers import snap_to_zero, finite_or_null, is_nonzero
from metercast.functions.scores import (
    METRIC_NAMES,
    aggregate_metrics,
    is_flat,
    coefficient_of_variation,
)
from metercast.names import (
    MEASURES,
    POD_KEYS,
    POD_MONTH_KEYS,
    REQUEST_POD_KEYS,
    REQUEST_SERIES_KEYS,
    Status,
)
from metercast.operators.measures import (
    stack_measures,
    unpivot_measures,
    pick_measure_value,
)
from metercast.operators.readings import monthly_sums, with_month_start
from metercast.operators.skew import prefilter_by_keys, skew_aware_join
from metercast.session import materialize

PUBLISHED_SCORES = ("rmse", "r2")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_latest_runs(archive: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each request's latest run."""
    latest = materialize(
        archive.groupBy("request_id").agg(F.max("written_at").alias("written_at"))
    )
    return skew_aware_join(
        archive.distinct(),
        latest,
        ["request_id", "written_at"],
        [*POD_KEYS, "reporting_month"],
        "left_semi",
    )


def compute_forecast_variation(forecasts: DataFrame) -> DataFrame:
    """Compute the mean and dispersion of each series' forecasts, and flag flat forecasts."""
    values = unpivot_measures(forecasts, REQUEST_POD_KEYS).filter(
        col("kwh").isNotNull()
    )
    stats = values.groupBy(*REQUEST_SERIES_KEYS).agg(
        count("*").cast("int").alias("months"),
        snap_to_zero(F.sum("kwh").cast("double") / count("*")).alias("mean_kwh"),
        snap_to_zero(stddev_samp("kwh")).alias("std_kwh"),
    )
    mean, std = col("mean_kwh"), col("std_kwh")
    return stats.withColumns(
        {
            "variation": coefficient_of_variation(mean, std),
            "is_flat": is_flat(mean, std),
        }
    )


def get_actuals_for_forecasts(
    forecasts: DataFrame, billing_lines: DataFrame
) -> DataFrame:
    """Return exact monthly sums for only the pod months that have a forecast."""
    forecast_keys = with_month_start(forecasts).select(*POD_MONTH_KEYS)
    # Most billing lines have no forecast, so filter them out before the shuffle.
    candidates = prefilter_by_keys(with_month_start(billing_lines), forecast_keys)
    return skew_aware_join(
        monthly_sums(candidates), forecast_keys, POD_MONTH_KEYS, how="left_semi"
    )


def join_actuals(forecasts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return one row per forecast value whose month has been billed, with ``forecast_kwh`` and ``actual_kwh``."""
    actuals = monthly.select(
        *POD_MONTH_KEYS,
        *alias_columns({measure: col(measure) for measure in MEASURES}, "billed_"),
    )
    pairs = stack_measures(
        skew_aware_join(
            with_month_start(forecasts), actuals, POD_MONTH_KEYS, ["request_id"]
        ),
        [*REQUEST_POD_KEYS, "reporting_month", "month_start"],
        lambda measure: {
            "forecast_kwh": col(measure),
            "actual_kwh": col(f"billed_{measure}"),
        },
    )
    return pairs.dropna(subset=["forecast_kwh", "actual_kwh"])


def score_against_baseline(pairs: DataFrame) -> DataFrame:
    """Compute each series' metrics, plus ``baseline_`` metrics for predicting the mean of its actuals."""
    actual = col("actual_kwh").cast("double")
    # A run has at most one row per series and date, so the date range bounds the window partition size.
    with_mean = pairs.withColumn(
        "mean_actual", avg(actual).over(Window.partitionBy(*REQUEST_SERIES_KEYS))
    )
    return with_mean.groupBy(*REQUEST_SERIES_KEYS).agg(
        count("*").alias("pairs"),
        *alias_columns(aggregate_metrics(actual, col("forecast_kwh").cast("double"))),
        *alias_columns(aggregate_metrics(actual, col("mean_actual")), "baseline_"),
    )


def rank_methods(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate errors per method and measure, and rank the methods by error relative to billed energy (WAPE)."""
    abs_error = F.abs(col("forecast_kwh") - col("actual_kwh"))
    per_request = pairs.groupBy("request_id", "measure_name").agg(
        count("*").alias("pairs"),
        F.sum(abs_error).alias("missed"),
        F.sum(F.pow(abs_error, 2)).alias("squared"),
        F.sum(F.abs("actual_kwh")).alias("billed"),
    )

    def sum_in_hundredths(column_name: str) -> Column:
        # Integers convert to floats exactly, so equal ratios compare equal and share a rank.
        return (F.sum(column_name).cast("decimal(34,2)") * 100).cast("double")

    totals = (
        per_request.join(requests.select("request_id", "method").dropna(), "request_id")
        .groupBy("method", "measure_name")
        .agg(
            count("*").alias("requests"),
            F.sum("pairs").alias("pairs"),
            (F.sum("missed").cast("double") / F.sum("pairs")).alias("mae"),
            sqrt(F.sum("squared") / F.sum("pairs")).alias("rmse"),
            try_divide(sum_in_hundredths("missed"), sum_in_hundredths("billed")).alias(
                "relative_error"
            ),
        )
    )
    rank = F.rank().over(
        Window.partitionBy("measure_name").orderBy(asc_nulls_last("relative_error"))
    )
    return totals.withColumn(
        "method_rank", when(col("relative_error").isNotNull(), rank)
    )


def pivot_metrics(
    scores: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot scores into the accuracy table: per key, the averages and each measure's ``rmse_`` and ``r2_`` columns."""
    columns = {
        f"{metric}_{measure}": pick_measure_value(measure, metric)
        for measure in measures
        for metric in PUBLISHED_SCORES
    }
    averages = {
        f"{metric}_avg": snap_to_zero(
            array_mean(
                array_compact(array(*[f"{metric}_{measure}" for measure in measures]))
            )
        )
        for metric in PUBLISHED_SCORES
    }
    cleaned = scores.withColumns(
        {metric: snap_to_zero(col(metric)) for metric in PUBLISHED_SCORES}
    )
    return (
        cleaned.groupBy(*keys)
        .agg(*alias_columns(columns))
        .select(*keys, *alias_columns(averages), *columns)
    )


def with_model_name(pods: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the method name of each row's request as ``model_name``, or null if there is no match."""
    model_names = requests.select("request_id", col("method_name").alias("model_name"))
    return skew_aware_join(pods, model_names, ["request_id"], POD_KEYS, "left")


def nullify_non_finite_scores(folds: DataFrame) -> DataFrame:
    """Replace NaN and infinite fold scores with null."""
    return folds.withColumns(
        {metric: finite_or_null(col(metric)) for metric in METRIC_NAMES}
    )


def deduplicate_folds(folds: DataFrame) -> DataFrame:
    """Deduplicate the scores of each series and fold, after replacing non-finite values with null."""
    return (
        nullify_non_finite_scores(folds)
        .select(*REQUEST_SERIES_KEYS, "fold_no", *METRIC_NAMES)
        .distinct()
    )


def get_first_fold_scores(
    folds: DataFrame, measures: Sequence[str], metrics: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Return each metric's first finite value in fold order, for each series of the given measures."""
    first_scores = {
        metric: min_by(metric, when(col(metric).isNotNull(), col("fold_no")))
        for metric in metrics
    }
    scored = (
        nullify_non_finite_scores(folds)
        .filter(col("measure_name").isin(*measures))
        .dropna("all", subset=list(metrics))
    )
    return scored.groupBy(*REQUEST_SERIES_KEYS).agg(*alias_columns(first_scores))


def average_fold_scores(folds: DataFrame) -> DataFrame:
    """Average each metric over the folds of a series. The result is null if any fold lacks a finite value."""
    means = {
        metric: when(count(metric) == count("*"), snap_to_zero(avg(metric)))
        for metric in METRIC_NAMES
    }
    return (
        deduplicate_folds(folds)
        .groupBy(*REQUEST_SERIES_KEYS)
        .agg(count("*").cast("int").alias("folds"), *alias_columns(means))
    )


def compute_score_quantiles(folds: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate ``QUANTILES`` per measure and metric using mergeable sketches, with rank error at most 1/accuracy."""
    scores = (
        deduplicate_folds(folds)
        .unpivot("measure_name", list(METRIC_NAMES), "metric", "score")
        .dropna()
    )
    quantiles = percentile_approx("score", list(QUANTILES.values()), accuracy)
    return scores.groupBy("measure_name", "metric").agg(
        count("*").alias("scores"),
        *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def has_nonzero_score() -> Column:
    """Return an aggregate expression that is true if any RMSE or R2 is a non-zero number."""
    return bool_or(is_nonzero(col("rmse")) | is_nonzero(col("r2")))


def with_quality_verdict(quality_flags: DataFrame) -> DataFrame:
    """Add the quality gate's ``verdict``: results pass only with a non-zero forecast and a non-zero score."""
    verdict = (
        when(~col("has_forecast"), Status.ZERO_FORECAST)
        .when(~col("has_metrics"), Status.ZERO_METRICS)
        .otherwise(Status.PASS)
    )
    return quality_flags.fillna(False, ["has_forecast", "has_metrics"]).withColumn(
        "verdict", verdict
    )


def check_series_quality(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the quality gate to series forecasts and scores, grouped by ``keys``."""
    has_forecast = bool_or(exists("forecasts", is_nonzero))
    return with_quality_verdict(
        results.groupBy(*keys).agg(
            *alias_columns(
                {"has_forecast": has_forecast, "has_metrics": has_nonzero_score()}
            )
        )
    )


def check_table_quality(forecasts: DataFrame, scores: DataFrame) -> DataFrame:
    """Apply the quality gate to each request, given wide-format forecasts and long-format scores."""
    has_forecast = bool_or(exists(array(*MEASURES), is_nonzero))
    forecast_flags = forecasts.groupBy("request_id").agg(
        has_forecast.alias("has_forecast")
    )
    metric_flags = scores.groupBy("request_id").agg(
        has_nonzero_score().alias("has_metrics")
    )
    return with_quality_verdict(forecast_flags.join(metric_flags, "request_id", "left"))
