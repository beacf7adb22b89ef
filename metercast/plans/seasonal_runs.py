"""Jobs for the seasonal naive model, SARIMA(0,0,0)(0,1,0,12). They run entirely in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, lit

from metercast.functions.numbers import is_nonzero
from metercast.names import (
    HORIZON_COLUMNS,
    MONTHS_PER_YEAR,
    POD_KEYS,
    REQUEST_POD_KEYS,
    REQUEST_SERIES_KEYS,
    SERIES_KEYS,
)
from metercast.operators.baselines import seasonal_naive_forecast, score_seasonal_naive
from metercast.operators.diagnostics import build_error_records
from metercast.operators.evaluation import pivot_metrics
from metercast.operators.readings import monthly_values
from metercast.operators.requests import (
    filter_selected_measures,
    get_selected_readings,
    resolve_selections,
    with_horizon,
)
from metercast.operators.screening import (
    dense_request_series,
    is_accepted,
    screen_series,
)
from metercast.operators.series import dense_series, pivot_forecasts, with_horizon_after
from metercast.plans.publishing import Publisher
from metercast.session import materialize
from metercast.sources.stores import Store

MODEL_NAME = "SARIMA"


def _build_billed_series(source: Store, horizon_months: int) -> DataFrame:
    lines = source.read("actual_data")
    return screen_series(
        with_horizon_after(dense_series(monthly_values(lines)), lines, horizon_months)
    )


def forecast_all_pods(
    source: Store, sink: Store, horizon_months: int = MONTHS_PER_YEAR
) -> None:
    """Forecast every pod from its billing lines and append to ``pod_forecasts``, unless all forecasts are 0.

    Series that cannot be forecast are appended to ``rejections`` with the rejection reason.
    """
    forecasted = seasonal_naive_forecast(_build_billed_series(source, horizon_months))
    series = materialize(
        forecasted.select(*SERIES_KEYS, "status", "horizon_start", "forecasts")
    )
    if not series.filter(exists("forecasts", is_nonzero)).isEmpty():
        sink.append("pod_forecasts", pivot_forecasts(series))
    sink.append(
        "rejections", build_error_records(series.filter(~is_accepted()), col("status"))
    )


def score_all_pods(
    source: Store, sink: Store, scored_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Score the model on each pod's latest months and append to ``pod_metrics``, unless all scores are 0 or null."""
    scored = score_seasonal_naive(
        _build_billed_series(source, scored_months)
    ).withColumn("model_name", lit(MODEL_NAME))
    keys = [*POD_KEYS, "model_name"]
    metrics = materialize(pivot_metrics(scored, keys))
    if not metrics.filter(
        exists(array(*metrics.drop(*keys).columns), is_nonzero)
    ).isEmpty():
        sink.append("pod_metrics", metrics)
    return metrics


def forecast_selections(source: Store) -> DataFrame:
    """Return forecasts for the customers and measures selected by each request. Other measures are null."""
    selections = resolve_selections(
        with_horizon(source.read("forecast_requests")), HORIZON_COLUMNS
    )
    readings = get_selected_readings(
        source.read("actual_data"), selections, monthly_values
    )
    history = readings.filter(col("month_start") < col("horizon_start"))
    series = filter_selected_measures(
        dense_series(history, [*REQUEST_POD_KEYS, *HORIZON_COLUMNS, "measure_names"])
    )
    return pivot_forecasts(
        seasonal_naive_forecast(screen_series(series)), REQUEST_POD_KEYS
    )


def forecast_unfinished_requests(source: Store, sink: Store) -> None:
    """Forecast every request not yet marked as finished in the sink, regardless of its requested method.

    The job is safe to interrupt and restart at any point.
    """
    publisher = Publisher(sink, resume=True)
    requests = with_horizon(source.read("forecast_requests")).select(
        "request_id", *HORIZON_COLUMNS
    )
    requests = materialize(publisher.pending(requests))
    scored = score_seasonal_naive(
        seasonal_naive_forecast(
            dense_request_series(source.read("predictive_input"), requests)
        )
    )
    series = materialize(
        scored.select(*REQUEST_SERIES_KEYS, "horizon_start", "forecasts", "rmse", "r2")
    )
    if not series.isEmpty():
        labels = {"task_id": lit(None).cast("bigint"), "model_name": lit(MODEL_NAME)}
        publisher.finish(
            publisher.publish(series.withColumns(labels), needs_scores=False)
        )


def finished_requests(sink: Store) -> DataFrame:
    """Return the published flag, output row counts and total kWh for each finished request."""
    summary = sink.read_written("finished_requests").join(
        Publisher(sink).written_rows(), "request_id", "left"
    )
    return summary.fillna(0).select(
        "request_id", "published", "forecast_rows", "metric_rows", "total_kwh"
    )
