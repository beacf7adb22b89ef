"""Run quality checks on forecast series and publish each request's forecasts and metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from metercast.functions.numbers import sum_columns
from metercast.names import MEASURES, POD_KEYS, REQUEST_POD_KEYS, Status
from metercast.operators.evaluation import check_series_quality, pivot_metrics
from metercast.operators.series import pivot_forecasts
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize
from metercast.sources.stores import Store


def summarize_by_request(forecasts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return ``forecast_rows``, exact decimal ``total_kwh`` and ``metric_rows`` for each request with forecasts."""
    total = F.sum(
        sum_columns(col(measure).try_cast("decimal(28,2)") for measure in MEASURES)
    )
    summary = forecasts.groupBy("request_id").agg(
        count("*").alias("forecast_rows"), total.alias("total_kwh")
    )
    return summary.join(
        metrics.groupBy("request_id").agg(count("*").alias("metric_rows")),
        "request_id",
        "left",
    )


@dataclass(frozen=True)
class Publisher:
    """Appends a run's results to ``sink`` and marks its requests as finished in the final step.

    Unless the sink is a batch, an interrupted run may leave partial writes. With ``resume``,
    finished requests are skipped and only missing rows are appended. Forecasts are
    deterministic, so the final tables match those of an uninterrupted run.
    """

    sink: Store
    resume: bool = False

    def pending(self, requests: DataFrame) -> DataFrame:
        """Return the requests to process, excluding finished ones when resuming."""
        if not self.resume:
            return requests
        return requests.join(
            self.sink.read_written("finished_requests"), "request_id", "left_anti"
        )

    def append(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows to a table. When resuming, skip rows whose ``keys`` already exist in it."""
        if self.resume and self.sink.exists(table):
            existing_keys = self.sink.read(table).select(struct(*keys).alias("written"))
            df = materialize(
                df.join(existing_keys, struct(*keys) == col("written"), "left_anti")
            )
            if df.isEmpty():
                return
        self.sink.append(table, df)

    def publish(self, series: DataFrame, needs_scores: bool = True) -> DataFrame:
        """Write forecasts, then metrics, for requests that pass the quality checks; return every request's ``verdict``.

        ``series`` should be materialized so that both tables come from the same model fits. If
        ``needs_scores`` is false, any request with a non-zero forecast is published.
        """
        verdicts = materialize(check_series_quality(series, ["request_id"]))
        should_publish = (
            col("verdict") == Status.PASS if needs_scores else col("has_forecast")
        )
        verdicts = verdicts.select(
            "request_id", "verdict", should_publish.alias("published")
        )
        valid_series = skew_aware_join(
            series, verdicts.filter("published"), ["request_id"], POD_KEYS, "left_semi"
        )
        self.append(
            "forecasts",
            pivot_forecasts(valid_series, REQUEST_POD_KEYS),
            [*REQUEST_POD_KEYS, "month_start"],
        )
        self.append(
            "metrics",
            pivot_metrics(valid_series, ["task_id", *REQUEST_POD_KEYS, "model_name"]),
            REQUEST_POD_KEYS,
        )
        return verdicts

    def finish(self, verdicts: DataFrame) -> None:
        """Mark these requests as finished, meaning all of their output has been written."""
        self.append("finished_requests", verdicts, ["request_id"])

    def written_rows(self) -> DataFrame:
        """Return ``forecast_rows``, ``total_kwh`` and ``metric_rows`` for each request with forecasts in the sink."""
        summary = summarize_by_request(
            self.sink.read_written("forecasts"), self.sink.read_written("metrics")
        )
        return summary.withColumn("total_kwh", col("total_kwh").cast("double"))
