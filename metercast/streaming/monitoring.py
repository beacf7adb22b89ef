"""Streaming jobs that monitor the forecasting service's task queue, accuracy and errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, timestamp_add

from metercast.names import POD_KEYS, POD_MONTH_KEYS, REQUEST_SERIES_KEYS, Status
from metercast.operators.diagnostics import classify_errors
from metercast.operators.evaluation import get_latest_runs, join_actuals
from metercast.operators.readings import monthly_sums, with_month_start
from metercast.operators.requests import (
    get_earliest_submissions,
    missing_input_reason,
    with_history_flag,
    with_method,
)
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize
from metercast.sources.keyed_table import KeyedTable
from metercast.sources.schemas import REQUEST_POD_IDS
from metercast.sources.stores import Store
from metercast.streaming.base import StreamJob

_TOTALS = {"forecast_kwh": "decimal(24,2)", "actual_kwh": "decimal(24,2)"}
_PAIR = {
    **REQUEST_POD_IDS,
    "measure_name": "string",
    "reporting_month": "date",
    "month_start": "date",
    **_TOTALS,
}
_PAIR_KEY = (*REQUEST_SERIES_KEYS, "reporting_month", "month_start")
_ERROR_GROUP = {
    "hour_start": "timestamp_ntz",
    "severity": "string",
    "component": "string",
}
_ERROR = {"error_id": "bigint", "raised_at": "timestamp_ntz", **_ERROR_GROUP}


class TaskIntakeStream(StreamJob):
    """Maintains a queue of submitted tasks and flags those that are ready to run.

    Requests and histories are read from ``source_store`` once, when the job is created.
    """

    source = "forecast_tasks"
    schema = {
        "task_id": "bigint",
        "request_id": "bigint",
        "submissions": "bigint",
        "outcome": "string",
    }
    keys = ("task_id",)

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, source_store: Store
    ):
        super().__init__(spark, inbox, folder)
        requests_df = with_method(
            source_store.read("forecast_requests"),
            source_store.read("forecast_methods"),
        ).select("request_id")
        self.requests = materialize(
            with_history_flag(requests_df, source_store.read("predictive_input"))
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_earliest_submissions(stream_df, self.requests)

    def store(self, batch_df: DataFrame) -> None:
        tasks_df = skew_aware_join(
            materialize(batch_df), self.requests, ["request_id"], ["task_id"], "left"
        )
        self.table.replace(
            tasks_df.withColumn(
                "outcome", missing_input_reason().otherwise(Status.READY)
            )
        )


class ForecastErrorsStream(StreamJob):
    """Compares each request's latest archived run with incoming billing records.

    Errors are computed on monthly sums. When a late record changes a sum, the affected forecast/actual
    pairs are upserted and their aggregates are recomputed.
    """

    source = "actual_data"
    schema = {
        "request_id": "bigint",
        "month_start": "date",
        "measure_name": "string",
        "pairs": "bigint",
        **_TOTALS,
        "mae": "double",
    }
    keys = ("request_id", "month_start", "measure_name")

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, source_store: Store
    ):
        super().__init__(spark, inbox, folder)
        self.forecasts = materialize(
            get_latest_runs(source_store.read("forecast_archive"))
        )
        self.pairs = KeyedTable(
            spark, f"{folder}/pairs", _PAIR, _PAIR_KEY, bucket_by=self.keys
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Keep state only for pod-months that have a forecast.
        forecast_keys_df = with_month_start(self.forecasts).select(*POD_MONTH_KEYS)
        return monthly_sums(
            skew_aware_join(
                with_month_start(stream_df),
                forecast_keys_df,
                POD_MONTH_KEYS,
                ["loaded_at"],
                "left_semi",
            )
        )

    def store(self, batch_df: DataFrame) -> None:
        # Materialize first: Spark commits state only if the whole batch is read, which a join with no forecasts skips.
        updated_pairs_df = self.pairs.replace(
            join_actuals(self.forecasts, materialize(batch_df))
        )
        affected_keys_df = updated_pairs_df.select(*self.keys).distinct()
        total_abs_error = F.sum(F.abs(col("forecast_kwh") - col("actual_kwh"))).cast(
            "double"
        )
        self.table.replace(
            skew_aware_join(
                self.pairs.read(near=updated_pairs_df),
                affected_keys_df,
                self.keys,
                POD_KEYS,
                "left_semi",
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("pairs"),
                *[F.sum(column).alias(column) for column in _TOTALS],
                (total_abs_error / count("*")).alias("mae"),
            )
        )


class ErrorCountsStream(StreamJob):
    """Counts errors per clock hour, severity and component, deduplicating redelivered events."""

    source = "error_events"
    schema = {
        **_ERROR_GROUP,
        "errors": "bigint",
        "first_raised_at": "timestamp_ntz",
        "last_raised_at": "timestamp_ntz",
    }
    keys = tuple(_ERROR_GROUP)

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, source_store: Store
    ):
        super().__init__(spark, inbox, folder)
        self.catalog = source_store.read("error_catalog")
        hour_key = ["hour_start"]
        self.events = KeyedTable(
            spark,
            f"{folder}/events",
            _ERROR,
            [*hour_key, "error_id"],
            bucket_by=hour_key,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Unlike streaming deduplication, partial aggregation collapses bursts of duplicates before the shuffle.
        return stream_df.groupBy("error_id", "raised_at", "error_type").count()

    def store(self, batch_df: DataFrame) -> None:
        # Build the hour from midnight, because date_trunc would convert through the session time zone.
        midnight = col("raised_at").cast("date").cast("timestamp_ntz")
        events_df = materialize(batch_df).withColumn(
            "hour_start", timestamp_add("HOUR", hour("raised_at"), midnight)
        )
        upserted_df = self.events.replace(
            classify_errors(events_df, self.catalog, ["error_id"])
        )
        affected_hours_df = upserted_df.select("hour_start").distinct()
        self.table.replace(
            skew_aware_join(
                self.events.read(near=upserted_df),
                affected_hours_df,
                ["hour_start"],
                ["error_id"],
                "left_semi",
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("errors"),
                F.min("raised_at").alias("first_raised_at"),
                F.max("raised_at").alias("last_raised_at"),
            )
        )
