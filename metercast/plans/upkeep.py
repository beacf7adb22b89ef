"""Maintenance jobs for stored forecasts: quality checks, rerun upserts and refreshes for late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from metercast.names import POD_KEYS, SERIES_KEYS, Status
from metercast.operators.baselines import with_mean_level
from metercast.operators.diagnostics import build_error_records
from metercast.operators.evaluation import check_table_quality, get_latest_runs
from metercast.operators.readings import monthly_values
from metercast.operators.series import valued_series
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize
from metercast.sources.keyed_table import KeyedTable
from metercast.sources.schemas import POD_IDS, TABLES
from metercast.sources.stores import Store

_FORECAST_KEYS = (*POD_KEYS, "reporting_month")


def publish_archived_runs(source: Store, sink: Store) -> DataFrame:
    """Run quality checks on each request's latest archived run and return the verdicts.

    Passing runs are appended to ``published_forecasts``; failing runs are recorded in ``rejections``.
    """
    runs = materialize(get_latest_runs(source.read("forecast_archive")))
    verdicts = materialize(check_table_quality(runs, source.read("fold_scores")))
    is_valid = col("verdict") == Status.PASS
    sink.append(
        "published_forecasts",
        skew_aware_join(
            runs, verdicts.filter(is_valid), ["request_id"], _FORECAST_KEYS, "left_semi"
        ),
    )
    sink.append(
        "rejections", build_error_records(verdicts.filter(~is_valid), col("verdict"))
    )
    return verdicts


class CurrentForecasts:
    """A forecast table in which a request's rerun replaces all of its earlier rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            str(path),
            TABLES["forecast_archive"],
            ["request_id"],
            spread_by=_FORECAST_KEYS,
        )

    def apply(self, runs: DataFrame) -> None:
        """Upsert each request's latest run if it is newer than any stored one. Runs may arrive out of order."""
        existing = (
            self.table.read(near=runs)
            .groupBy("request_id")
            .agg(F.max("written_at").alias("held_since"))
        )
        incoming = skew_aware_join(
            get_latest_runs(runs), existing, ["request_id"], _FORECAST_KEYS, "left"
        )
        self.table.replace(
            incoming.filter(
                col("held_since").isNull() | (col("written_at") > col("held_since"))
            )
        )


def compute_pod_means(lines: DataFrame, pods: DataFrame) -> DataFrame:
    """Return the series for ``pods`` with their mean ``level``. Other pods are filtered out before aggregation."""
    pod_lines = skew_aware_join(lines, pods, POD_KEYS, ["reporting_month"], "left_semi")
    return with_mean_level(valued_series(monthly_values(pod_lines)))


class MeanForecasts:
    """An incrementally refreshed table of mean forecasts. Only pods with new billing lines are recomputed.

    ``loaded_until`` is the load-time watermark of the run that last wrote the row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        watermark_schema = {"loaded_until": "timestamp_ntz"}
        schema = {
            **POD_IDS,
            "measure_name": "string",
            "months": "int",
            "forecast": "double",
            **watermark_schema,
        }
        self.table = KeyedTable(
            spark, f"{folder}/forecasts", schema, SERIES_KEYS, bucket_by=POD_KEYS
        )
        self.progress = KeyedTable(
            spark, f"{folder}/progress", watermark_schema, ["loaded_until"], buckets=1
        )

    def refresh(self, lines: DataFrame) -> None:
        """Refresh the table from ``lines``, which must contain the full billing history to date."""
        watermark = self.progress.read().select(F.max("loaded_until")).scalar()
        new_lines = lines.filter(watermark.isNull() | (col("loaded_at") > watermark))
        changed_pods = materialize(
            new_lines.groupBy(*POD_KEYS).agg(F.max("loaded_at").alias("loaded_at"))
        )
        if changed_pods.isEmpty():
            return
        new_watermark = changed_pods.select(F.max("loaded_at").alias("loaded_until"))
        means = compute_pod_means(lines, changed_pods.select(*POD_KEYS))
        self.table.replace(
            means.withColumns(
                {"forecast": col("level"), "loaded_until": new_watermark.scalar()}
            )
        )
        # Commit the watermark last: if the run fails before this, the retry just recomputes the same pods.
        self.progress.replace(new_watermark)
