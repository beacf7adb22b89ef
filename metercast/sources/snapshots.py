"""Snapshot cache for request histories, so that each is read from the source only once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from metercast.operators.measures import cast_measures_to_double
from metercast.operators.readings import with_month_start
from metercast.operators.skew import skew_aware_join, with_distributed_row_number
from metercast.session import materialize
from metercast.sources.keyed_table import BUCKET_BYTES, KeyedTable
from metercast.sources.schemas import POD_IDS, measure_schema

SNAPSHOT_SCHEMA = {
    "row_seq": "bigint",
    "request_id": "bigint",
    "sort_position": "bigint",
    **POD_IDS,
    "tariff_id": "string",
    "month_start": "date",
    **measure_schema("double"),
}
_ROW_ORDER = ("pod_id", "month_start", "row_seq")


def _filter_by_requests(history_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    return skew_aware_join(
        history_df, requests_df, ["request_id"], ["row_seq"], "left_semi"
    )


class HistorySnapshots:
    """Caches cleaned histories under ``path``, keyed by request. Partially written snapshots are treated as missing."""

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self.table = KeyedTable(
            spark,
            str(path),
            SNAPSHOT_SCHEMA,
            ["request_id"],
            spread_by=["row_seq"],
            bucket_bytes=bucket_bytes,
        )

    def load(
        self, requests_df: DataFrame, read_source: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return each request's history, with ``sort_position`` numbering its rows by pod, month and arrival order.

        ``read_source`` is called only if at least one request has no snapshot yet.
        """
        request_ids_df = materialize(requests_df.select("request_id").distinct())
        cached_ids_df = (
            self.table.read(near=request_ids_df).select("request_id").distinct()
        )
        missing_ids_df = materialize(
            request_ids_df.join(cached_ids_df, "request_id", "left_anti")
        )
        if not missing_ids_df.isEmpty():
            history_df = cast_measures_to_double(
                with_month_start(_filter_by_requests(read_source(), missing_ids_df))
            ).drop("reporting_month")
            self.table.replace(
                with_distributed_row_number(
                    history_df, ["request_id"], _ROW_ORDER, "sort_position"
                )
            )
        return _filter_by_requests(
            self.table.read(near=request_ids_df), request_ids_df
        ).select(*SNAPSHOT_SCHEMA)
