"""Base class for streaming jobs that read from a file source and upsert into a table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metercast.session import RECOMMENDED_SETTINGS, temporary_settings
from metercast.sources import files
from metercast.sources.keyed_table import KeyedTable
from metercast.sources.schemas import TABLES, Schema, to_ddl

_BACKLOG_BYTES_PER_PARTITION = 16 << 20

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STATE_SETTINGS = {
    _PROVIDER: RECOMMENDED_SETTINGS[_PROVIDER],
    # Share one memory budget across all state stores on an executor instead of allocating one per store.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams Parquet files from ``inbox`` and upserts the results into ``table`` under ``folder``.

    Spark also checkpoints offsets and aggregation state under ``folder``, and emits the full new value of
    every key updated in a micro-batch. Upserting those values is idempotent, so a job can be stopped at
    any point and restarted without losing or double-counting input.

    No job sets a watermark, because corrections must be applied however late they arrive. State therefore grows
    with the number of keys, so it is kept in RocksDB rather than on the heap, unless the session configures
    another state store provider.
    """

    source: ClassVar[str]
    schema: ClassVar[Schema]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = str(inbox)
        self.folder = str(folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation over the input stream."""

    def store(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of updated rows into the target table."""
        self.table.replace(batch_df)

    def _partitions_for_backlog(self) -> int:
        backlog_bytes = (
            files.size(self.spark, self.inbox)
            if files.exists(self.spark, self.inbox)
            else 0
        )
        return max(
            self.spark.sparkContext.defaultParallelism,
            backlog_bytes // _BACKLOG_BYTES_PER_PARTITION,
        )

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int = 1000,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``5 minutes``).

        Without an interval, the query processes all available files and then stops.

        The first run permanently fixes the number of state partitions at ``num_partitions``, and every micro-batch
        commits all of them regardless of input size. The default is one per core or one per 16 MB of backlog,
        whichever is greater.
        """
        reader = self.spark.readStream.schema(to_ddl(TABLES[self.source])).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.changes(reader.parquet(self.inbox))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(lambda batch_df, _: self.store(batch_df))
        )
        state_conf = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                num_partitions or self._partitions_for_backlog()
            )
        }
        # A streaming query copies the session config at startup.
        with temporary_settings(self.spark, state_conf | shuffle_conf):
            return writer.start()

    def catch_up(self, files_per_batch: int = 1000) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
