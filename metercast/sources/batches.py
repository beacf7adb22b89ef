"""Stores that support atomic, idempotent appends across multiple tables.

A batch is first written to a staging area hidden from readers, with a unique ``row_no`` on every row. Staging is
at-least-once, since task retries can write duplicates. The commit deduplicates on ``row_no``, validates the row count
and publishes all tables atomically. It also records the batch ID, so republishing a batch is a no-op.
"""

import json
import re
import uuid
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    reflect,
    xxhash64,
)

from metercast.session import materialize
from metercast.sources import files
from metercast.sources.schemas import TABLES, to_ddl
from metercast.sources.stores import (
    JdbcStore,
    ParquetStore,
    Store,
    conform_to_schema,
    create_empty_df,
)

BATCH_ID = "[A-Za-z0-9_-]{1,64}"


class StagedWrite(NamedTuple):
    """A staged append: the target ``table``, the expected number of ``rows`` and a unique staging ``name``."""

    table: str
    rows: int
    name: str

    def check(self, staged_count: int) -> None:
        """Raise :class:`IncompleteBatchError` if the staged row count differs from the expected count."""
        if staged_count != self.rows:
            raise IncompleteBatchError(
                f"{staged_count} of the {self.rows} rows for {self.table} were staged"
            )


class IncompleteBatchError(RuntimeError):
    """Raised when rows are missing from staging. Nothing is published."""


class BatchStore(Store):
    """Base class for stores that commit batches atomically."""

    @contextmanager
    def batch(self, batch_id: str | int) -> Iterator[Store]:
        """Yield a sink that stages appends and commits them to this store if the block exits without an error."""
        if not re.fullmatch(BATCH_ID, batch_id := str(batch_id)):
            raise ValueError(f"A batch id must match {BATCH_ID}")
        pending = _PendingBatch(self, self.is_committed(batch_id))
        try:
            yield pending
            if not pending.is_repeat:
                self._commit(batch_id, pending.writes)
        finally:
            self._release(pending.writes)

    def publish(self, batch_id: str | int, tables: Mapping[str, DataFrame]) -> None:
        """Append to all ``tables`` in a single commit, unless the batch is already committed."""
        with self.batch(batch_id) as sink:
            for table, df in tables.items():
                sink.append(table, df)

    @abstractmethod
    def is_committed(self, batch_id: str) -> bool:
        """Return whether the batch is committed and visible to readers."""

    @abstractmethod
    def stage(self, write: StagedWrite, df: DataFrame) -> None:
        """Append ``df``, which must include a ``row_no`` column, to the staging area for ``write``."""

    @abstractmethod
    def _commit(self, batch_id: str, writes: Sequence[StagedWrite]) -> None:
        """Deduplicate the staged rows and publish all writes atomically."""

    def _release(self, writes: Sequence[StagedWrite]) -> None:
        """Clean up temporary staging resources."""


class _PendingBatch(Store):
    """An open batch that reads committed data from its destination and stages appends."""

    def __init__(self, destination: BatchStore, is_repeat: bool):
        super().__init__(destination.spark)
        self.destination = destination
        self.is_repeat = is_repeat
        self.writes: list[StagedWrite] = []

    def exists(self, table: str) -> bool:
        return self.destination.exists(table)

    def _load(self, table: str) -> DataFrame:
        return self.destination.read(table)

    def _save(self, table: str, df: DataFrame) -> None:
        if not self.is_repeat:
            # Checkpoint first so row_no is deterministic across re-reads.
            checkpointed_df = materialize(df)
            self.writes.append(
                write := StagedWrite(
                    table, checkpointed_df.count(), f"staged_{uuid.uuid4().hex}"
                )
            )
            self.destination.stage(
                write,
                checkpointed_df.withColumn("row_no", monotonically_increasing_id()),
            )


class ParquetBatchStore(ParquetStore, BatchStore):
    """A Parquet store where each table is the union of its base files, if any, and all committed batches.

    A commit creates one empty marker file, which is atomic even on object stores. If two writers commit the same
    batch concurrently, readers use only one of the commits. Nothing is deleted: orphaned files from uncommitted
    attempts are left to the storage retention policy.

    Every ``SUMMARY_INTERVAL`` commits, all manifests are compacted into a summary, so readers open only the summary
    and newer manifests. Summaries never determine commit status, so a stale or missing one only affects performance.
    """

    SUMMARY_INTERVAL = 16

    def _commits(self) -> dict[str, str]:
        names = files.list_child_names(self.spark, f"{self.folder}/commits")
        return {name.partition(".")[0]: name for name in reversed(names)}

    def _read_json(self, name: str) -> list | dict:
        return json.loads(
            files.read_bytes(self.spark, f"{self.folder}/manifests/{name}")
        )

    def _announce(self, marker_dir: str, name: str, content: list | dict) -> None:
        """Write ``content`` first, then create the marker file in ``marker_dir`` that makes it visible to readers."""
        files.write_bytes(
            self.spark, f"{self.folder}/manifests/{name}", json.dumps(content).encode()
        )
        files.touch(self.spark, f"{self.folder}/{marker_dir}/{name}")

    def _latest_summary(self) -> dict[str, list]:
        names = files.list_child_names(self.spark, f"{self.folder}/summaries")
        return self._read_json(names[-1]) if names else {}

    def _manifests(self, summary: Mapping[str, list]) -> dict[str, list]:
        return {
            name: summary[name] if name in summary else self._read_json(name)
            for name in self._commits().values()
        }

    def _summarise_if_due(self) -> None:
        summary = self._latest_summary()
        if len(self._commits()) - len(summary) >= self.SUMMARY_INTERVAL:
            manifests = self._manifests(summary)
            self._announce(
                "summaries", f"{len(manifests):012}.{uuid.uuid4().hex}", manifests
            )

    def _committed_folders(self) -> list[tuple[str, str]]:
        manifests = self._manifests(self._latest_summary()).values()
        return [
            (table, self._staged(name))
            for manifest in manifests
            for table, name in manifest
        ]

    def _staged(self, name: str) -> str:
        return f"{self.folder}/batches/{name}"

    def is_committed(self, batch_id: str) -> bool:
        return batch_id in self._commits()

    def exists(self, table: str) -> bool:
        return super().exists(table) or table in dict(self._committed_folders())

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Read a consistent snapshot of ``tables``, unaffected by later commits."""
        committed_paths = self._committed_folders()
        dfs = []
        for table in tables:
            parts = [create_empty_df(self.spark, TABLES[table])]
            if super().exists(table):
                parts.append(
                    conform_to_schema(super()._load(table), TABLES[table], table)
                )
            if paths := [
                path for target_table, path in committed_paths if target_table == table
            ]:
                parts.append(
                    self.spark.read.schema(to_ddl(TABLES[table])).parquet(*paths)
                )
            dfs.append(reduce(DataFrame.union, parts))
        return dfs

    def _load(self, table: str) -> DataFrame:
        return (
            self.read_together(table)[0] if self.exists(table) else super()._load(table)
        )

    def stage(self, write: StagedWrite, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._staged(write.name))

    def _sealed(self, write: StagedWrite) -> str:
        """Validate the row count and return the name of a duplicate-free directory, rewriting the data only if needed."""
        df = self.spark.read.schema(
            to_ddl(TABLES[write.table] | {"row_no": "long"})
        ).parquet(self._staged(write.name))
        total_count, distinct_count = df.agg(
            count("*"), count_distinct("row_no")
        ).first()
        write.check(distinct_count)
        if total_count == distinct_count:
            return write.name
        df.dropDuplicates(["row_no"]).write.parquet(
            self._staged(deduped_name := f"{write.name}_once")
        )
        return deduped_name

    def _commit(self, batch_id: str, writes: Sequence[StagedWrite]) -> None:
        manifest = [(write.table, self._sealed(write)) for write in writes]
        # Write the commit marker last, so an error always means nothing was published.
        self._summarise_if_due()
        self._announce("commits", f"{batch_id}.{uuid.uuid4().hex}", manifest)


class JdbcBatchStore(JdbcStore, BatchStore):
    """A JDBC store that commits each batch in one transaction to regular tables that any client can read.

    Executors write to staging tables in parallel, then the database copies the rows into the target tables. The batch
    ID is the primary key of ``LEDGER``, so if two writers commit the same batch concurrently, one fails.
    """

    LEDGER = "published_batches"

    def is_committed(self, batch_id: str) -> bool:
        sql = f"SELECT batch_id FROM {self.LEDGER} WHERE batch_id = '{batch_id}'"
        return (
            bool(re.fullmatch(BATCH_ID, batch_id))
            and self.exists(self.LEDGER)
            and not self.query(sql).isEmpty()
        )

    def stage(self, write: StagedWrite, df: DataFrame) -> None:
        # copy_no must differ between task attempts, but Spark's random functions repeat their values on retry.
        copy_no = xxhash64(reflect(lit("java.util.UUID"), lit("randomUUID")))
        self._save(write.name, df.withColumn("copy_no", copy_no))

    def _execute(self, sql: str) -> None:
        with self.connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _copy_sql(self, write: StagedWrite) -> str:
        row_no, copy_no, *columns = map(
            self._dialect.quoteIdentifier, ("row_no", "copy_no", *TABLES[write.table])
        )
        return (
            f"INSERT INTO {write.table} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {write.name} own "
            f"WHERE NOT EXISTS (SELECT 1 FROM {write.name} twin "
            f"WHERE twin.{row_no} = own.{row_no} AND twin.{copy_no} < own.{copy_no})"
        )

    def _commit(self, batch_id: str, writes: Sequence[StagedWrite]) -> None:
        if not self.exists(self.LEDGER):
            self._execute(
                f"CREATE TABLE {self.LEDGER} (batch_id VARCHAR(64) NOT NULL PRIMARY KEY)"
            )
        for write in writes:
            self._execute(
                f"CREATE INDEX {write.name}_rows ON {write.name} ({self._dialect.quoteIdentifier('row_no')})"
            )
            if not self.exists(write.table):
                self.append(
                    write.table, create_empty_df(self.spark, TABLES[write.table])
                )

        with self.connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                statement.executeUpdate(
                    f"INSERT INTO {self.LEDGER} VALUES ('{batch_id}')"
                )
                for write in writes:
                    write.check(statement.executeLargeUpdate(self._copy_sql(write)))
                connection.commit()
            finally:
                connection.rollback()

    def _release(self, writes: Sequence[StagedWrite]) -> None:
        for write in writes:
            if self.exists(write.name):
                self._execute(f"DROP TABLE {write.name}")
