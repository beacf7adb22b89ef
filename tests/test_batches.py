"""Tests for atomic multi-table commits to a Parquet directory and an embedded Derby database."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from metercast.sources import files
from metercast.sources.batches import (
    IncompleteBatchError,
    JdbcBatchStore,
    ParquetBatchStore,
)
from tests.building import month, table

TABLES = ("forecasts", "metrics")


@pytest.fixture(params=["parquet", "jdbc"])
def destination(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetBatchStore(spark, tmp_path)
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcBatchStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


def make_results(spark, request_id: int) -> dict:
    """Build a three-row DataFrame for each table, with two of the rows identical."""
    rows = [
        {"request_id": request_id, "pod_id": pod_id, "month_start": month(0)}
        for pod_id in "aab"
    ]
    return {name: table(spark, name, rows) for name in TABLES}


def read_written_request_ids(destination) -> list[list[int]]:
    return [
        sorted(row.request_id for row in destination.read_written(name).collect())
        for name in TABLES
    ]


def test_publish_is_exactly_once_across_retries_failures_and_replays(
    spark, destination, monkeypatch
):
    original_stage = destination.stage

    def stage_with_retry(write, df):
        original_stage(write, df.filter(spark_partition_id() == 1))
        original_stage(write, df)

    def stage_with_failure(write, df):
        original_stage(
            write,
            df.filter(
                assert_true(
                    lit(write.table == "forecasts") | (col("pod_id") == "a")
                ).isNull()
            ),
        )

    destination.append("forecasts", make_results(spark, 0)["forecasts"].limit(1))
    monkeypatch.setattr(destination, "stage", stage_with_retry)
    destination.publish("first", make_results(spark, 1))
    monkeypatch.setattr(destination, "stage", stage_with_failure)
    with pytest.raises(Exception, match="is not true"):
        destination.publish("second", make_results(spark, 2))
    assert read_written_request_ids(destination) == [
        [0, 1, 1, 1],
        [1, 1, 1],
    ] and not destination.is_committed("second")

    monkeypatch.undo()
    destination.publish("second", make_results(spark, 2))
    destination.publish("second", make_results(spark, 3))
    assert read_written_request_ids(destination) == [
        [0, 1, 1, 1, 2, 2, 2],
        [1, 1, 1, 2, 2, 2],
    ]


def test_task_retry_after_write_does_not_duplicate_rows(
    spark, destination, monkeypatch
):
    original_stage = destination.stage
    staged_counts = []
    is_jdbc = isinstance(destination, JdbcBatchStore)
    if is_jdbc:
        # Autocommit each row so that rows from the failed attempt remain in the staging table.
        destination.options |= {"isolationLevel": "NONE", "batchsize": "1"}

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The task died")

    def stage_with_task_retry(write, df):
        original_stage(write, df.coalesce(1).mapInArrow(fail_first_attempt, df.schema))
        if is_jdbc:
            staged_counts.append(
                destination.query(f"SELECT * FROM {write.name}").count()
            )

    monkeypatch.setattr(destination, "stage", stage_with_task_retry)
    destination.publish("first", make_results(spark, 1))
    assert read_written_request_ids(destination) == [[1, 1, 1]] * 2
    assert staged_counts == ([6, 6] if is_jdbc else [])


def test_manifest_reads_stay_bounded_as_batch_count_grows(spark, tmp_path, monkeypatch):
    destination = ParquetBatchStore(spark, tmp_path)
    for batch_id in range(40):
        destination.publish(
            batch_id, make_results(spark, batch_id) if batch_id in (0, 20, 39) else {}
        )
    # Simulate a partially written summary, which has no commit marker.
    (tmp_path / "manifests" / "000000000040.torn").write_text("{")
    assert read_written_request_ids(destination) == [[0] * 3 + [20] * 3 + [39] * 3] * 2

    opened_paths, read_bytes = [], files.read_bytes
    monkeypatch.setattr(
        files,
        "read_bytes",
        lambda session, path: opened_paths.append(path) or read_bytes(session, path),
    )
    destination.read_together(*TABLES)
    assert len(opened_paths) == 1 + 40 % destination.SUMMARY_INTERVAL


def test_incomplete_batch_commits_no_tables(spark, destination, monkeypatch):
    original_stage = destination.stage

    def stage_with_missing_rows(write, df):
        original_stage(write, df.limit(2) if write.table == "metrics" else df)

    monkeypatch.setattr(destination, "stage", stage_with_missing_rows)
    with pytest.raises(IncompleteBatchError, match="2 of the 3 rows for metrics"):
        destination.publish(1, make_results(spark, 1))
    assert read_written_request_ids(destination) == [
        [],
        [],
    ] and not destination.is_committed("1")


def test_concurrent_writes_of_same_batch_are_visible_only_once(spark, tmp_path):
    destination = ParquetBatchStore(spark, tmp_path)
    with destination.batch("same") as slow_writer:
        for name, df in make_results(spark, 1).items():
            slow_writer.append(name, df)
        pre_commit_dfs = destination.read_together(*TABLES)
        destination.publish("same", make_results(spark, 1))
    assert read_written_request_ids(destination) == [[1, 1, 1]] * 2 and all(
        df.isEmpty() for df in pre_commit_dfs
    )


def test_rejects_batch_id_with_path_or_sql_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        ParquetBatchStore(spark, tmp_path).publish("../1'", {})
