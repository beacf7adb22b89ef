"""Tests for streaming jobs restarted between batches, with late and duplicate rows."""

from datetime import datetime

import pytest

from metercast.streaming.monitoring import (
    ErrorCountsStream,
    ForecastErrorsStream,
    TaskIntakeStream,
)
from tests.building import numbered, make_readings, store, table


def ingest_and_collect(job, rows: list[dict], *columns: str) -> list[tuple]:
    """Append rows to the job's source, process all available input, and return the selected output columns."""
    table(job.spark, job.source, rows).write.mode("append").parquet(job.inbox)
    job.catch_up()
    return sorted(job.table.read().select(*columns).collect())


def test_task_uses_earliest_submission_even_if_it_arrives_late(spark, tmp_path):
    tables = store(
        spark,
        tmp_path,
        forecast_methods=[{"method_id": 1}],
        forecast_requests=[
            {"request_id": 1, "method_id": 1},
            {"request_id": 2, "method_id": 1},
            {"request_id": 3},
        ],
        predictive_input=numbered(make_readings("p", [1], request_id=1)),
    )
    job = TaskIntakeStream(spark, tmp_path / "inbox", tmp_path, tables)
    first_batch = [
        {"task_id": 7, "request_id": 1, "created_at": datetime(2026, 1, 2)},
        {"task_id": 8, "request_id": 3},
    ]
    assert ingest_and_collect(job, first_batch, *job.schema) == [
        (7, 1, 1, "ready"),
        (8, None, 1, "EmptyConfigResult"),
    ]
    assert ingest_and_collect(job, [{"task_id": 7, "request_id": 2}], *job.schema)[
        0
    ] == (7, 2, 2, "EmptyQueryResult")


def test_forecast_errors_are_recomputed_from_monthly_totals(spark, tmp_path):
    run_metadata = {"request_id": 1, "written_at": datetime(2025, 1, 1)}
    tables = store(
        spark,
        tmp_path,
        forecast_archive=make_readings("a", [10], **run_metadata)
        + make_readings("b", [20], **run_metadata),
    )
    job = ForecastErrorsStream(spark, tmp_path / "inbox", tmp_path, tables)
    columns = ("pairs", "forecast_kwh", "actual_kwh", "mae")
    assert ingest_and_collect(
        job,
        make_readings("a", [4]) + make_readings("b", [22]) + make_readings("c", [1]),
        *columns
    ) == [(2, 30, 26, 4)]
    assert ingest_and_collect(job, make_readings("a", [6]), *columns) == [
        (2, 30, 32, 1)
    ]


def test_forecast_errors_stream_handles_empty_archive(spark, tmp_path):
    job = ForecastErrorsStream(
        spark, tmp_path / "inbox", tmp_path, store(spark, tmp_path, forecast_archive=[])
    )
    assert ingest_and_collect(job, make_readings("a", [4]), "pairs") == []


def test_duplicate_error_is_counted_once_in_its_wall_clock_hour(
    spark, tmp_path, configure
):
    # The event timestamps fall in the hour that this time zone skips when daylight saving time starts.
    configure("spark.sql.session.timeZone", "America/New_York")
    job = ErrorCountsStream(
        spark, tmp_path / "inbox", tmp_path, store(spark, tmp_path, error_catalog=[])
    )
    event = {"error_id": 1, "raised_at": datetime(2026, 3, 8, 2, 30)}
    ingest_and_collect(job, [event] * 3, "errors")
    counts = ingest_and_collect(
        job, [event, event | {"error_id": 2}], *job.keys, "errors"
    )
    assert counts == [(datetime(2026, 3, 8, 2), "critical", "unknown", 2)]


def test_stream_joins_lookup_table_too_large_to_broadcast(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    run_metadata = {"request_id": 1, "written_at": datetime(2025, 1, 1)}
    tables = store(
        spark, tmp_path, forecast_archive=make_readings("a", [10], **run_metadata)
    )
    job = ForecastErrorsStream(spark, tmp_path / "inbox", tmp_path, tables)
    assert ingest_and_collect(
        job,
        make_readings("a", [2]) * 2 + make_readings("b", [1]),
        "pairs",
        "actual_kwh",
        "mae",
    ) == [(1, 4, 6)]
