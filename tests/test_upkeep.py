"""Tests for incremental jobs and reruns against the same stored tables."""

from datetime import datetime

from metercast.plans import ingest, seasonal_runs
from metercast.plans.upkeep import CurrentForecasts, MeanForecasts
from metercast.sources.stores import ParquetStore
from tests.building import month, numbered, make_readings, store, table
from tests.comparing import to_sorted_pandas


def list_files(directory) -> list:
    return sorted(directory.rglob("*"))


def test_stale_or_replayed_run_does_not_overwrite_newer_run(spark, tmp_path):
    def make_run(request_id: int, day: int, pod_id: str) -> list[dict]:
        return make_readings(
            pod_id, [day], request_id=request_id, written_at=datetime(2025, 1, day)
        )

    current_forecasts = CurrentForecasts(spark, tmp_path)
    for batch in (
        make_run(1, 1, "gone") + make_run(2, 5, "kept"),
        make_run(1, 2, "new") * 2 + make_run(2, 4, "too old"),
        make_run(1, 2, "new"),
    ):
        current_forecasts.apply(table(spark, "forecast_archive", batch))
    assert list(
        to_sorted_pandas(current_forecasts.table.read(), "request_id").pod_id
    ) == ["new", "kept"]


def test_refresh_rewrites_only_pods_with_new_billing_lines(spark, tmp_path):
    initial_rows = make_readings("quiet", [1, 3]) + make_readings("corrected", [10, 20])
    billing_df = table(
        spark,
        "actual_data",
        initial_rows
        + make_readings("corrected", [6], last=-2, loaded_at=datetime(2026, 2, 1)),
    )
    mean_forecasts = MeanForecasts(spark, tmp_path)
    mean_forecasts.refresh(table(spark, "actual_data", initial_rows))
    mean_forecasts.refresh(billing_df)
    stored_pdf = to_sorted_pandas(mean_forecasts.table.read(), "pod_id")
    assert list(stored_pdf.forecast) == [18, 2] and [
        timestamp.month for timestamp in stored_pdf.loaded_until
    ] == [2, 1]

    files_before = list_files(tmp_path)
    mean_forecasts.refresh(billing_df)
    assert list_files(tmp_path) == files_before


def test_reapplying_corrections_leaves_measures_unchanged(spark, tmp_path):
    base_row = {"reporting_month": "2025-12-01", "customer_id": "c", "pod_id": "p"}
    export_rows = [
        base_row | {"block1_kwh": "1"},
        base_row | {"peak_kwh": "2"},
        base_row | {"pod_id": None},
    ]
    corrections_df = table(spark, "reading_exports", numbered(export_rows, "unnamed_0"))
    monthly_table = ingest.get_monthly_table(spark, tmp_path / "monthly")
    sink = ParquetStore(spark, tmp_path)
    for action in ("inserted", "updated"):
        merged_df = ingest.merge_corrections(monthly_table, corrections_df, sink)
        assert merged_df.select("peak_kwh", "block1_kwh", "merge_action").collect() == [
            (2, None, action)
        ]
    assert sink.read("quarantined_readings").first().outcome == "missing_id"


def test_rerun_after_completion_writes_nothing(spark, tmp_path):
    request = {"request_id": 1, "start_date": month(0), "end_date": month(1)}
    history_rows = numbered(make_readings("p", range(1, 13), request_id=1))
    source = store(
        spark,
        tmp_path / "in",
        forecast_requests=[request],
        predictive_input=history_rows,
    )
    sink = ParquetStore(spark, tmp_path / "out")
    seasonal_runs.forecast_unfinished_requests(source, sink)
    files_before = list_files(tmp_path)
    seasonal_runs.forecast_unfinished_requests(source, sink)
    assert list_files(tmp_path) == files_before
    assert seasonal_runs.finished_requests(sink).collect() == [
        (1, True, 2, 1, 1.0 + 2.0)
    ]


def test_all_zero_results_are_not_written(spark, tmp_path):
    tables = store(spark, tmp_path, actual_data=make_readings("constant", [5] * 30))
    seasonal_runs.forecast_all_pods(tables, tables)
    seasonal_runs.score_all_pods(tables, tables)
    assert not tables.exists("pod_forecasts") and not tables.exists("pod_metrics")
    assert tables.read("rejections").where("error_type = 'InvalidSeries'").count() == 8


def test_errors_are_written_only_when_logging_is_enabled(spark, sample_dir, tmp_path):
    source = ParquetStore(spark, sample_dir)
    sink = ParquetStore(spark, tmp_path)
    ingest.log_error_events(source, sink, enabled=False)
    assert not sink.exists("error_log")
    assert (
        ingest.log_error_events(source, sink).count()
        == sink.read("error_log").count()
        > 0
    )
