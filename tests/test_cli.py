"""Tests for the command-line interface."""

import json

import pytest

from metercast.cli import main
from metercast.sources.batches import ParquetBatchStore
from tests.building import month, numbered, make_readings, store


def test_holidays_are_printed_as_json(spark, capsys):
    main(["holidays", "--as-of", "2027-02-28", "--months", "1"])
    assert json.loads(capsys.readouterr().out) == [
        "2027-03-21",
        "2027-03-22",
        "2027-03-26",
    ]


@pytest.mark.parametrize(
    "runs", [[[]], [["--batch-id", "january"]] * 2], ids=["appended", "one batch twice"]
)
def test_forecast_runs_only_selected_tasks(spark, tmp_path, capsys, runs):
    request = {
        "method_id": 1,
        "model_parameters": "(0,1,0)",
        "start_date": month(0),
        "end_date": month(0),
    }
    store(
        spark,
        tmp_path / "in",
        forecast_methods=[{"method_id": 1, "method_name": "ARIMA"}],
        forecast_requests=numbered([request] * 2, "request_id"),
        forecast_tasks=[{"task_id": 10 * i, "request_id": i} for i in (1, 2)],
        predictive_input=numbered(
            row
            for i in (1, 2)
            for row in make_readings("p", range(12), last=-3, request_id=i)
        ),
    )
    options = [
        "--task-ids",
        "20",
        "--methods",
        "arima",
        "--bridge-gaps",
        "--no-error-log",
    ]
    for batch_args in runs:
        main(
            [
                "forecast",
                "--input",
                str(tmp_path / "in"),
                "--output",
                str(tmp_path / "out"),
                *options,
                *batch_args,
            ]
        )
    sink = ParquetBatchStore(spark, tmp_path / "out")
    forecasts_df = sink.read("forecasts")
    assert not sink.exists("run_errors")
    assert forecasts_df.select("request_id", "month_start", "peak_kwh").collect() == [
        (2, month(0), 11)
    ]
    assert "ran" in capsys.readouterr().out


def test_rejects_zero_month_horizon():
    with pytest.raises(SystemExit):
        main(["repeat", "--input", "a", "--output", "b", "--months", "0"])
