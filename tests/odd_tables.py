"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metercast.sources.schemas import INPUT_TABLES
from tests.building import kwh, month, numbered, make_readings, seasonal_values

NAN, INF = float("nan"), float("inf")
FIRST_ID = 9_000_000
ARIMA, SARIMA, FOREST, BOOSTING, NAMELESS = range(FIRST_ID, FIRST_ID + 5)

EDGE_CASE_SERIES = [
    *make_readings("one month", [7]),
    *make_readings("only nulls", [None] * 14),
    *make_readings("constant with a gap", [5, ..., 5]),
    *make_readings("eleven months", range(11)),
    *make_readings("twelve months", range(12)),
    *make_readings("thirteen months", range(13)),
    *make_readings("ended early", seasonal_values(30), last=-15),
    *make_readings("ends in a null", [*seasonal_values(30), None]),
    *make_readings("every third null", [None if i % 3 == 0 else i for i in range(26)]),
    *make_readings("late start", [None] * 14 + [3, 1, 4, 1, 5, 9, 2, 6]),
    *make_readings(
        "gappy",
        [... if i % 7 == 3 else value for i, value in enumerate(seasonal_values(40))],
    ),
    *make_readings("negative", -seasonal_values(36)),
    *make_readings("straight line", range(0, 360, 10)),
    *make_readings("exact repeat", [*range(12)] * 3),
    *make_readings("sums to constant", [0.3] * 13 + [0.1]),
    *make_readings("sums to constant", [0.2]),
    *make_readings("huge", [999_999_999_999.99, 1]) * 3,
    *make_readings("shared", [0, 4, -1]),
    *make_readings("shared", [3, 4, None], customer_id="\U0001f50c"),
    *make_readings("", [1, 2], customer_id="ｚ", tariff_id=""),
    {**make_readings("twelve months", [100])[0], "reporting_month": date(2025, 12, 31)},
]

PARAMETERS = {
    ARIMA: [
        "\t\n",
        "((1,1,1))",
        "(1,1,1\n)",
        "(1234567890,0,0)",
        "(001,0,0) x (0,0,0,0) (y)",
        "(１,0,0)",
    ],
    SARIMA: ["(1,1,1)(1,1,1,12", "(1,1,1)()", "(999999999,0,0)(0,0,0,999999999)", " "],
    FOREST: [
        ",,,,,",
        "(+5,-1,2,1,.5, YES )",
        "(5,5,1,1,-1,)",
        "(5,5,2,1,1.5,1)",
        "(5,5,2,1,all,1)",
        "(5,5,2,1,NONE,0)",
    ],
    BOOSTING: [
        "(1e1,0.9,1E-1,1.,+1)",
        "(1e9,1,1,1,1)",
        "(-0.5,2,1,1,1)",
        "(NaN,1,1,1,1)",
        "(1d,1,1,1,1)",
    ],
}
SELECTIONS = [
    (
        '{"a": ["c", 7, "7", 7.0, 1e2, -3, 0, "0", true, [1], {"b": [2]}, " c"], "b": "[5]"}',
        None,
    ),
    ('{"a": ["x"], "a": ["c"]}', '{"VariableID": ["x"], "VariableID": ["peak_kwh"]}'),
    ('{"a": ["c"]} trailing', "{'VariableID': ['peak_kwh']}"),
    ('{"a": ["c"], "a": 1}', '[{"VariableID": ["peak_kwh"]}]'),
    ('{"a": ["c"]}', '{"VariableID": ["peak_kwh", 5]}'),
]
DATES = [
    (date(2024, 1, 15), date(2024, 4, 15)),
    (date(2024, 2, 29), date(2024, 2, 29)),
    (date(2026, 3, 1), date(2026, 2, 1)),
    (None, date(2026, 2, 1)),
    (date(2038, 4, 23), None),
]


def _requests() -> list[dict]:
    one_year = {"start_date": month(0), "end_date": month(11)}
    rows = [
        {"method_id": SARIMA, "start_date": month(0), "end_date": month(25)},
        {"method_id": NAMELESS, **one_year},
    ]
    rows += [
        {"method_id": ARIMA, "start_date": start, "end_date": end}
        for start, end in DATES
    ]
    rows += [
        {"method_id": method, "model_parameters": text}
        for method, texts in PARAMETERS.items()
        for text in texts
    ]
    rows += [
        {"customer_json": customers, "var_json": measures, **one_year}
        for customers, measures in SELECTIONS
    ]
    return numbered(rows, "request_id", FIRST_ID)


FOREST_REQUEST, BOOSTING_REQUEST = (
    next(row["request_id"] for row in _requests() if row["method_id"] == method)
    for method in (FOREST, BOOSTING)
)


def _history() -> list[dict]:
    rows = [
        row | {"request_id": FIRST_ID}
        for row in EDGE_CASE_SERIES
        + make_readings("inside the horizon", [1, 2, 3], last=2)
    ]
    for request_id in range(FIRST_ID + 1, FIRST_ID + 7):
        rows += make_readings("cancels out", [5, -5], request_id=request_id)
    return numbered(rows, first=FIRST_ID)


def _tasks() -> list[dict]:
    noon = datetime(2026, 1, 1, 12)
    submissions = [
        (0, 1, noon),
        (0, 0, noon),
        (1, 0, noon),
        (1, 1, None),
        (2, -1, None),
        (2, 3, noon),
        (2, 3, noon),
    ]
    rows = [
        {"task_id": FIRST_ID + t, "request_id": FIRST_ID + r, "created_at": ts}
        for t, r, ts in submissions
    ]
    return [*rows, {"task_id": -1}, {"task_id": -1}]


def _exports() -> list[dict]:
    row = {"reporting_month": "2025-12-01", "customer_id": "c", "pod_id": "one month"}
    values = [
        "1e12",
        "-.5E+1",
        "5.",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        " 2 ",
        "Infinity",
        ".",
        "1e999",
        'a,"b"\r\nc\\',
        " ",
    ]
    months = [
        "2025-02-30",
        "2025-2-01",
        " 2025-11-30 ",
        "2025-12-01\n",
        "0000-01-01",
        "2025-12-01T00",
        None,
    ]
    rows = [row | {"peak_kwh": value} for value in values] + [
        row | {"reporting_month": text} for text in months
    ]
    return numbered([*rows, row | {"pod_id": "  "}, {}], "unnamed_0", FIRST_ID)


def _archive() -> list[dict]:
    def make_run(
        request_offset: int, day: int, pod_id: str, values: list
    ) -> list[dict]:
        return make_readings(
            pod_id,
            values,
            request_id=FIRST_ID + request_offset,
            written_at=datetime(2025, 1, day),
        )

    return [
        *make_run(0, 1, "negative", [1, 2]),
        *make_run(0, 2, "constant with a gap", [5, 5, 5]) * 2,
        *make_run(0, 2, "one month", [-4, 4]),
        {
            **make_run(0, 2, "one month", [9])[0],
            "reporting_month": date(2025, 12, 15),
            "block1_kwh": kwh(1),
        },
        *make_run(1, 1, "shared", [0, None]),
        *make_run(2, 1, "constant with a gap", [-1, 0, 1]),
    ]


def _folds() -> list[dict]:
    def make_fold(fold_no: int, scores: tuple, *params: tuple, **overrides) -> dict:
        entries = [
            entry and dict(zip(("param_name", "param_value"), entry))
            for entry in params
        ]
        keys = {
            "request_id": FOREST_REQUEST,
            "customer_id": "c",
            "pod_id": "p",
            "measure_name": "peak_kwh",
        }
        return (
            keys
            | dict(zip(("mae", "rmse", "r2"), scores))
            | {"fold_no": fold_no, "best_params": entries}
            | overrides
        )

    return [
        make_fold(3, (1.0, INF, 0.5), ("max_depth", "4"), ("P", "1")),
        make_fold(
            1, (-INF, NAN, None), ("max_depth", "9"), None, (None, "1"), ("p", "2")
        ),
        *[make_fold(2, (1.0, 2.0, 0.0), ("max_depth", None), ("max_depth", "4"))] * 2,
        make_fold(1, (NAN, NAN, NAN), measure_name="standard_kwh"),
        make_fold(1, (1.0, 1.0, 1.0), measure_name="PEAK_KWH"),
        make_fold(1, (1.0, NAN, -INF), request_id=FIRST_ID),
    ]


def _errors() -> list[dict]:
    def make_event(error_type: str | None, *fields: tuple) -> dict:
        context = [
            field and dict(zip(("field_name", "field_value"), field))
            for field in fields
        ]
        row = {
            "raised_at": datetime(2026, 3, 8, 2, 30),
            "traceback": "line\n\tcafé \U0001f50c\x7f",
        }
        return row | {"error_type": error_type, "error_context": context or None}

    rows = [
        make_event(
            "Braces", ("a", None), None, ("a", "{b} $1 \\"), ("a", "later"), ("b", "")
        ),
        make_event("Braces", ("a", "only one")),
        make_event("Braces"),
        make_event("Silent"),
        make_event(" Braces", ("detail", "padded")),
        make_event(None),
    ]
    return numbered(rows, "error_id", FIRST_ID) * 2


def edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by input table name."""
    method_names = ["A R I M A", "sarima", "RANDOM FOREST", "xgBoost", None]
    return {
        "actual_data": EDGE_CASE_SERIES,
        "predictive_input": _history(),
        "reading_exports": _exports(),
        "forecast_requests": _requests(),
        "forecast_tasks": _tasks(),
        "forecast_methods": numbered(
            [{"method_name": name} for name in method_names], "method_id", FIRST_ID
        ),
        "tuning_grids": [
            {
                "request_id": FOREST_REQUEST,
                "n_estimators": [None, 0],
                "max_depth": [None, None, 0],
            },
            {
                "request_id": BOOSTING_REQUEST,
                "max_depth": [None],
                "learning_rate": [NAN, INF, 0.0, 1.0, 1.0],
            },
            {"request_id": BOOSTING_REQUEST + 1},
        ],
        "forecast_archive": _archive(),
        "fold_scores": _folds(),
        "error_events": _errors(),
        "error_catalog": [
            {"error_type": "Braces", "message_template": "{a}{{b}} { a } {} {a}"},
            {"error_type": "Silent"},
        ],
        "extra_holidays": [
            {"holiday_date": day}
            for day in (date(2026, 2, 1), date(2026, 2, 1), date(2026, 4, 3))
        ],
    }


def write_with_edge_case_rows(sample_dir: str, output_dir: Path) -> None:
    """Write each sample table to ``output_dir`` with its edge-case rows prepended."""
    rows_by_table = edge_case_rows()
    for name in INPUT_TABLES:
        sample = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(rows_by_table[name], sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), output_dir / f"{name}.parquet"
        )
