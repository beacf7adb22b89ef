"""Shared fragments of the reference SQL defined alongside the queries.

The reference statements express each query's expected result in plain DuckDB SQL over the input tables.
Tests compare the Spark output against them; the Spark jobs themselves never use them.
"""

from metercast.names import MEASURES


def format_per_measure(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each measure, substituting its name for ``{m}``, and join the results."""
    return separator.join(template.format(m=measure) for measure in MEASURES)


def long_form(relation: str) -> str:
    """Build a subquery that unpivots ``relation`` to one row per input row and measure, including nulls."""
    return f"(FROM {relation} UNPIVOT INCLUDE NULLS (kwh FOR measure_name IN ({MEASURE_LIST})))"


def scores(actual: str, predicted: str, prefix: str = "") -> str:
    """Build the aggregate expressions for the ``rmse``, ``mae`` and ``r2`` metrics."""
    error = f"({actual} - {predicted})::DOUBLE"
    return f"""sqrt(avg({error} ** 2)) AS {prefix}rmse, avg(abs({error})) AS {prefix}mae,
        CASE WHEN count({error}) < 2 THEN NULL
             WHEN min({actual}) = max({actual}) THEN (max(abs({error})) < 1e-6)::DOUBLE
             ELSE 1 - avg({error} ** 2) / var_pop({actual}) END AS {prefix}r2"""


def series_status_expr(
    expected_last_month: str,
    min_months: int = 12,
    stale_status: str = "ForecastGapTooLarge",
) -> str:
    """Build the aggregate expression that computes the screening status of a series."""
    return f"""CASE WHEN count(DISTINCT kwh) <= 1 THEN 'InvalidSeries'
        WHEN count(*) < {min_months} THEN 'SplitConfigurationError'
        WHEN max(month_start) < {expected_last_month} THEN '{stale_status}' ELSE 'ok' END"""


def fill_missing_months(relation: str, keys: str) -> str:
    """Build a subquery covering each key's first through last month, filling missing ``kwh`` with 0."""
    return f"""(SELECT {keys}, month_start, coalesce(kwh, 0) AS kwh
        FROM (SELECT {keys}, {MONTH_RANGE} AS month_start FROM {relation} GROUP BY {keys})
        LEFT JOIN {relation} USING ({keys}, month_start))"""


MEASURE_LIST = format_per_measure("{m}")
MEASURE_NAMES = format_per_measure("'{m}'")
ROW_TOTAL = "(" + format_per_measure("coalesce({m}, 0)", " + ") + ")::DECIMAL(24,2)"
MONTH = "date_trunc('month', reporting_month)::DATE"
MONTH_RANGE = "unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE"
LATEST_MONTH = f"(SELECT max({MONTH}) FROM actual_data)"
NEXT_YEAR = f"({LATEST_MONTH} + to_months(unnest(range(1, 13))::INT))::DATE"
SERIES = "customer_id, pod_id, measure_name"

# Common table expressions; each statement references only the ones it needs.
SHARED_CTES = f"""
monthly AS (
    SELECT customer_id, pod_id, {MONTH} AS month_start, {format_per_measure("sum({m})::DECIMAL(24,2) AS {m}")}
    FROM actual_data GROUP BY ALL),
observed AS {long_form("monthly")},
valued AS (FROM observed WHERE kwh IS NOT NULL),
dense AS {fill_missing_months("observed", SERIES)},
requests AS (
    SELECT *, lower(replace(method_name, ' ', '')) AS method
    FROM forecast_requests JOIN forecast_methods USING (method_id)),
horizon_rows AS (
    SELECT request_id, day::DATE AS month_start
    FROM (SELECT *, unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH)) AS day
          FROM forecast_requests)
    WHERE day >= start_date),
horizons AS (
    SELECT request_id, min(month_start) AS horizon_start, count(*) AS horizon_months FROM horizon_rows GROUP BY ALL),
history AS (SELECT *, {MONTH} AS month_start, {ROW_TOTAL} AS total_kwh FROM predictive_input),
earlier_history AS (FROM history JOIN horizons USING (request_id) WHERE month_start < horizon_start),
first_readings AS (
    FROM earlier_history
    QUALIFY row_number() OVER (PARTITION BY request_id, customer_id, pod_id, month_start ORDER BY row_seq) = 1),
first_values AS {long_form("first_readings")},
dense_history AS {fill_missing_months("first_values", f"request_id, {SERIES}, horizon_start")},
latest_runs AS (
    SELECT DISTINCT * FROM forecast_archive QUALIFY written_at = max(written_at) OVER (PARTITION BY request_id)),
pairs AS (
    SELECT request_id, {SERIES}, month_start, forecasts.kwh AS forecast_kwh, valued.kwh AS actual_kwh
    FROM (SELECT *, {MONTH} AS month_start FROM {long_form("latest_runs")} WHERE kwh IS NOT NULL) AS forecasts
    JOIN valued USING ({SERIES}, month_start)),
resolved AS (
    FROM forecast_tasks JOIN requests USING (request_id)
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY created_at NULLS FIRST, request_id) = 1)"""
