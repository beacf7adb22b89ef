"""Queries that check which series and measures are eligible for forecasting."""

from pyspark.sql import DataFrame, SparkSession

from metercast.names import REQUEST_SERIES_KEYS, SERIES_KEYS
from metercast.operators import screening
from metercast.operators.series import observed_series
from metercast.queries import sql
from metercast.queries.inputs import load_billed_series, load_request_series, table


def dense_series_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen zero-filled series for the ARIMA family and report the reason for each rejection."""
    series_df = load_request_series(spark, data_dir, screening.dense_request_series)
    return series_df.select(*REQUEST_SERIES_KEYS, "months", "last_month", "status")


_SCREEN_SQL = f"""
SELECT request_id, {sql.SERIES}, count(*)::INT AS months, max(month_start) AS last_month,
    {sql.series_status_expr("min(horizon_start) - INTERVAL 1 MONTH")} AS status"""

DENSE_SERIES_SCREEN_SQL = (
    f"WITH {sql.SHARED_CTES} {_SCREEN_SQL} FROM dense_history GROUP BY ALL"
)


def tree_series_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen observed series for the tree models and report the reason for each rejection."""
    series_df = load_request_series(spark, data_dir, screening.observed_request_series)
    return series_df.select(*REQUEST_SERIES_KEYS, "months", "last_month", "status")


TREE_SERIES_SCREEN_SQL = f"""
WITH {sql.SHARED_CTES},
largest AS (
    FROM earlier_history QUALIFY row_number() OVER (
        PARTITION BY request_id, customer_id, pod_id, month_start ORDER BY total_kwh DESC, row_seq) = 1)
{_SCREEN_SQL} FROM {sql.long_form("largest")} GROUP BY ALL"""


def strict_series_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict validation to each billed series: it must be non-constant and have at least 30 months."""
    validated_df = screening.screen_series_strict(
        load_billed_series(spark, data_dir, observed_series)
    )
    return validated_df.select(
        *SERIES_KEYS, "months", "distinct_values", "reason", "is_valid"
    )


STRICT_SERIES_VALIDITY_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT *, CASE WHEN distinct_values <= 1 THEN 'constant' WHEN months < 30 THEN 'too_short' ELSE 'valid' END AS reason,
    reason = 'valid' AS is_valid
FROM (SELECT {sql.SERIES}, count(*)::INT AS months, count(DISTINCT kwh)::INT AS distinct_values
      FROM observed GROUP BY ALL)"""


def pooled_measure_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's pooled model lags and windows, and flag its measures as zero, insufficient or trainable."""
    history_df = table(spark, data_dir, "predictive_input")
    requests_df = table(spark, data_dir, "forecast_requests")
    return screening.screen_pooled_measures(history_df, requests_df).select(
        "request_id",
        "measure_name",
        "lags",
        "windows",
        "min_history",
        "total_kwh",
        "feature_rows",
        "status",
    )


POOLED_MEASURE_SCREEN_SQL = f"""
WITH {sql.SHARED_CTES},
specs AS (
    SELECT request_id, generate_series(12, date_diff('month', max(month_start), end_date), 12)::INT[] AS yearly
    FROM history JOIN forecast_requests USING (request_id) WHERE end_date IS NOT NULL GROUP BY request_id, end_date),
cells AS (SELECT * EXCLUDE (total_kwh) FROM {sql.long_form("history")}),
totals AS (SELECT request_id, measure_name, coalesce(sum(kwh), 0)::DECIMAL(24,2) AS total_kwh FROM cells GROUP BY ALL),
complete AS (
    SELECT request_id, customer_id, pod_id, month_start, row_seq, bool_and(kwh IS NOT NULL OR total_kwh = 0) AS is_whole
    FROM cells JOIN totals USING (request_id, measure_name) GROUP BY ALL),
usable AS (
    SELECT row_seq
    FROM (SELECT *, list(is_whole) OVER pod AS so_far FROM complete
          WINDOW pod AS (PARTITION BY request_id, customer_id, pod_id ORDER BY month_start, row_seq))
    JOIN specs USING (request_id)
    WHERE list_bool_and([coalesce(so_far[-1 - k], false) FOR k IN list_concat([1, 2, 3, 6], yearly)])
        OR request_id NOT IN (SELECT request_id FROM totals WHERE total_kwh <> 0)),
counts AS (
    SELECT request_id, measure_name, count(*) AS usable_rows, count(DISTINCT kwh) AS distinct_values
    FROM cells JOIN usable USING (row_seq) GROUP BY ALL)
SELECT request_id, measure_name, [1, 2, 3, 6] || yearly AS lags, [3, 12] || yearly[2:] AS windows,
    windows[-1] + 1 AS min_history, total_kwh, coalesce(usable_rows, 0) AS feature_rows,
    CASE WHEN total_kwh = 0 THEN 'zero' WHEN feature_rows >= min_history AND distinct_values > 1 THEN 'ok'
         ELSE 'InsufficientObservations' END AS status
FROM specs JOIN totals USING (request_id) LEFT JOIN counts USING (request_id, measure_name)"""
