"""Queries that clean, aggregate and split readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from metercast.names import (
    MEASURES,
    POD_MONTH_KEYS,
    REQUEST_POD_KEYS,
    REQUEST_SERIES_KEYS,
    SERIES_KEYS,
)
from metercast.operators import readings, splits
from metercast.operators.measures import unpivot_measures
from metercast.operators.series import valued_series
from metercast.queries import sql
from metercast.queries.inputs import load_billed_series, table
from metercast.session import materialize


def monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing lines into one reading per customer, pod and month, using exact decimal sums."""
    return readings.monthly_sums(
        table(spark, data_dir, "actual_data"), line_count=count("*")
    )


MONTHLY_ACTUALS_SQL = f"""
SELECT customer_id, pod_id, {sql.MONTH} AS month_start, {sql.format_per_measure("sum({m})::DECIMAL(24,2) AS {m}")},
    count(*) AS line_count
FROM actual_data GROUP BY ALL"""


def dedup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request histories, keeping the first occurrence of each reading."""
    return readings.deduplicate_readings(table(spark, data_dir, "predictive_input"))


DEDUP_HISTORY_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT row_seq, request_id, customer_id, pod_id, tariff_id, month_start, {sql.MEASURE_LIST},
    count(*) OVER same AS copies
FROM history
WINDOW same AS (PARTITION BY request_id, customer_id, pod_id, month_start, {sql.MEASURE_LIST})
QUALIFY row_seq = min(row_seq) OVER same"""


def resolve_pod_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reading with the highest consumption per request, pod and month, regardless of customer."""
    history_df = table(spark, data_dir, "predictive_input")
    max_df = readings.keep_max_readings(
        history_df, ["request_id", "pod_id"], candidates=count("*")
    )
    return max_df.select(
        "row_seq",
        *REQUEST_POD_KEYS,
        "tariff_id",
        "month_start",
        *MEASURES,
        "total_kwh",
        "candidates",
    )


RESOLVE_POD_CONFLICTS_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT row_seq, request_id, customer_id, pod_id, tariff_id, month_start, {sql.MEASURE_LIST}, total_kwh,
    count(*) OVER rivals AS candidates
FROM history
WINDOW rivals AS (PARTITION BY request_id, pod_id, month_start)
QUALIFY row_number() OVER (rivals ORDER BY total_kwh DESC, row_seq) = 1"""


def collapse_repeated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per series and month using three strategies: first, sum and mean."""
    collapsed_df = readings.compare_collapse_strategies(
        table(spark, data_dir, "predictive_input")
    )
    return collapsed_df.select(
        *REQUEST_SERIES_KEYS,
        "month_start",
        "reading_rows",
        "first_kwh",
        "sum_kwh",
        "mean_kwh",
    )


COLLAPSE_REPEATED_MONTHS_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT request_id, {sql.SERIES}, month_start, count(*) AS reading_rows,
    first(kwh ORDER BY row_seq)::DOUBLE AS first_kwh, coalesce(sum(kwh), 0)::DOUBLE AS sum_kwh, avg(kwh) AS mean_kwh
FROM {sql.long_form("history")} GROUP BY ALL"""


def densify_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per pod and month with gaps zero-filled, as required by the ARIMA family."""
    first_readings_df = readings.collapse_months(
        table(spark, data_dir, "predictive_input"), REQUEST_POD_KEYS
    )
    return readings.fill_gaps(first_readings_df, REQUEST_POD_KEYS)


DENSIFY_MONTHS_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT request_id, customer_id, pod_id, month_start, {sql.format_per_measure("coalesce({m}, 0)::DOUBLE AS {m}")},
    row_seq IS NULL AS added
FROM (SELECT request_id, customer_id, pod_id, {sql.MONTH_RANGE} AS month_start FROM history GROUP BY 1, 2, 3)
LEFT JOIN history USING (request_id, customer_id, pod_id, month_start)
QUALIFY row_number() OVER (PARTITION BY request_id, customer_id, pod_id, month_start ORDER BY row_seq) = 1"""


def top_customer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing lines of the top four customers by line count, unpivoted to one row per measure."""
    billing_df = readings.filter_top_customers(
        readings.with_month_start(table(spark, data_dir, "actual_data"))
    )
    return unpivot_measures(billing_df, ["customer_rank", *POD_MONTH_KEYS])


TOP_CUSTOMER_READINGS_SQL = f"""
WITH ranks AS (
    SELECT customer_id, (row_number() OVER (ORDER BY count(*) DESC, customer_id))::INT AS customer_rank
    FROM actual_data GROUP BY customer_id)
SELECT customer_rank, customer_id, pod_id, {sql.MONTH} AS month_start, measure_name, kwh
FROM {sql.long_form("actual_data")} JOIN ranks USING (customer_id) WHERE customer_rank <= 4"""


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed customers and pods per month and tariff, to size forecast runs cheaply."""
    return readings.estimate_entity_counts(table(spark, data_dir, "actual_data"))


def split_last_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last three calendar months of each series as the test set."""
    split_df = splits.split_last_months(
        load_billed_series(spark, data_dir, valued_series)
    )
    return split_df.select(*SERIES_KEYS, "month_start", "kwh", "split")


SPLIT_LAST_MONTHS_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT {sql.SERIES}, month_start, kwh::DOUBLE AS kwh,
    if(month_start + INTERVAL 3 MONTH > max(month_start) OVER (PARTITION BY {sql.SERIES}), 'test', 'train') AS split
FROM valued"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of each series, with the split point computed from both the end and the start."""
    split_df = splits.split_train_test(
        load_billed_series(spark, data_dir, valued_series)
    )
    return split_df.select(
        *SERIES_KEYS, "month_start", "kwh", "tail_split", "head_split"
    )


_NUMBERED_SQL = f"""
numbered AS (
    SELECT *, row_number() OVER (series ORDER BY month_start) AS i, count(*) OVER series AS n
    FROM valued WINDOW series AS (PARTITION BY {sql.SERIES}))"""

SPLIT_TRAIN_TEST_SQL = f"""
WITH {sql.SHARED_CTES}, {_NUMBERED_SQL}
SELECT {sql.SERIES}, month_start, kwh::DOUBLE AS kwh,
    if(i > n - least(greatest(n // 5, 1), n - 1), 'test', 'train') AS tail_split,
    if(i <= 4 * n // 5, 'train', 'test') AS head_split
FROM numbered"""


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into train, validation and test sets, with and without minimum sizes."""
    split_df = splits.split_three_way(
        load_billed_series(spark, data_dir, valued_series)
    )
    return split_df.select(*SERIES_KEYS, "month_start", "kwh", "split", "floor_split")


SPLIT_THREE_WAY_SQL = f"""
WITH {sql.SHARED_CTES}, {_NUMBERED_SQL}
SELECT {sql.SERIES}, month_start, kwh::DOUBLE AS kwh,
    CASE WHEN i > m THEN 'test' WHEN i > m - least(greatest(m // 4, 1), m - 1) THEN 'validation'
         ELSE 'train' END AS split,
    CASE WHEN i > f THEN 'test' WHEN i > f - f // 4 THEN 'validation' ELSE 'train' END AS floor_split
FROM (SELECT *, n - least(greatest(n // 5, 1), n - 1) AS m, n - n // 5 AS f FROM numbered)"""


def split_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly the latest 20% of all pod-months as the test set for a pooled model."""
    billing_df = readings.with_month_start(table(spark, data_dir, "actual_data"))
    return splits.split_pooled(
        materialize(billing_df.select(*POD_MONTH_KEYS).distinct())
    )


SPLIT_POOLED_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT customer_id, pod_id, month_start,
    if(row_number() OVER latest_first <= greatest(count(*) OVER () // 5, 1), 'test', 'train') AS split
FROM monthly WINDOW latest_first AS (ORDER BY month_start DESC, customer_id DESC, pod_id DESC)"""
