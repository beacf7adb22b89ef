"""Feature engineering and seasonal decomposition queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from metercast.functions import windows
from metercast.functions.numbers import snap_to_zero
from metercast.names import (
    MEASURES,
    POD_KEYS,
    POD_MONTH_KEYS,
    REQUEST_SERIES_KEYS,
    SERIES_KEYS,
)
from metercast.operators import features, seasonality
from metercast.operators.holidays import build_monthly_calendar
from metercast.operators.pooled_features import pooled_features
from metercast.operators.readings import monthly_values
from metercast.operators.screening import is_accepted, observed_request_series
from metercast.operators.series import explode_history, valued_series
from metercast.operators.series_features import explode_feature_rows, with_feature_spec
from metercast.operators.skew import repartition_for_compute
from metercast.queries import sql
from metercast.queries.holidays import HOLIDAYS_SQL
from metercast.queries.inputs import (
    load_billed_series,
    load_monthly_readings,
    load_request_series,
    table,
)
from metercast.queries.screening import TREE_SERIES_SCREEN_SQL

LAGS = (1, 2, 3, 6, 12)
WINDOW_SIZES = (3, 6, 12)


def _build_windowed_features(
    spark: SparkSession,
    data_dir: str,
    builder: features.WindowFeatureBuilder,
    periods: Sequence[int],
) -> DataFrame:
    features_df = features.build_window_features(
        repartition_for_compute(load_monthly_readings(spark, data_dir), POD_KEYS),
        builder,
        periods,
    )
    stat_cols = {
        name: snap_to_zero(col(name))
        for name in features_df.columns
        if name.startswith(("mean_", "std_"))
    }
    return features_df.withColumns(stat_cols).select(
        *SERIES_KEYS, *features_df.drop(*SERIES_KEYS).columns
    )


def _build_windowed_sql(
    template: str, periods: Sequence[int], relation: str = "observed"
) -> str:
    return f"""
    WITH {sql.SHARED_CTES}
    SELECT {sql.SERIES}, month_start, kwh, {", ".join(template.format(k=period) for period in periods)}
    FROM (SELECT * REPLACE (kwh::DOUBLE AS kwh) FROM {relation})
    WINDOW series AS (PARTITION BY {sql.SERIES} ORDER BY year(month_start) * 12 + month(month_start))"""


def row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the 1-, 2-, 3-, 6- and 12-row lags used to train tree models."""
    return _build_windowed_features(spark, data_dir, windows.row_lags, LAGS)


_ROW_LAG_SQL = "lag(kwh, {k}) OVER series AS lag_{k}"
ROW_LAGS_SQL = _build_windowed_sql(_ROW_LAG_SQL, LAGS)


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the lags of exactly 1, 2, 3, 6 and 12 calendar months used for prediction."""
    return _build_windowed_features(spark, data_dir, windows.calendar_lags, LAGS)


_CALENDAR_LAG_SQL = "first_value(kwh) OVER (series RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING) AS lag_{k}"
CALENDAR_LAGS_SQL = _build_windowed_sql(_CALENDAR_LAG_SQL, LAGS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of the preceding 3, 6 and 12 rows, requiring full windows."""
    return _build_windowed_features(
        spark, data_dir, windows.rolling_stats, WINDOW_SIZES
    )


_PRECEDING_ROWS_SQL = "OVER (series ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)"
ROLLING_STATS_SQL = _build_windowed_sql(
    f"""if(count(kwh) {_PRECEDING_ROWS_SQL} = {{k}}, avg(kwh) {_PRECEDING_ROWS_SQL}, NULL) AS mean_{{k}},
        if(count(kwh) {_PRECEDING_ROWS_SQL} = {{k}}, stddev_samp(kwh) {_PRECEDING_ROWS_SQL}, NULL) AS std_{{k}}""",
    WINDOW_SIZES,
)


def calendar_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of the preceding 3, 6 and 12 months, allowing partial windows."""
    return _build_windowed_features(
        spark, data_dir, windows.calendar_rolling_stats, WINDOW_SIZES
    )


CALENDAR_ROLLING_STATS_SQL = _build_windowed_sql(
    """avg(kwh) OVER (series RANGE BETWEEN {k} PRECEDING AND 1 PRECEDING) AS mean_{k},
       stddev_samp(kwh) OVER (series RANGE BETWEEN {k} PRECEDING AND 1 PRECEDING) AS std_{k}""",
    WINDOW_SIZES,
)


def impute_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three row-based lags and impute nulls with each lag's per-series mean to avoid dropping rows."""
    return _build_windowed_features(
        spark, data_dir, features.mean_filled_lags, features.SHORT_LAGS
    )


IMPUTE_FEATURE_MEANS_SQL = f"""
SELECT {sql.SERIES}, month_start, kwh, coalesce(lagged.lag_1, m1) AS lag_1, coalesce(lagged.lag_2, m2) AS lag_2,
    coalesce(lagged.lag_3, m3) AS lag_3,
    (list_count([m1, m2, m3]) - list_count([lagged.lag_1, lagged.lag_2, lagged.lag_3]))::INT AS imputed
FROM (SELECT *, avg(lag_1) OVER series AS m1, avg(lag_2) OVER series AS m2, avg(lag_3) OVER series AS m3
      FROM ({ROW_LAGS_SQL}) WINDOW series AS (PARTITION BY {sql.SERIES})) AS lagged"""


def lag_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its 12-month lag and that lag's interactions with the month's sine and cosine."""
    return features.with_lag_interactions(
        _build_windowed_features(spark, data_dir, windows.calendar_lags, [12]), [12]
    )


LAG_INTERACTIONS_SQL = f"""
SELECT *, lag_12 * sin(pi() * month(month_start) / 6) AS lag_12_sin,
    lag_12 * cos(pi() * month(month_start) / 6) AS lag_12_cos
FROM ({_build_windowed_sql(_CALENDAR_LAG_SQL, [12])})"""


def filled_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic training table for the standard measure: month, year and three zero-filled lags."""
    return features.build_filled_lag_table(load_monthly_readings(spark, data_dir))


FILLED_LAG_FEATURES_SQL = f"""
SELECT customer_id, pod_id, month_start, kwh, month(month_start)::INT AS month_no, year(month_start)::INT AS year_no,
    coalesce(lag_1, 0) AS lag_1, coalesce(lag_2, 0) AS lag_2, coalesce(lag_3, 0) AS lag_3
FROM ({ROW_LAGS_SQL}) WHERE measure_name = 'standard_kwh' AND kwh IS NOT NULL"""


def exogenous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap-filled series with its exogenous regressors: yearly lags, calendar terms and holiday counts."""
    billing_df = table(spark, data_dir, "actual_data")
    calendar_df = build_monthly_calendar(
        billing_df, table(spark, data_dir, "extra_holidays")
    )
    lag_cols = [f"lag_{lag}" for lag in features.YEARLY_LAGS]
    features_df = features.build_exogenous_table(
        repartition_for_compute(monthly_values(billing_df), POD_KEYS), calendar_df
    )
    return features_df.select(
        *SERIES_KEYS, "month_start", "kwh", *lag_cols, *features.CALENDAR_REGRESSORS
    )


EXOGENOUS_FEATURES_SQL = f"""
SELECT lagged.*, sin(pi() * month(month_start) / 6) AS month_sin, cos(pi() * month(month_start) / 6) AS month_cos,
    (month(month_start) = 2)::INT AS is_feb, coalesce(free_days, 0)::INT AS holidays
FROM ({_build_windowed_sql(_ROW_LAG_SQL, features.YEARLY_LAGS, "dense")}) AS lagged
LEFT JOIN (SELECT month_start, count(*) AS free_days FROM ({HOLIDAYS_SQL}) GROUP BY ALL) USING (month_start)"""


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each history row's customer, pod and tariff as their share of the request's rows."""
    encoded_df = features.with_frequency_encoding(
        table(spark, data_dir, "predictive_input"), ["request_id"], ["row_seq"]
    )
    return encoded_df.select(
        "row_seq", "request_id", *features.ID_FREQUENCY_COLUMNS.values()
    )


FREQUENCY_ENCODING_SQL = """
SELECT row_seq, request_id,
    count(*) OVER (PARTITION BY request_id, customer_id) / count(*) OVER request AS customer_share,
    count(*) OVER (PARTITION BY request_id, pod_id) / count(*) OVER request AS pod_share,
    count(*) OVER (PARTITION BY request_id, tariff_id) / count(*) OVER request AS tariff_share
FROM predictive_input WINDOW request AS (PARTITION BY request_id)"""


def series_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lags and rolling window sizes for each series that passes tree model screening."""
    specs_df = with_feature_spec(
        load_request_series(spark, data_dir, observed_request_series).filter(
            is_accepted()
        )
    )
    return specs_df.select(
        *REQUEST_SERIES_KEYS, "months", "last_month", "months_to_end", "lags", "windows"
    )


SERIES_FEATURE_SPEC_SQL = f"""
SELECT * EXCLUDE (yearly), [k FOR k IN list_concat([1, 2, 3, 6], yearly) IF k < months] AS lags,
    [k FOR k IN list_concat([3, 6], yearly) IF k < months] AS windows
FROM (SELECT request_id, {sql.SERIES}, months, last_month,
          date_diff('month', last_month, end_date)::INT AS months_to_end,
          generate_series(12, months_to_end, 12)::INT[] AS yearly
      FROM ({TREE_SERIES_SCREEN_SQL}) JOIN forecast_requests USING (request_id) WHERE status = 'ok')"""


def series_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for per-series tree models: the deseasonalized target and its named features."""
    features_df = explode_feature_rows(
        load_request_series(spark, data_dir, observed_request_series).filter(
            is_accepted()
        ),
        REQUEST_SERIES_KEYS,
    )
    return features_df.select(
        *REQUEST_SERIES_KEYS,
        "month_start",
        "kwh",
        "seasonal",
        "deseasoned",
        "feature_names",
        "features",
    )


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the yearly seasonal component of each billed series using outlier-robust STL."""
    decomposed_df = seasonality.decompose(
        load_billed_series(spark, data_dir, valued_series)
    )
    history_df = explode_history(
        decomposed_df, seasonal="seasonal_values", deseasoned="deseasoned_values"
    )
    return history_df.select(
        *SERIES_KEYS, "month_start", "kwh", "seasonal", "deseasoned", "decomposed"
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billed series' typical seasonal effect by month of the year."""
    profile_df = seasonality.compute_seasonal_profile(
        seasonality.decompose(load_billed_series(spark, data_dir, valued_series))
    )
    return profile_df.select(*SERIES_KEYS, "month_no", "observations", "seasonal_kwh")


def _to_feature_arrays(
    df: DataFrame, feature_cols: list[str], *passthrough_cols: str
) -> DataFrame:
    assembled_df = df.withColumns(
        {"feature_names": lit(feature_cols), "features": array(*feature_cols)}
    )
    return assembled_df.select(
        *POD_MONTH_KEYS, "tariff_id", *passthrough_cols, "feature_names", "features"
    )


def pooled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for pooled models: one target per measure and the named features of all measures."""
    pooled = pooled_features(table(spark, data_dir, "actual_data"), stored=False)
    return _to_feature_arrays(pooled.labelled, pooled.columns, *MEASURES)


_PAST_FEATURES_SQL = ", ".join(
    [f"lag(kwh, {lag}) OVER series" for lag in LAGS]
    + [
        f"if(count(kwh) {_PRECEDING_ROWS_SQL} = {size}, {statistic}(kwh) {_PRECEDING_ROWS_SQL}, NULL)".format(
            k=size
        )
        for size in (3, 12)
        for statistic in ("avg", "stddev_samp")
    ]
)

_POOLED_ROWS_SQL = f"""
WITH {sql.SHARED_CTES},
billed AS (
    SELECT customer_id, pod_id, {sql.MONTH} AS month_start, false AS is_future,
        first(tariff_id ORDER BY loaded_at DESC, tariff_id DESC) AS tariff_id,
        {sql.format_per_measure("sum({m})::DOUBLE AS {m}")}
    FROM actual_data GROUP BY ALL),
extended AS (
    FROM billed UNION ALL BY NAME
    SELECT customer_id, pod_id, {sql.NEXT_YEAR} AS month_start, true AS is_future, tariff_id
    FROM billed WHERE billed.month_start = {sql.LATEST_MONTH}),
past AS (
    SELECT *, list_position([{sql.MEASURE_NAMES}], measure_name) AS place, [{_PAST_FEATURES_SQL}] AS own,
        [measure_name || '_' || x FOR x IN split('lag_1 lag_2 lag_3 lag_6 lag_12 mean_3 std_3 mean_12 std_12', ' ')]
            AS own_names
    FROM {sql.long_form("extended")}
    WHERE measure_name IN (SELECT measure_name FROM observed GROUP BY ALL HAVING sum(kwh) <> 0)
    WINDOW series AS (PARTITION BY {sql.SERIES} ORDER BY month_start)),
kept AS (
    SELECT customer_id, pod_id, month_start, flatten(list(own ORDER BY place)) AS numbers,
        flatten(list(own_names ORDER BY place)) AS labels, (NOT any_value(is_future))::INT AS counted
    FROM past GROUP BY ALL HAVING bool_and(is_future OR list_count(own[:5]) = 5))
SELECT *, split('time_index month_sin month_cos customer_share pod_share tariff_share', ' ') || labels AS feature_names,
    [(month_start - (SELECT min(month_start) FROM billed)) // 30,
     sin(pi() * month(month_start) / 6), cos(pi() * month(month_start) / 6),
     sum(counted) OVER (PARTITION BY customer_id) / sum(counted) OVER (),
     sum(counted) OVER (PARTITION BY pod_id) / sum(counted) OVER (),
     sum(counted) OVER (PARTITION BY tariff_id) / sum(counted) OVER ()] || [coalesce(x, 0) FOR x IN numbers] AS features
FROM kept JOIN extended USING (customer_id, pod_id, month_start)"""

POOLED_FEATURE_TABLE_SQL = f"""
SELECT customer_id, pod_id, month_start, tariff_id, {sql.MEASURE_LIST}, feature_names, features
FROM ({_POOLED_ROWS_SQL}) WHERE NOT is_future"""


def pooled_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inference rows for pooled models: each active pod's next year, with its latest tariff and features."""
    pooled = pooled_features(table(spark, data_dir, "actual_data"), stored=False)
    return _to_feature_arrays(pooled.future, pooled.columns)


POOLED_FUTURE_FRAME_SQL = f"""
SELECT customer_id, pod_id, month_start, tariff_id, feature_names, features FROM ({_POOLED_ROWS_SQL}) WHERE is_future"""
