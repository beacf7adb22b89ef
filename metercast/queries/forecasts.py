"""Queries that forecast the year after the latest billed month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, element_at

from metercast.functions.arrays import take_last
from metercast.functions.numbers import two_decimals
from metercast.names import MONTHS_PER_YEAR, SERIES_KEYS
from metercast.operators import arima, baselines
from metercast.operators.holidays import build_monthly_calendar
from metercast.operators.screening import STRICT_MIN_MONTHS, is_accepted, screen_series
from metercast.operators.series import dense_series, explode_forecasts, valued_series
from metercast.plans import seasonal_runs
from metercast.queries import sql
from metercast.queries.inputs import load_billed_series, table
from metercast.queries.requests import REQUEST_HISTORY_SQL
from metercast.sources.stores import ParquetStore


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with its historical mean as a baseline."""
    forecast_df = explode_forecasts(
        baselines.mean_forecast(load_billed_series(spark, data_dir, valued_series))
    )
    return forecast_df.select(*SERIES_KEYS, "month_start", "months", "forecast")


MEAN_FORECAST_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT {sql.SERIES}, {sql.NEXT_YEAR} AS month_start, count(*)::INT AS months, avg(kwh) AS forecast
FROM valued GROUP BY {sql.SERIES}"""


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with its last training value, evaluating on the last 25% of its observations."""
    forecast_df = explode_forecasts(
        baselines.naive_forecast(load_billed_series(spark, data_dir, valued_series))
    )
    return forecast_df.select(
        *SERIES_KEYS, "month_start", "forecast", "mae", "rmse", "r2"
    )


NAIVE_FORECAST_SQL = f"""
WITH {sql.SHARED_CTES},
numbered AS (
    SELECT *, row_number() OVER (series ORDER BY month_start DESC) - greatest(count(*) OVER series // 4, 1) AS back
    FROM valued WINDOW series AS (PARTITION BY {sql.SERIES})),
scored AS (
    SELECT {sql.SERIES}, level, {sql.scores("kwh", "level")}, max(abs(kwh - level)) <= 1e-8 + 1e-5 * abs(level) AS exact
    FROM numbered LEFT JOIN (SELECT {sql.SERIES}, kwh AS level FROM numbered WHERE back = 1) USING ({sql.SERIES})
    WHERE back < 1 GROUP BY {sql.SERIES}, level)
SELECT {sql.SERIES}, {sql.NEXT_YEAR} AS month_start, coalesce(level, 0)::DOUBLE AS forecast, coalesce(mae, 0) AS mae,
    coalesce(rmse, 0) AS rmse, CASE WHEN level IS NULL THEN 0 WHEN exact THEN 1 ELSE r2 END AS r2
FROM scored"""


def _predict_weighted_blend(features: dict[str, Column]) -> Column:
    last_year = coalesce(features["lag_12"], features["mean_3"])
    return 0.3 * features["lag_1"] + 0.2 * features["mean_3"] + 0.5 * last_year


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    model: baselines.OneStepModel = _predict_weighted_blend,
) -> DataFrame:
    """Apply a one-step model recursively, feeding each prediction into the next month's lags and rolling window."""
    forecast_df = baselines.roll_forward(
        load_billed_series(spark, data_dir, valued_series),
        model,
        lags=(1, 12),
        windows=(3,),
    )
    return forecast_df.select(
        *SERIES_KEYS, "month_start", "lag_1", "lag_12", "mean_3", "forecast"
    )


RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {sql.SHARED_CTES},
known AS (
    SELECT {sql.SERIES}, map(list(date_diff('month', month_start, {sql.LATEST_MONTH})), list(kwh::DOUBLE)) AS by_age
    FROM valued GROUP BY {sql.SERIES}),
path AS (
    SELECT {sql.SERIES}, 0 AS step, [by_age[age] FOR age IN range(12)] AS recent FROM known WHERE by_age[0] IS NOT NULL
    UNION ALL
    SELECT {sql.SERIES}, step + 1,
        [0.3 * recent[1] + 0.2 * list_avg(recent[:3]) + 0.5 * coalesce(recent[12], list_avg(recent[:3]))] || recent
    FROM path WHERE step < 12)
SELECT {sql.SERIES}, ({sql.LATEST_MONTH} + to_months(step))::DATE AS month_start, recent[2] AS lag_1,
    recent[13] AS lag_12, list_avg(recent[2:4]) AS mean_3, recent[1] AS forecast
FROM path WHERE step > 0"""


def bridge_gap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal naive forecast with drift, forecasting through the gap for pods whose history ends early."""
    series_df = screen_series(
        load_billed_series(spark, data_dir, dense_series),
        MONTHS_PER_YEAR + 1,
        bridge_gaps=True,
    )
    forecast_df = explode_forecasts(
        baselines.seasonal_naive_forecast(series_df, drift=True)
    )
    rounded_forecast = two_decimals(col("forecast")).alias("forecast")
    return forecast_df.select(
        *SERIES_KEYS, "month_start", "gap_months", "status", rounded_forecast
    )


BRIDGE_GAP_FORECAST_SQL = f"""
WITH RECURSIVE {sql.SHARED_CTES},
path AS (
    SELECT {sql.SERIES}, max(month_start) AS month_start,
        date_diff('month', max(month_start), {sql.LATEST_MONTH})::INT AS gap_months,
        {sql.series_status_expr(sql.LATEST_MONTH, 13, "bridged")} AS status,
        list(kwh::DOUBLE ORDER BY month_start DESC)[:13] AS recent
    FROM dense GROUP BY {sql.SERIES}
    UNION ALL
    SELECT {sql.SERIES}, (month_start + INTERVAL 1 MONTH)::DATE, gap_months, status,
        [recent[1] + recent[12] - recent[13]] || recent[:12]
    FROM path WHERE month_start < {sql.LATEST_MONTH} + INTERVAL 12 MONTH)
SELECT * EXCLUDE (recent), if(status IN ('ok', 'bridged'), round(recent[1], 2), 0) AS forecast
FROM path WHERE month_start > {sql.LATEST_MONTH}"""


def log_scale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal naive forecast with drift on the log scale.

    The log transform makes seasonality and year-over-year growth multiplicative and keeps forecasts positive.
    """
    series_df = screen_series(
        load_billed_series(spark, data_dir, dense_series), MONTHS_PER_YEAR + 1
    )
    forecast_df = explode_forecasts(
        baselines.seasonal_naive_forecast(series_df, drift=True, log_scale=True)
    )
    return forecast_df.select(*SERIES_KEYS, "month_start", "status", "forecast")


LOG_SCALE_FORECAST_SQL = f"""
WITH {sql.SHARED_CTES},
series AS (
    SELECT {sql.SERIES}, {sql.series_status_expr(sql.LATEST_MONTH, 13)} AS screened, min(kwh) AS lowest,
        list(kwh::DOUBLE + 1e-6 ORDER BY month_start) AS v
    FROM dense GROUP BY {sql.SERIES})
SELECT {sql.SERIES}, month_start, if(screened = 'ok' AND lowest < 0, 'ModelFitFailure', screened) AS status,
    if(status = 'ok', v[step - 13] * v[-1] / v[-13], 0) AS forecast
FROM (SELECT *, {sql.NEXT_YEAR} AS month_start, unnest(range(1, 13)) AS step FROM series)"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ARIMA(1,1,0) forecast and 95% prediction interval for each active series."""
    series_df = screen_series(load_billed_series(spark, data_dir, dense_series)).filter(
        is_accepted()
    )
    fitted_df = arima.forecast_arima(
        arima.with_orders(series_df, (1, 1, 0))
    ).withColumn("phi", col("ar")[0])
    forecast_df = explode_forecasts(
        fitted_df, lower_kwh="lower_bounds", upper_kwh="upper_bounds"
    )
    return forecast_df.select(
        *SERIES_KEYS,
        "month_start",
        "phi",
        "sigma2",
        "forecast",
        "lower_kwh",
        "upper_kwh",
    )


def arimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active series with enough history using regression with AR(1) errors.

    The regressors are the 12-month lag, calendar terms and holiday counts.
    """
    billing_df = table(spark, data_dir, "actual_data")
    extra_holidays_df = table(spark, data_dir, "extra_holidays")
    series_df = screen_series(
        load_billed_series(spark, data_dir, dense_series), STRICT_MIN_MONTHS
    ).filter(is_accepted())
    regressors_df = arima.with_yearly_regressors(
        series_df,
        build_monthly_calendar(billing_df, extra_holidays_df, MONTHS_PER_YEAR),
    )
    fitted_df = arima.forecast_arima(
        arima.with_orders(regressors_df, (1, 0, 0)), regressors="regressors"
    )
    future_holidays = take_last(
        element_at("regressors", -1), col("horizon_months")
    ).cast("array<int>")
    forecast_df = explode_forecasts(
        fitted_df.withColumns({"phi": col("ar")[0], "counts": future_holidays}),
        holidays="counts",
    )
    return forecast_df.select(
        *SERIES_KEYS, "month_start", "holidays", "coefficients", "phi", "forecast"
    )


def backtest_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three baseline models on each series' last three 3-month folds and flag the best one."""
    return baselines.backtest(load_billed_series(spark, data_dir, dense_series))


BACKTEST_MODEL_CHOICE_SQL = f"""
WITH {sql.SHARED_CTES},
series AS (
    SELECT {sql.SERIES}, list(kwh::DOUBLE ORDER BY month_start) AS v
    FROM dense GROUP BY ALL HAVING count(*) >= 21 AND count(DISTINCT kwh) > 1),
misses AS (
    SELECT {sql.SERIES}, fold, unnest([1, 2, 3]) AS place,
        v[known + 1 + i % 3] - unnest([v[known + 1 + i % 3 - 12], v[known], list_avg(v[1:known])]) AS miss
    FROM (SELECT *, i // 3 AS fold, len(v) - 9 + 3 * fold AS known FROM (SELECT *, unnest(range(9)) AS i FROM series))),
scores AS (
    SELECT {sql.SERIES}, place, avg(fold_mae) AS mae, avg(fold_rmse) AS rmse,
        avg(fold_mae) <= min(avg(fold_mae)) OVER (PARTITION BY {sql.SERIES}) + 1e-6 AS near_best
    FROM (SELECT {sql.SERIES}, place, fold, avg(abs(miss)) AS fold_mae, sqrt(avg(miss ** 2)) AS fold_rmse
          FROM misses GROUP BY ALL)
    GROUP BY {sql.SERIES}, place)
SELECT {sql.SERIES}, ['seasonal', 'last', 'mean'][place] AS model, mae, rmse,
    row_number() OVER (PARTITION BY {sql.SERIES} ORDER BY near_best DESC, place) = 1 AS is_best
FROM scores"""


def forecast_selected_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal naive forecast over each request's horizon for its selected customers and measures."""
    return seasonal_runs.forecast_selections(ParquetStore(spark, data_dir))


def build_seasonal_naive_sql(relation: str) -> str:
    """Build the SQL for a seasonal naive forecast table from a relation of gap-filled request series."""
    return f"""
    SELECT request_id, customer_id, pod_id, month_start,
        {sql.format_per_measure("max(forecast) FILTER (measure_name = '{m}')::DOUBLE AS {m}")}
    FROM (SELECT *, if(status = 'ok', v[date_diff('month', horizon_start, month_start) % 12 - 12], 0) AS forecast
          FROM (SELECT request_id, {sql.SERIES}, horizon_start, list(kwh ORDER BY month_start) AS v,
                    {sql.series_status_expr("horizon_start - INTERVAL 1 MONTH")} AS status
                FROM {relation} GROUP BY request_id, {sql.SERIES}, horizon_start)
          JOIN horizon_rows USING (request_id))
    GROUP BY ALL"""


FORECAST_SELECTED_MEASURES_SQL = f"""
WITH {sql.SHARED_CTES},
selected AS (FROM ({REQUEST_HISTORY_SQL}) JOIN horizons USING (request_id) WHERE month_start < horizon_start)
{build_seasonal_naive_sql(sql.fill_missing_months("selected", f"request_id, {sql.SERIES}, horizon_start"))}"""
