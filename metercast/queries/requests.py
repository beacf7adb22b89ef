"""Queries over forecast tasks and requests."""

from pyspark.sql import DataFrame, SparkSession

from metercast.names import REQUEST_POD_KEYS, REQUEST_SERIES_KEYS, Method
from metercast.operators import parameters, readings, requests
from metercast.operators.measures import unpivot_measures
from metercast.queries import sql
from metercast.queries.inputs import load_requests, table

_TASK_COLUMNS = (
    "task_id",
    "request_id",
    "created_at",
    "method_id",
    "method",
    "start_date",
    "end_date",
    "model_parameters",
    "region_name",
    "request_status",
    "customer_json",
    "var_json",
)


def resolve_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task's request and method from its earliest submission that references a valid request."""
    tasks_df = table(spark, data_dir, "forecast_tasks")
    return requests.resolve_tasks(tasks_df, load_requests(spark, data_dir)).select(
        *_TASK_COLUMNS
    )


RESOLVE_TASKS_SQL = (
    f"WITH {sql.SHARED_CTES} SELECT {', '.join(_TASK_COLUMNS)} FROM resolved"
)


def input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tasks are ready to forecast and why the others fail validation, without fitting any models."""
    tasks_df = table(spark, data_dir, "forecast_tasks")
    history_df = table(spark, data_dir, "predictive_input")
    validated_df = requests.validate_tasks(
        tasks_df, load_requests(spark, data_dir), history_df
    )
    return validated_df.select(
        "task_id", "request_id", "method", "outcome", "horizon_months"
    )


INPUT_GATE_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT task_id, request_id, method,
    CASE WHEN request_id IS NULL THEN 'EmptyConfigResult' WHEN readings IS NULL THEN 'EmptyQueryResult'
         WHEN coalesce(method, '') NOT IN ('arima', 'sarima', 'randomforest', 'xgboost') THEN 'UnknownMethod'
         WHEN horizon_start IS NULL THEN 'EmptyHorizon' ELSE 'ready' END AS outcome,
    if(outcome = 'ready', horizon_months, 0)::INT AS horizon_months
FROM (SELECT DISTINCT task_id FROM forecast_tasks) LEFT JOIN resolved USING (task_id)
LEFT JOIN (SELECT request_id, count(*) AS readings FROM predictive_input GROUP BY ALL) USING (request_id)
LEFT JOIN horizons USING (request_id)"""


def preview_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five task rows as a preview of the source table."""
    return readings.preview(
        table(spark, data_dir, "forecast_tasks"),
        ["task_id", "created_at", "request_id"],
    )


PREVIEW_TASKS_SQL = "FROM forecast_tasks ORDER BY task_id, created_at NULLS FIRST, request_id NULLS FIRST LIMIT 5"


def request_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's forecast horizon into one row per month."""
    horizon_df = requests.explode_horizon(table(spark, data_dir, "forecast_requests"))
    return horizon_df.select("request_id", "month_start", "step", "horizon_months")


REQUEST_HORIZONS_SQL = f"""
WITH {sql.SHARED_CTES}
SELECT request_id, month_start, (date_diff('month', horizon_start, month_start) + 1)::INT AS step,
    horizon_months::INT AS horizon_months
FROM horizon_rows JOIN horizons USING (request_id)"""


def request_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the selected customers and measures from each request's JSON columns."""
    return requests.explode_selections(table(spark, data_dir, "forecast_requests"))


REQUEST_SELECTIONS_SQL = """
WITH documents AS (
    SELECT request_id, kind, TRY_CAST(text AS JSON) AS document
    FROM (SELECT request_id, customer_json AS customer, var_json AS measure FROM forecast_requests)
    UNPIVOT (text FOR kind IN (customer, measure))),
lists AS (
    SELECT request_id, kind, member.value AS list, member.type
    FROM documents, json_each(document) AS member
    WHERE json_type(document) = 'OBJECT' AND (kind = 'customer' OR member.key = 'VariableID')
    QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, kind, member.key))
SELECT DISTINCT request_id, kind, element.value ->> '$' AS item
FROM lists, json_each(list) AS element
WHERE lists.type = 'ARRAY'
    AND CASE WHEN element.type = 'VARCHAR' THEN item <> '' ELSE element.type LIKE '%BIGINT' AND item <> '0' END"""


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's monthly history from the billing lines for its selected customers and measures."""
    selections_df = requests.resolve_selections(
        table(spark, data_dir, "forecast_requests")
    )
    monthly_df = requests.get_selected_readings(
        table(spark, data_dir, "actual_data"), selections_df, readings.monthly_sums
    )
    long_df = unpivot_measures(
        monthly_df, [*REQUEST_POD_KEYS, "month_start", "measure_names"]
    )
    return requests.filter_selected_measures(long_df).select(
        *REQUEST_SERIES_KEYS, "month_start", "kwh"
    )


REQUEST_HISTORY_SQL = f"""
WITH {sql.SHARED_CTES}, selections AS ({REQUEST_SELECTIONS_SQL}),
listed AS (SELECT request_id, list(item) AS wanted FROM selections WHERE kind = 'measure' GROUP BY ALL)
SELECT request_id, {sql.SERIES}, month_start, kwh
FROM selections JOIN observed ON kind = 'customer' AND item = customer_id LEFT JOIN listed USING (request_id)
WHERE wanted IS NULL OR (list_has_all([{sql.MEASURE_NAMES}], wanted) AND list_contains(wanted, measure_name))"""


def request_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, pods and customers in each request's history."""
    return readings.count_entities(table(spark, data_dir, "predictive_input"))


REQUEST_ENTITIES_SQL = """
FROM (SELECT request_id, customer_id, count(*) AS reading_rows, count(DISTINCT pod_id) AS pods
      FROM predictive_input GROUP BY ALL)
JOIN (SELECT request_id, count(DISTINCT customer_id) AS request_customers, count(DISTINCT pod_id) AS request_pods
      FROM predictive_input GROUP BY ALL) USING (request_id)"""


def request_arima_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model orders and their origin for each ARIMA and SARIMA request."""
    orders_df = parameters.with_arima_orders(
        load_requests(spark, data_dir, *Method.ARIMA_FAMILY)
    )
    return orders_df.select("request_id", "method", *parameters.ARIMA_ORDERS, "origin")


_FIELDS_SQL = r"""
fields AS (
    SELECT *, regexp_full_match(coalesce(model_parameters, ''), '[\s\v]*') AS blank,
        [[lower(trim(field, ' ')) FOR field IN split(text, ',')]
            FOR text IN regexp_extract_all(model_parameters, '\(([^)]*)\)', 1)] AS groups
    FROM requests)"""

REQUEST_ARIMA_ORDERS_SQL = f"""
WITH {sql.SHARED_CTES}, {_FIELDS_SQL},
orders AS (
    SELECT request_id, method,
        CASE WHEN blank THEN 'default'
             WHEN len(groups[1]) = 3 AND coalesce(len(groups[2]), 4) = 4
                AND list_bool_and([regexp_full_match(x, '[0-9]{{1,9}}') FOR x IN flatten(groups[:2])]) THEN 'given'
             ELSE 'unparsed' END AS origin,
        CASE WHEN origin = 'given' THEN TRY_CAST(flatten(groups[:2]) AS INT[])
             WHEN origin = 'unparsed' THEN [0, 0, 0, 0, 0, 0, 0]
             WHEN method = 'arima' THEN [3, 3, 3] ELSE [1, 1, 1, 1, 1, 1, 4] END AS o
    FROM fields WHERE method IN ('arima', 'sarima'))
SELECT request_id, method, o[1] AS p, o[2] AS d, o[3] AS q,
    o[4] AS seasonal_p, o[5] AS seasonal_d, o[6] AS seasonal_q, o[7] AS period, origin
FROM orders"""


def request_forest_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters of each random forest request, with their origin and a validity flag."""
    params_df = parameters.with_forest_settings(
        load_requests(spark, data_dir, Method.FOREST)
    )
    return params_df.select(
        "request_id", *parameters.FOREST_SETTINGS, "origin", "usable"
    )


REQUEST_FOREST_PARAMS_SQL = rf"""
WITH {sql.SHARED_CTES}, {_FIELDS_SQL},
settings AS (
    SELECT request_id,
        CASE WHEN len(split(coalesce(model_parameters, ''), ',')) < 6 THEN 'default'
             WHEN len(groups[1]) = 6
                AND list_bool_and([regexp_full_match(x, '[+-]?\d{{1,9}}') FOR x IN groups[1][:4]])
                AND regexp_full_match(groups[1][5], 'sqrt|log2|none||[+-]?(\d{{1,9}}|\d+\.\d*|\.\d+)') THEN 'given'
             ELSE 'unparsed' END AS origin,
        CASE origin WHEN 'given' THEN groups[1] WHEN 'default' THEN split('50,10,2,1,3,true', ',')
             ELSE split('100,10,2,1,5,true', ',') END AS s
    FROM fields WHERE method = 'randomforest')
SELECT request_id, s[1]::INT AS trees, CASE WHEN s[2]::INT > 0 THEN s[2]::INT END AS max_depth,
    s[3]::INT AS min_split, s[4]::INT AS min_leaf,
    CASE WHEN s[5] IN ('sqrt', 'log2') THEN s[5] WHEN s[5] IN ('none', '') THEN 'all'
         WHEN s[5] LIKE '%.%' THEN 'fraction' ELSE 'count' END AS feature_rule,
    TRY_CAST(s[5] AS DOUBLE) AS feature_value, s[6] IN ('true', 'tru', '1', 'yes') AS bootstrap, origin,
    trees > 0 AND min_leaf > 0 AND min_split > 1 AND coalesce(feature_value, 1) > 0
        AND (feature_rule <> 'fraction' OR feature_value <= 1) AS usable
FROM settings"""


def request_boosting_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters of each gradient boosting request, with their origin and a validity flag."""
    params_df = parameters.with_boosting_settings(
        load_requests(spark, data_dir, Method.BOOSTING)
    )
    return params_df.select(
        "request_id", *parameters.BOOSTING_SETTINGS, "origin", "usable"
    )


REQUEST_BOOSTING_PARAMS_SQL = rf"""
WITH {sql.SHARED_CTES}, {_FIELDS_SQL},
settings AS (
    SELECT request_id,
        CASE WHEN blank THEN 'default'
             WHEN len(groups[1]) = 5 AND list_bool_and([
                regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                AND coalesce(abs(TRY_CAST(x AS DOUBLE)) < 1e9, false) FOR x IN groups[1]]) THEN 'given'
             ELSE 'unparsed' END AS origin,
        CASE origin WHEN 'given' THEN TRY_CAST(groups[1] AS DOUBLE[]) WHEN 'default' THEN [5, 2, 0.3, 0.3, 0.8]
             ELSE [0, 0, 0, 0, 0] END AS s
    FROM fields WHERE method = 'xgboost')
SELECT request_id, trunc(s[1])::INT AS trees, CASE WHEN s[2] >= 1 THEN trunc(s[2])::INT END AS max_depth,
    s[3] AS learning_rate, s[4] AS row_share, s[5] AS feature_share, origin,
    trees > 0 AND list_min(s[3:]) > 0 AND list_max(s[3:]) <= 1 AS usable
FROM settings"""
