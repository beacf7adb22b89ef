"""Hyperparameter tuning queries for the tree models."""

from pyspark.sql import DataFrame, SparkSession

from metercast.names import Method
from metercast.operators import tuning
from metercast.plans.tuning_run import SeriesTuning, best_params_table, tune_requests
from metercast.queries import sql
from metercast.queries.inputs import load_requests, table
from metercast.session import new_scratch_path
from metercast.sources.keyed_table import KeyedTable
from metercast.sources.stores import ParquetStore


def _empty_best_params(spark: SparkSession) -> KeyedTable:
    return best_params_table(spark, new_scratch_path(spark, "best-params"))


def tuning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each tree request's parameter grid, or the default grid if it has none, into all valid combinations."""
    return tuning.expand_grids(
        load_requests(spark, data_dir), table(spark, data_dir, "tuning_grids")
    ).drop("has_grid")


def _candidate_values_sql(
    param_name: str, predicate: str, fallback: str, default_grid: str
) -> str:
    valid_values = f"[x FOR x IN {param_name} IF {predicate}]"
    return f"unnest(if(grid_id IS NULL, [{default_grid}], if(len({valid_values}) > 0, {valid_values}, [{fallback}])))"


TUNING_CANDIDATES_SQL = f"""
WITH {sql.SHARED_CTES},
grids AS (FROM requests LEFT JOIN (SELECT *, request_id AS grid_id FROM tuning_grids) USING (request_id))
SELECT request_id, method, a AS n_estimators, b AS max_depth, c AS min_samples_split, d AS min_samples_leaf,
    NULL::DOUBLE AS learning_rate, NULL::DOUBLE AS subsample, NULL::DOUBLE AS colsample_bytree
FROM grids, {_candidate_values_sql("n_estimators", "x >= 1", "100", "50, 100, 150")} AS a(a),
    {_candidate_values_sql("max_depth", "x >= 1 OR x IS NULL", "NULL", "NULL, 10, 20")} AS b(b),
    {_candidate_values_sql("min_samples_split", "x >= 2", "2", "2, 4, 6")} AS c(c),
    {_candidate_values_sql("min_samples_leaf", "x >= 1", "1", "1, 2, 4")} AS d(d)
WHERE method = 'randomforest'
UNION
SELECT request_id, method, a, b, NULL, NULL, c, d, e
FROM grids, {_candidate_values_sql("n_estimators", "x >= 1", "100", "100, 200, 300")} AS a(a),
    {_candidate_values_sql("max_depth", "x >= 1", "3", "3, 5, 7, 10")} AS b(b),
    {_candidate_values_sql("learning_rate", "x > 0 AND x <= 1", "0.1", "0.01, 0.1, 0.3")} AS c(c),
    {_candidate_values_sql("subsample", "x > 0 AND x <= 1", "0.8", "0.8, 0.9, 1")} AS d(d),
    {_candidate_values_sql("colsample_bytree", "x > 0 AND x <= 1", "0.8", "0.7, 0.8, 1")} AS e(e)
WHERE method = 'xgboost'"""


def modal_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per series, the most frequent best value of each hyperparameter across folds."""
    return tuning.most_voted_params(table(spark, data_dir, "fold_scores"))


MODAL_PARAMS_SQL = f"""
WITH ballots AS (
    SELECT request_id, {sql.SERIES}, fold_no, unnest(best_params, recursive := true),
        generate_subscripts(best_params, 1) AS place
    FROM (SELECT DISTINCT * FROM fold_scores))
SELECT request_id, {sql.SERIES}, param_name, param_value, count(*)::INT AS votes,
    (sum(count(*)) OVER rivals)::INT AS total_votes
FROM ballots WHERE param_name IS NOT NULL
GROUP BY request_id, {sql.SERIES}, param_name, param_value
WINDOW rivals AS (PARTITION BY request_id, {sql.SERIES}, param_name)
QUALIFY row_number() OVER (rivals ORDER BY count(*) DESC, min([fold_no, place])) = 1"""


def best_params_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best hyperparameters, then load them for each random forest request, falling back to defaults."""
    params_table = _empty_best_params(spark)
    params_table.replace(tuning.best_fold_params(table(spark, data_dir, "fold_scores")))
    return tuning.params_or_defaults(
        load_requests(spark, data_dir), params_table.read()
    )


BEST_PARAMS_SQL = f"""
WITH {sql.SHARED_CTES},
saved AS (
    FROM fold_scores WHERE isfinite(mae)
    QUALIFY row_number() OVER (PARTITION BY request_id, measure_name ORDER BY mae, customer_id, pod_id, fold_no) = 1),
wanted AS (
    SELECT *, unnest(['n_estimators', 'max_depth', 'min_samples_split', 'min_samples_leaf']) AS name,
        unnest(['100', NULL, '2', '1']) AS fallback
    FROM (SELECT request_id, unnest([{sql.MEASURE_NAMES}]) AS measure_name FROM requests WHERE method = 'randomforest'))
SELECT request_id, measure_name, name AS param_name, if(len(found) > 0, found[1], fallback) AS param_value,
    if(len(found) > 0, 'tuned', 'default') AS origin
FROM (SELECT *, [entry.param_value FOR entry IN best_params IF entry.param_name = name] AS found
      FROM wanted LEFT JOIN saved USING (request_id, measure_name))"""


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all random forest candidates per measure for requests with a grid, and save the best."""
    return tune_requests(
        ParquetStore(spark, data_dir), _empty_best_params(spark), Method.FOREST
    )


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all gradient boosting candidates per measure for requests with a grid, and save the best."""
    return tune_requests(
        ParquetStore(spark, data_dir), _empty_best_params(spark), Method.BOOSTING
    )


def series_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all candidates per series for requests with a grid, using the three quarters before the horizon."""
    return SeriesTuning(spark, new_scratch_path(spark, "series-tuning")).run(
        ParquetStore(spark, data_dir)
    )
