"""End-to-end tests of output rows and invariants for queries with no SQL equivalent, on sample and edge-case data."""

import numpy as np
import pandas as pd
import pytest

from metercast.names import POD_MONTH_KEYS, REQUEST_SERIES_KEYS, SERIES_KEYS, Method
from metercast.operators.features import LAG_FEATURES
from metercast.queries import (
    evaluation,
    features,
    jobs,
    lag_forest,
    readings,
    screening,
    sql,
    tuning,
)
from tests.comparing import assert_matches_sql, to_sorted_pandas, run_sql


@pytest.mark.parametrize(
    ("job", "method", "screen"),
    [
        (jobs.arima_forecast_job, Method.ARIMA, screening.DENSE_SERIES_SCREEN_SQL),
        (jobs.sarima_forecast_job, Method.SARIMA, screening.DENSE_SERIES_SCREEN_SQL),
        (jobs.forest_forecast_job, Method.FOREST, screening.TREE_SERIES_SCREEN_SQL),
        (jobs.boosted_forecast_job, Method.BOOSTING, screening.TREE_SERIES_SCREEN_SQL),
    ],
    ids=Method.ALL,
)
def test_job_covers_every_series_and_month_and_fits_models(
    spark, odd_dir, job, method, screen
):
    result_df = job(spark, odd_dir)
    expected_sql = f"""
        WITH {sql.SHARED_CTES}
        SELECT request_id, {sql.SERIES}, month_start, status FROM ({screen}) JOIN horizon_rows USING (request_id)
        WHERE request_id IN (SELECT request_id FROM resolved WHERE method = '{method}')"""
    assert_matches_sql(
        result_df.select(*REQUEST_SERIES_KEYS, "month_start", "status"),
        expected_sql,
        odd_dir,
    )

    pdf = to_sorted_pandas(result_df, "request_id").fillna(0)
    assert pdf.fitted[pdf.status == "ok"].mean() > 0.5
    assert not pdf[~pdf.fitted][["forecast", "rmse", "r2"]].any(axis=None)
    for _, group in pdf.groupby("request_id"):
        assert set(group.published) == {
            group.forecast.any() and group[["rmse", "r2"]].any(axis=None)
        }


def test_feature_table_has_complete_rows_for_valid_series(spark, odd_dir):
    pdf = to_sorted_pandas(
        features.series_feature_table(spark, odd_dir),
        *REQUEST_SERIES_KEYS,
        "month_start",
    )
    assert np.isfinite(np.concatenate(pdf.features)).all()
    assert list(pdf.features.map(len)) == list(pdf.feature_names.map(len))
    linear_series = pdf[pdf.pod_id == "straight line"]
    assert list(linear_series.kwh) == list(range(240, 360, 10))
    np.testing.assert_allclose(
        np.stack(linear_series.features)[:, 0], linear_series.kwh - 10, atol=1e-6
    )


@pytest.mark.parametrize("job", [jobs.pooled_forest_job, jobs.pooled_boosted_job])
def test_pooled_models_explain_most_holdout_variance(spark, sample_dir, job):
    pdf = to_sorted_pandas(job(spark, sample_dir), *SERIES_KEYS)
    assert (
        len(pdf)
        == 12 * run_sql(screening.STRICT_SERIES_VALIDITY_SQL, sample_dir).num_rows
    )
    assert (pdf.forecast >= 0).all() and not pdf.forecast[pdf.stale].any()
    assert pdf.groupby("measure_name").r2.max().median() > 0.5


def test_loaded_models_match_trained_model_predictions(spark, odd_dir):
    pdf = to_sorted_pandas(jobs.pooled_model_reuse(spark, odd_dir), *SERIES_KEYS)
    assert len(pdf) > 0 and pdf.trained_prediction.equals(pdf.loaded_prediction)


@pytest.mark.parametrize(
    "search", [tuning.forest_grid_search, tuning.boosted_grid_search]
)
def test_grid_search_marks_lowest_mae_as_best(spark, odd_dir, search):
    scores = to_sorted_pandas(search(spark, odd_dir), "mae")
    assert len(scores) > 0 and scores.mae.between(0, scores.rmse).all()
    for _, group in scores.groupby(["request_id", "measure_name"]):
        assert list(group.mae[group.is_best]) == [group.mae.min()]


@pytest.fixture(scope="module")
def lag_rows(sample_dir) -> pd.DataFrame:
    return (
        run_sql(features.FILLED_LAG_FEATURES_SQL, sample_dir)
        .to_pandas()
        .sort_values(list(POD_MONTH_KEYS))
    )


def test_shap_values_and_base_value_sum_to_prediction(spark, sample_dir, lag_rows):
    pdf = to_sorted_pandas(
        lag_forest.shap_contributions(spark, sample_dir), *POD_MONTH_KEYS
    )
    contributions = pdf[[f"shap_{name}" for name in LAG_FEATURES]]
    assert list(pdf.kwh) == list(lag_rows.kwh) and pdf.base_value.nunique() == 1
    np.testing.assert_allclose(
        pdf.base_value + contributions.sum(axis=1), pdf.prediction, atol=1e-6
    )
    assert contributions.abs().mean().idxmax().startswith("shap_lag")


def test_lag_features_are_most_important_in_lag_forest(spark, sample_dir):
    importance = to_sorted_pandas(
        lag_forest.feature_importance(spark, sample_dir), "feature"
    ).set_index("feature")
    assert importance.impurity.idxmax().startswith(
        "lag"
    ) and importance.permutation.idxmax().startswith("lag")
    steps = to_sorted_pandas(
        lag_forest.feature_elimination(spark, sample_dir), "feature_count"
    )
    assert steps.features[0][0].startswith("lag") and steps.is_chosen.sum() == 1
    curve = to_sorted_pandas(
        lag_forest.partial_dependence(spark, sample_dir).where("feature = 'lag_1'"),
        "point_no",
    )
    assert len(curve) == 100 and curve.mean_prediction[99] > curve.mean_prediction[0]


def test_lag_forest_generalizes_to_unseen_rows(spark, sample_dir, lag_rows):
    assert (
        to_sorted_pandas(lag_forest.oob_curve(spark, sample_dir), "trees").oob_r2[49]
        > 0.7
    )
    curve = to_sorted_pandas(
        lag_forest.learning_curve(spark, sample_dir), "train_permille"
    )
    assert curve.train_mse[4] < curve.validation_mse[4] < 0.3 * lag_rows.kwh.var()


def test_approximate_queries_match_exact_groups_and_row_counts(spark, odd_dir):
    counts_df = readings.approx_entity_counts(spark, odd_dir)
    expected_sql = f"SELECT {sql.MONTH} AS month_start, tariff_id, count(*) AS line_count FROM actual_data GROUP BY ALL"
    assert_matches_sql(counts_df.drop("customers", "pods"), expected_sql, odd_dir)
    expected_sql = """
        SELECT measure_name, metric, count(*) AS scores
        FROM (SELECT DISTINCT * FROM fold_scores) UNPIVOT (score FOR metric IN (mae, rmse, r2))
        WHERE isfinite(score) GROUP BY ALL"""
    quantiles_df = evaluation.approx_score_quantiles(spark, odd_dir)
    assert_matches_sql(
        quantiles_df.select("measure_name", "metric", "scores"), expected_sql, odd_dir
    )
