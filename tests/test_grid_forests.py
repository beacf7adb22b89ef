"""Tests for grid forests and their explanations against row-level reference computations."""

from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col, lit

from metercast.functions.arrays import generate_array
from metercast.names import POD_KEYS, POD_MONTH_KEYS
from metercast.operators import explain, grid_forests, validation
from metercast.operators.grid_forests import (
    ForestParams,
    GridTable,
    compute_bootstrap_sums,
    fit_grid_forests,
    is_in_bag,
)
from metercast.operators.large_trees import split_large_nodes
from metercast.queries import features, lag_forest
from tests.comparing import to_sorted_pandas, run_sql
from tests.plain_trees import reference_tree_predictions

FEATURES = ["weak", "strong", "noise", "constant"]
SHAPE = ForestParams(trees=12, max_depth=5, split_features=3)
ROWS = 1203


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(0)
    columns = {
        "id": np.arange(ROWS),
        "weak": rng.integers(2020, 2026, ROWS),
        "strong": rng.lognormal(3, 0.8, ROWS).round(2),
        "noise": rng.integers(0, 4, ROWS),
        "constant": 1.0,
    }
    pdf = pd.DataFrame(columns)
    pdf["kwh"] = pdf.strong + 4 * (pdf.weak - 2020) + rng.normal(size=ROWS)
    return GridTable.of(spark.createDataFrame(pdf), FEATURES, ["id"])


@pytest.fixture(scope="module")
def forest(table):
    return fit_grid_forests(table, SHAPE)


@pytest.fixture(scope="module")
def rows(table):
    return to_sorted_pandas(
        table.rows.withColumn("in_bag", generate_array(lit(SHAPE.trees), is_in_bag)),
        "id",
    )


def predict(forest, pdf: pd.DataFrame, forest_index: int = 0) -> np.ndarray:
    return forest.values(
        sum(forest.grid.encode(name, pdf[name].to_numpy()) for name in FEATURES),
        forest_index,
    )


def test_grid_preserves_low_cardinality_values_and_caps_bin_count(table, rows):
    bins = table.grid.decode(rows.cell.to_numpy())
    assert list(bins[:, 0]) == list(rows.weak - 2020)
    assert list(bins[:, 1]) == list(
        np.searchsorted(table.grid.edges["strong"], rows.strong)
    )
    assert 25 < len(set(bins[:, 1])) <= 32


def test_distributed_tree_training_matches_single_task_training(table, forest, rows):
    assert table.cells > 450
    distributed = fit_grid_forests(replace(table, task_cells=250), SHAPE)
    np.testing.assert_allclose(
        distributed.tree_values(rows.cell.to_numpy()),
        forest.tree_values(rows.cell.to_numpy()),
    )
    assert distributed.impurity_importance() == pytest.approx(
        forest.impurity_importance()
    )


def test_nodes_are_split_until_within_task_row_limit(spark):
    samples_df = spark.range(4000).selectExpr(
        "0 AS model",
        "0 AS tree",
        "'' AS path",
        "struct(1D AS scale) AS settings",
        "1L AS weight",
        "array(double(id % 1000)) AS features",
        "double(id % 1000) AS total",
    )
    result = split_large_nodes(samples_df, task_rows=1000)
    assert dict(result.splits.select("path", "threshold").collect()) == {
        "": 499.5,
        "0": 249.5,
        "1": 749.5,
    }
    assert dict(result.small.groupBy("path").count().collect()) == dict.fromkeys(
        ["00", "01", "10", "11"], 1000
    )


def test_tree_fit_on_cell_sums_matches_tree_fit_on_bootstrap_sample(table):
    sums = to_sorted_pandas(compute_bootstrap_sums(table, [lit(True)], 1), "cell")
    assert sums.weight_0.sum() == pytest.approx(ROWS, rel=0.1)
    sample = sums.loc[sums.index.repeat(sums.weight_0)]
    cells = sample.cell.to_numpy()
    targets = (sample.total_0 / sample.weight_0).to_numpy()
    tree = fit_grid_forests(table, ForestParams(1, 3, len(FEATURES)))
    np.testing.assert_allclose(
        tree.values(cells),
        reference_tree_predictions(table.grid.decode(cells), targets, 3),
    )


def test_forest_does_not_depend_on_partitioning(table, forest, rows):
    refitted = fit_grid_forests(
        GridTable.of(table.rows.repartition(3), FEATURES, ["id"]), SHAPE
    )
    np.testing.assert_allclose(predict(refitted, rows), predict(forest, rows))


def test_node_limit_is_enforced_before_broadcast(table, monkeypatch):
    assert (
        len(fit_grid_forests(table, ForestParams(max_depth=25)).tree_numbers[0]) == 50
    )
    monkeypatch.setattr(grid_forests, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="nodes"):
        fit_grid_forests(table, SHAPE)


def expectation(
    trees, node: int, bins: np.ndarray, known_features: tuple[int, ...]
) -> float:
    left = trees.left[node]
    if left == node:
        return trees.value[node]
    if trees.feature[node] in known_features:
        return expectation(
            trees,
            left + (bins[trees.feature[node]] > trees.threshold[node]),
            bins,
            known_features,
        )
    return (
        sum(
            trees.weight[n] * expectation(trees, n, bins, known_features)
            for n in (left, left + 1)
        )
        / trees.weight[node]
    )


def test_shap_values_match_mean_marginal_contributions_over_all_permutations(
    table, forest, rows
):
    shap = to_sorted_pandas(explain.compute_shap_values(table, forest), "id")
    contributions = shap[[f"shap_{name}" for name in FEATURES]].to_numpy()
    trees = forest.trees()
    np.testing.assert_allclose(shap.prediction, predict(forest, rows))
    np.testing.assert_allclose(
        shap.base_value + contributions.sum(axis=1), shap.prediction
    )
    for row_index, bins in enumerate(table.grid.decode(shap.cell.to_numpy()[:3])):
        expected = np.zeros(4)
        for order in permutations(range(4)):
            means = [
                np.mean(
                    [expectation(trees, root, bins, order[:k]) for root in trees.roots]
                )
                for k in range(5)
            ]
            expected[list(order)] += np.diff(means) / 24
        np.testing.assert_allclose(contributions[row_index], expected, atol=1e-9)


def test_feature_importance_ranks_features_by_signal_strength(table, forest, rows):
    importance = to_sorted_pandas(
        explain.compute_feature_importance(table, forest), "importance_rank"
    ).set_index("feature")
    assert list(importance.index) == ["strong", "weak", "noise", "constant"]
    assert (
        importance.impurity.sum() == pytest.approx(1)
        and not importance.loc["constant", ["impurity", "permutation"]].any()
    )

    def mse(features_pdf: pd.DataFrame) -> float:
        return np.mean((rows.kwh - predict(forest, features_pdf)) ** 2)

    for name in ("strong", "weak"):
        permuted_pdfs = [
            rows.assign(**{name: np.random.default_rng(seed).permutation(rows[name])})
            for seed in range(30)
        ]
        expected = (
            np.mean([mse(pdf) for pdf in permuted_pdfs]) - mse(rows)
        ) / rows.kwh.var(ddof=0)
        assert importance.permutation[name] == pytest.approx(expected, rel=0.1)


def test_partial_dependence_and_ice_curves_match_brute_force(table, forest, rows):
    grid_points = {
        name: explain.get_feature_grid_points(table, name)
        for name in ("weak", "strong")
    }
    assert grid_points["weak"] == list(range(2020, 2026))
    bounds = np.quantile(rows.strong, [0.05, 0.95], method="inverted_cdf")
    np.testing.assert_allclose(grid_points["strong"], np.linspace(*bounds, 100))

    pdp = to_sorted_pandas(
        explain.partial_dependence(table, forest, grid_points), "feature", "point_no"
    )
    assert list(pdp.grid_value) == grid_points["strong"] + grid_points["weak"]
    expected = [
        predict(forest, rows.assign(**{point.feature: point.grid_value})).mean()
        for point in pdp.itertuples()
    ]
    np.testing.assert_allclose(pdp.mean_prediction, expected)

    ice = to_sorted_pandas(
        explain.individual_curves(table, forest, grid_points, sample_size=7).where(
            "feature = 'weak'"
        ),
        "id",
    )
    assert len(ice) == 7 * 6
    modified_pdf = rows.loc[ice.id].assign(weak=ice.grid_value.to_numpy())
    np.testing.assert_allclose(ice.prediction, predict(forest, modified_pdf))


def test_oob_curve_excludes_in_bag_predictions(table, forest, rows):
    oob_predictions = np.ma.array(
        forest.tree_values(rows.cell.to_numpy()), mask=np.stack(rows.in_bag).T
    )
    curve = to_sorted_pandas(validation.compute_oob_curve(table, SHAPE), "trees")
    assert (
        list(curve.trees) == list(range(1, 13))
        and 0.3 < curve.scored_rows[0] / ROWS < 0.44
    )
    for point in curve.itertuples():
        means = oob_predictions[: point.trees].mean(axis=0)
        actuals = rows.kwh[~np.ma.getmaskarray(means)]
        assert (point.total_rows, point.scored_rows) == (ROWS, len(actuals))
        assert point.oob_r2 == pytest.approx(
            1 - np.mean((actuals - means.compressed()) ** 2) / actuals.var(ddof=0)
        )


def test_learning_curve_trains_on_the_first_rows_outside_each_fold(table, rows):
    curve = to_sorted_pandas(
        validation.compute_learning_curve(table, ["id"], (325, 1000), shape=SHAPE),
        "train_permille",
    )
    assert list(curve.train_rows) == [312, 962]
    folds = np.array_split(np.arange(ROWS), 5)
    train_ids = [np.setdiff1d(np.arange(ROWS), fold)[:312] for fold in folds]
    train_filters = [
        (col("id") <= ids[-1]) & ~col("id").between(fold[0], fold[-1])
        for ids, fold in zip(train_ids, folds)
    ]
    forests = fit_grid_forests(table, SHAPE, train_filters)
    for metric, ids_by_fold in (("train_mse", train_ids), ("validation_mse", folds)):
        errors = [
            np.mean((rows.kwh[ids] - predict(forests, rows.loc[ids], k)) ** 2)
            for k, ids in enumerate(ids_by_fold)
        ]
        assert curve[metric][0] == pytest.approx(np.mean(errors))


def test_learning_curve_prediction_batches_are_sorted_by_forest_index(
    table, monkeypatch
):
    def nan_if_unsorted(indices: pa.Array) -> pa.Array:
        return pa.array(
            np.full(
                len(indices),
                0.0 if (np.diff(indices.to_numpy()) >= 0).all() else np.nan,
            )
        )

    monkeypatch.setattr(
        grid_forests.GridForests,
        "predict",
        lambda *args: arrow_udf(nan_if_unsorted, "double")(args[-1]),
    )
    curve = to_sorted_pandas(
        validation.compute_learning_curve(
            table, ["id"], (325, 1000), shape=ForestParams(1, 1)
        ),
        "train_permille",
    )
    assert len(curve) == 2 and np.isfinite(curve[["train_mse", "validation_mse"]]).all(
        axis=None
    )


def test_feature_elimination_drops_uninformative_features_first(table):
    steps = to_sorted_pandas(
        validation.eliminate_features(table, shape=SHAPE), "feature_count"
    )
    assert list(steps.dropped) == [None, "weak", "noise", "constant"]
    assert list(steps.features[1]) == ["weak", "strong"]
    assert list(steps.index[steps.is_chosen]) == [steps.cv_mae.idxmin()] != [0]


def test_recursive_forecast_uses_previous_predictions_as_lags(spark, sample_dir):
    forecasts = to_sorted_pandas(
        lag_forest.pooled_recursive_forecast(spark, sample_dir), *POD_MONTH_KEYS
    )
    history = (
        run_sql(features.ROW_LAGS_SQL, sample_dir)
        .to_pandas()
        .query("measure_name == 'standard_kwh'")
    )
    latest = history[history.month_start == history.month_start.max()].sort_values(
        list(POD_KEYS)
    )
    initial_lags = latest[["lag_2", "lag_1", "kwh"]].fillna(0).to_numpy()
    series = np.column_stack(
        [initial_lags, forecasts.forecast.to_numpy().reshape(-1, 12)]
    )
    for lag in (1, 2, 3):
        assert list(forecasts[f"lag_{lag}"]) == list(series[:, 3 - lag : -lag].ravel())
    assert forecasts.forecast.between(0, history.kwh.max()).all()
    assert np.corrcoef(series[:, 2], series[:, 3])[0, 1] > 0.8
