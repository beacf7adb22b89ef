"""Test the batched tree learners against a reference tree built by exhaustive split search."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metercast.kernels.ensembles import TrainingSets, fit_boosters, fit_forests
from tests.plain_trees import (
    BOOSTING,
    FOREST,
    SINGLE_TREE_PARAMS,
    reference_tree_predictions,
)


def make_training_set(seed: int, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 8, (num_rows, 4)).astype(float)
    return features, 10 * features[:, 0] + rng.normal(size=num_rows)


def train(learner, datasets, params):
    features, targets = map(np.concatenate, zip(*datasets))
    training_sets = TrainingSets(
        features,
        targets,
        np.ones(len(targets), int),
        np.array([len(y) for _, y in datasets]),
    )
    return learner(training_sets, pd.DataFrame([params] * len(datasets)))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 999),
    st.integers(1, 40),
    st.integers(1, 8),
    st.integers(2, 8),
    st.integers(1, 5),
)
def test_single_tree_matches_exhaustive_search(
    seed, num_rows, max_depth, min_split, min_leaf
):
    features, targets = make_training_set(seed, num_rows)
    params = {"max_depth": max_depth, "min_split": min_split, "min_leaf": min_leaf}
    predictions = train(
        fit_forests, [(features, targets)], SINGLE_TREE_PARAMS | params
    ).predict(features, np.zeros(num_rows, int))
    np.testing.assert_allclose(
        predictions,
        reference_tree_predictions(features, targets, max_depth, min_split, min_leaf),
        atol=1e-9,
    )


def test_boosting_matches_exhaustive_search():
    features, targets = make_training_set(3, 40)
    expected = np.full(40, targets.mean())
    for _ in range(6):
        expected += 0.2 * reference_tree_predictions(
            features, targets - expected, 3, penalty=1.0
        )
    model = train(
        fit_boosters,
        [(features, targets)],
        BOOSTING | {"trees": 6, "row_share": 1, "feature_share": 1},
    )
    np.testing.assert_allclose(model.predict(features, np.zeros(40, int)), expected)


def test_sample_weights_are_equivalent_to_repeated_rows():
    (features, targets), weights = make_training_set(4, 30), np.arange(30) % 4 + 1
    params = SINGLE_TREE_PARAMS | {"max_depth": 3, "min_leaf": 5}
    weighted_model = fit_forests(
        TrainingSets(features, targets, weights, np.array([30])), pd.DataFrame([params])
    )
    expected = reference_tree_predictions(
        features.repeat(weights, axis=0), targets.repeat(weights), 3, min_leaf=5
    )
    np.testing.assert_allclose(
        weighted_model.predict(features, np.zeros(30, int)).repeat(weights), expected
    )


@pytest.mark.parametrize(
    ("learner", "setting"), [(fit_forests, FOREST), (fit_boosters, BOOSTING)]
)
def test_ensembles_generalize_and_are_unaffected_by_batching(learner, setting):
    training_set, (features, targets), (other_features, other_targets) = (
        make_training_set(1, 200),
        make_training_set(2, 100),
        make_training_set(3, 17),
    )
    unbatched_predictions = train(learner, [training_set], setting).predict(
        features, np.zeros(100, int)
    )
    batched_model = train(
        learner, [(other_features, 1e9 * other_targets), training_set], setting
    )
    np.testing.assert_array_equal(
        unbatched_predictions, batched_model.predict(features, np.ones(100, int))
    )
    assert np.mean((unbatched_predictions - targets) ** 2) < 0.05 * targets.var()


@pytest.mark.parametrize(
    ("targets", "expected"), [([0.0, 0, 0, 8], 0), ([0.0, 8, 8, 8], 8)]
)
def test_missing_feature_follows_majority_branch(targets, expected):
    model = train(
        fit_forests, [(np.arange(4.0)[:, None], np.array(targets))], SINGLE_TREE_PARAMS
    )
    assert model.predict(np.array([[np.nan]]), np.zeros(1, int)) == pytest.approx(
        [expected]
    )
