"""Random forests and boosted trees over training pools, designed so that a pool's rows can be distributed.

Row sampling depends only on the row key and the tree number. Models that differ only in their number of trees
therefore form a family, in which each smaller model is a prefix of the largest one.
"""

import math
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from metercast.kernels.ensembles import (
    BOOSTING_MAX_DEPTH,
    BOOSTING_L2_PENALTY,
    features_per_split,
    chunk_trees,
    tree_seeds,
    build_tree_replicas,
)
from metercast.kernels.trees import (
    RowSamples,
    TreeBuilder,
    TreeParams,
    concat_ranges,
    scramble,
    shuffle_features,
    start_offsets,
)

# Poisson(1) CDF: the probability that a bootstrap sample contains a row at most 0, 1, 2, ... times.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])

# Maximum number of trees that share a split search and are therefore held in memory together.
_MAX_REPLICAS = 32


def _poisson_inverse_cdf(uniforms: np.ndarray) -> np.ndarray:
    """Map uniform variates to Poisson(1) counts. Most need only a few comparisons, far cheaper than a binary search."""
    counts = sum(
        (uniforms > cutoff).view(np.int8) for cutoff in POISSON_CDF[:4]
    ).astype(int)
    tail = np.flatnonzero(counts == 4)
    counts[tail] = POISSON_CDF.searchsorted(uniforms[tail])
    return counts


def sample_row_counts(
    row_keys: np.ndarray,
    tree_numbers: np.ndarray,
    sample_fraction: np.ndarray | float,
    bootstrap: np.ndarray | bool,
) -> np.ndarray:
    """Return each row's sample count per tree: Poisson(1) if bootstrapping, else Bernoulli(``sample_fraction``)."""
    uniforms = (scramble(row_keys, tree_numbers) >> 11).view(np.int64) * 2.0**-53
    return np.where(
        bootstrap,
        _poisson_inverse_cdf(uniforms) if np.any(bootstrap) else 0,
        uniforms < sample_fraction,
    )


class ModelSpecs(NamedTuple):
    """Hyperparameters for a batch of forest and boosted models trained on ``width`` features."""

    width: int
    tree_features: np.ndarray
    split_features: np.ndarray
    max_depth: np.ndarray
    min_split: np.ndarray
    min_leaf: np.ndarray
    penalty: np.ndarray

    @classmethod
    def of(cls, settings: pd.DataFrame, n_features: int) -> Self:
        """Build specs from one row of settings per model. Only boosted models have a ``feature_share``."""
        columns = [
            "feature_share",
            "feature_rule",
            "feature_value",
            "max_depth",
            "min_split",
            "min_leaf",
        ]
        settings = settings.reindex(columns=columns)
        feature_fraction, depth, min_split, min_leaf = (
            settings[[columns[0], *columns[3:]]].astype(float).to_numpy().T
        )
        is_boosted = ~np.isnan(feature_fraction)
        tree_features = np.maximum(
            np.nan_to_num(feature_fraction, nan=1) * n_features, 1
        ).astype(int)
        return cls(
            n_features,
            tree_features,
            np.where(
                is_boosted, tree_features, features_per_split(settings, n_features)
            ),
            np.where(
                np.isnan(depth), np.where(is_boosted, BOOSTING_MAX_DEPTH, np.inf), depth
            ),
            np.nan_to_num(min_split, nan=2),
            np.nan_to_num(min_leaf, nan=1),
            is_boosted * BOOSTING_L2_PENALTY,
        )

    def rules(self, model_ids: np.ndarray, tree_numbers: np.ndarray) -> TreeParams:
        """Return the parameters of the given trees, all assigned to the first training set."""
        seeds = tree_seeds(tree_numbers)
        allowed = (
            shuffle_features(seeds, np.ones((len(seeds), self.width), bool))
            < self.tree_features[model_ids, None]
        )
        return TreeParams(
            np.zeros(len(seeds), int),
            seeds,
            allowed,
            *(limits[model_ids] for limits in self[2:])
        )

    def tree(self, model_id: int, tree_number: int) -> TreeParams:
        """Return the parameters of a single tree."""
        return self.rules(np.array([model_id]), np.array([tree_number]))


def build_tree_params(settings: dict, tree_number: int, n_features: int) -> TreeParams:
    """Build the parameters of a single tree from one model's settings."""
    return ModelSpecs.of(pd.DataFrame([settings]), n_features).tree(0, tree_number)


class TrainingPools(NamedTuple):
    """Concatenated training pools; ``sizes`` holds the row count of each."""

    features: np.ndarray
    targets: np.ndarray
    row_keys: np.ndarray
    parts: np.ndarray
    sizes: np.ndarray


def predict_held_out(
    pools: TrainingPools, models: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit each model on its ``pool`` without the ``held_out`` fold; return (model, row, prediction) for that fold.

    Each ``family`` is fitted once. Trees are applied as soon as they are built, so memory does not grow with tree count.
    """
    fits = models.sort_values(["family", "trees"]).drop_duplicates(
        "family", keep="last"
    )
    fit_cols, model_cols = (
        {name: values.to_numpy() for name, values in df.items()}
        for df in (fits, models)
    )
    specs = ModelSpecs.of(fits, pools.features.shape[1])
    builder = TreeBuilder(pools.features, pools.sizes)
    sizes = pools.sizes[fit_cols["pool"]]
    model_to_fit = fit_cols["family"].searchsorted(model_cols["family"])
    fit = np.arange(len(fits)).repeat(sizes)
    row = concat_ranges(start_offsets(pools.sizes)[fit_cols["pool"]], sizes)
    is_train = pools.parts[row] != fit_cols["held_out"][fit]
    leaf_sums = np.zeros(len(row))
    results = []
    # Only boosting needs predictions for the training rows.
    to_score = np.flatnonzero(~is_train | fit_cols["is_boosted"][fit])
    n_to_score = np.bincount(fit[to_score], minlength=len(fits))
    uses_all_rows = (
        ~fit_cols["is_boosted"]
        & ~fit_cols["bootstrap"].astype(bool)
        & (fit_cols["row_share"] >= 1)
    )
    max_replicas = np.where(
        uses_all_rows & (specs.split_features == specs.width), _MAX_REPLICAS, 1
    )

    # Boosted trees must be built sequentially. Forest trees are built together, up to the next requested tree count.
    boundaries = np.union1d(
        model_cols["trees"],
        np.arange(fit_cols["trees"][fit_cols["is_boosted"]].max(initial=1)),
    )
    for start, end in pairwise(boundaries):
        residuals = pools.targets[row] - (
            fit_cols["base"][fit]
            + (fit_cols["is_boosted"] * fit_cols["rate"])[fit] * leaf_sums
        )
        n_trees = np.where(fit_cols["trees"] > start, end - start, 0)
        n_entries = -(-n_trees // max_replicas)
        entry_fits = np.arange(len(fits)).repeat(n_entries)
        tree_numbers = start + concat_ranges(0, n_entries) * max_replicas.repeat(
            n_entries
        )
        for chunk in chunk_trees(sizes[entry_fits], specs.split_features[entry_fits]):
            fit_ids = entry_fits[chunk]
            chunk_numbers = tree_numbers[chunk]
            tree = np.arange(len(fit_ids)).repeat(sizes[fit_ids])
            idx = concat_ranges(start_offsets(sizes)[fit_ids], sizes[fit_ids])
            sampling = (
                fit_cols["row_share"][fit_ids][tree],
                fit_cols["bootstrap"][fit_ids][tree],
            )
            weight = is_train[idx] * sample_row_counts(
                pools.row_keys[row[idx]], chunk_numbers[tree], *sampling
            )
            samples = RowSamples(
                tree, row[idx], weight, np.where(weight > 0, weight * residuals[idx], 0)
            )
            params = specs.rules(fit_ids, chunk_numbers)._replace(
                training_set=fit_cols["pool"][fit_ids]
            )
            replicas = build_tree_replicas(
                chunk_numbers, np.minimum(max_replicas[fit_ids], end - chunk_numbers)
            )
            trees = builder.grow(samples, params, fit_cols["scale"][fit_ids], replicas)
            fit_ids = fit_ids[replicas.entry]
            tree = np.arange(len(fit_ids)).repeat(n_to_score[fit_ids])
            idx = to_score[
                concat_ranges(start_offsets(n_to_score)[fit_ids], n_to_score[fit_ids])
            ]
            np.add.at(leaf_sums, idx, trees.descend(pools.features, row[idx], tree))

        completed = np.flatnonzero(model_cols["trees"] == end)
        idx = concat_ranges(
            start_offsets(sizes)[model_to_fit[completed]],
            sizes[model_to_fit[completed]],
        )
        model = completed.repeat(sizes[model_to_fit[completed]])[~is_train[idx]]
        idx = idx[~is_train[idx]]
        results.append(
            (
                model,
                row[idx],
                model_cols["base"][model] + model_cols["rate"][model] * leaf_sums[idx],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
