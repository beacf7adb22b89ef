"""Random forests (Breiman, 2001) and squared-error gradient boosting (Friedman, 2001) for batches of small training sets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from metercast.kernels.trees import (
    RowSamples,
    TreeBuilder,
    TreeParams,
    Trees,
    TreeReplicas,
    concat_ranges,
    scramble,
    shuffle_features,
    start_offsets,
)
from metercast.names import SEED

BOOSTING_MAX_DEPTH = 6
BOOSTING_L2_PENALTY = 1.0

_CHUNK_SIZE = 50_000


def split_into_chunks(sizes: np.ndarray) -> list[np.ndarray]:
    """Split indices into consecutive chunks by cumulative size, so that working arrays fit in the CPU cache."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_SIZE)) + 1,
    )


def chunk_trees(row_counts: np.ndarray, max_features: np.ndarray) -> list[np.ndarray]:
    """Chunk tree indices with :func:`split_into_chunks`.

    Trees are sorted by ``max_features`` first, because each chunk is padded to its largest feature count.
    """
    order = max_features.argsort(kind="stable")
    return [
        order[chunk] for chunk in split_into_chunks((row_counts * max_features)[order])
    ]


class TrainingSets(NamedTuple):
    """Stacked training sets. ``sizes`` holds each set's row count and ``weights`` each row's frequency weight."""

    features: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def means(self) -> np.ndarray:
        """Return the weighted mean target of each training set."""
        starts = start_offsets(self.sizes)
        return np.add.reduceat(self.weights * self.targets, starts) / np.add.reduceat(
            self.weights, starts
        )


class Ensembles(NamedTuple):
    """One model per training set. Each predicts ``base`` plus ``rate`` times the sum of its ``tree_counts`` consecutive trees."""

    base: np.ndarray
    rate: np.ndarray
    tree_counts: np.ndarray
    trees: Trees

    def predict(self, features: np.ndarray, model_ids: np.ndarray) -> np.ndarray:
        """Predict each row with the model given by its entry in ``model_ids``."""
        totals = np.zeros(len(features))
        for chunk in split_into_chunks(self.tree_counts[model_ids]):
            counts = self.tree_counts[model_ids[chunk]]
            row_ids = np.arange(len(chunk)).repeat(counts)
            roots = self.trees.roots[
                concat_ranges(start_offsets(self.tree_counts)[model_ids[chunk]], counts)
            ]
            totals[chunk] = np.bincount(
                row_ids, self.trees.descend(features[chunk], row_ids, roots)
            )
        return self.base[model_ids] + self.rate[model_ids] * totals


def tree_seeds(tree_numbers: np.ndarray) -> np.ndarray:
    """Derive a deterministic seed for each tree from its number within the model."""
    return scramble(np.array([SEED]), tree_numbers)


def build_tree_replicas(
    first_tree_numbers: np.ndarray, counts: np.ndarray
) -> TreeReplicas:
    """Build ``counts`` replicas per entry, seeded by consecutive tree numbers starting at ``first_tree_numbers``."""
    return TreeReplicas(
        np.arange(len(counts)).repeat(counts),
        tree_seeds(concat_ranges(first_tree_numbers, counts)),
    )


def features_per_split(settings: pd.DataFrame, n_features: int) -> np.ndarray:
    """Return the number of candidate features per split for each forest."""
    value = settings["feature_value"].to_numpy(float)
    by_rule = {
        "sqrt": np.sqrt(n_features),
        "log2": np.log2(n_features),
        "count": value,
        "fraction": value * n_features,
    }
    requested = np.select(
        [settings["feature_rule"] == rule for rule in by_rule],
        list(by_rule.values()),
        n_features,
    )
    return np.clip(requested, 1, n_features).astype(int)


def _draw_row_uniforms(
    sets: TrainingSets, set_ids: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tree index, row index and a uniform draw in [0, 1) for every row in each tree's training set."""
    sizes = sets.sizes[set_ids]
    tree_ids = np.arange(len(set_ids)).repeat(sizes)
    positions = concat_ranges(0, sizes)
    return (
        tree_ids,
        start_offsets(sets.sizes)[set_ids][tree_ids] + positions,
        (scramble(~seeds[tree_ids], positions) >> 11) / 2**53,
    )


def fit_forests(sets: TrainingSets, settings: pd.DataFrame) -> Ensembles:
    """Fit one random forest per training set, using the corresponding row of ``settings``."""
    tree_counts = settings["trees"].to_numpy(int)
    means = sets.means()
    n_features = sets.features.shape[1]
    builder = TreeBuilder(sets.features, sets.sizes)
    use_bootstrap = settings["bootstrap"].to_numpy(bool)

    def fit_chunk(params: TreeParams, tree_numbers: np.ndarray) -> Trees:
        tree_ids, row_ids, uniforms = _draw_row_uniforms(
            sets, params.training_set, params.seed
        )
        sizes = sets.sizes[params.training_set]
        row_set_ids = params.training_set[tree_ids]
        sample_counts = np.bincount(
            start_offsets(sizes)[tree_ids] + (uniforms * sizes[tree_ids]).astype(int),
            minlength=len(row_ids),
        )
        weights = sets.weights[row_ids] * np.where(
            use_bootstrap[row_set_ids], sample_counts, 1
        )
        samples = RowSamples(
            tree_ids,
            row_ids,
            weights,
            weights * (sets.targets[row_ids] - means[row_set_ids]),
        )
        return builder.grow(
            samples,
            params,
            twins=build_tree_replicas(
                tree_numbers, replica_counts[params.training_set]
            ),
        )

    max_features = features_per_split(settings, n_features)
    replica_counts = np.where(
        ~use_bootstrap & (max_features == n_features), tree_counts, 1
    )
    set_ids = np.arange(len(tree_counts)).repeat(tree_counts // replica_counts)
    tree_numbers = concat_ranges(0, tree_counts // replica_counts)
    limits = (
        settings[["max_depth", "min_split", "min_leaf"]]
        .astype(float)
        .fillna(np.inf)
        .to_numpy()[set_ids]
        .T
    )
    feature_mask = np.ones((len(set_ids), n_features), bool)
    params = TreeParams(
        set_ids,
        tree_seeds(tree_numbers),
        feature_mask,
        max_features[set_ids],
        *limits,
        penalty=np.zeros(len(set_ids)),
    )
    chunks = chunk_trees(sets.sizes[set_ids], max_features[set_ids])
    trees = Trees.join(
        [fit_chunk(params.take(chunk), tree_numbers[chunk]) for chunk in chunks]
    )
    fitted_set_ids = set_ids[np.concatenate(chunks)]
    model_order = np.argsort(
        fitted_set_ids.repeat(replica_counts[fitted_set_ids]), kind="stable"
    )
    return Ensembles(
        means,
        1 / tree_counts,
        tree_counts,
        trees._replace(roots=trees.roots[model_order]),
    )


def _iter_boosting_stages(
    tree_counts: np.ndarray, sizes: np.ndarray, max_features: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(tree number, model indices)`` for each chunk of models still training at each boosting stage."""
    for tree_number in range(tree_counts.max()):
        active_models = np.flatnonzero(tree_counts > tree_number)
        yield from (
            (tree_number, active_models[chunk])
            for chunk in chunk_trees(sizes[active_models], max_features[active_models])
        )


def fit_boosters(sets: TrainingSets, settings: pd.DataFrame) -> Ensembles:
    """Fit one gradient boosting model per training set, using the corresponding row of ``settings``."""
    tree_counts = settings["trees"].to_numpy(int)
    means = sets.means()
    n_features = sets.features.shape[1]
    learning_rate, row_fraction, feature_fraction = (
        settings[["learning_rate", "row_share", "feature_share"]].to_numpy(float).T
    )
    max_depth = (
        settings["max_depth"].astype(float).fillna(BOOSTING_MAX_DEPTH).to_numpy()
    )
    max_features = np.maximum(feature_fraction * n_features, 1).astype(int)
    builder = TreeBuilder(sets.features, sets.sizes)
    residuals = sets.targets - means.repeat(sets.sizes)

    stages, stage_set_ids = [], []
    for tree_number, set_ids in _iter_boosting_stages(
        tree_counts, sets.sizes, max_features
    ):
        seeds = tree_seeds(np.full(len(set_ids), tree_number))
        ones = np.ones(len(set_ids))
        tree_ids, row_ids, uniforms = _draw_row_uniforms(sets, set_ids, seeds)
        # Always sample the row with the smallest draw, so that every tree has at least one row.
        sample_threshold = np.maximum(
            row_fraction[set_ids],
            np.minimum.reduceat(uniforms, start_offsets(sets.sizes[set_ids])),
        )
        weights = sets.weights[row_ids] * (uniforms <= sample_threshold[tree_ids])
        feature_mask = (
            shuffle_features(seeds, np.ones((len(set_ids), n_features), bool))
            < max_features[set_ids, None]
        )

        params = TreeParams(
            set_ids,
            seeds,
            feature_mask,
            max_features[set_ids],
            max_depth[set_ids],
            2 * ones,
            ones,
            BOOSTING_L2_PENALTY * ones,
        )
        stage = builder.grow(
            RowSamples(tree_ids, row_ids, weights, weights * residuals[row_ids]), params
        )
        residuals[row_ids] -= learning_rate[set_ids][tree_ids] * stage.descend(
            sets.features, row_ids, tree_ids
        )
        stages.append(stage)
        stage_set_ids.append(set_ids)
    trees = Trees.join(stages)
    model_order = np.argsort(np.concatenate(stage_set_ids), kind="stable")
    return Ensembles(
        means,
        learning_rate,
        tree_counts,
        trees._replace(roots=trees.roots[model_order]),
    )
