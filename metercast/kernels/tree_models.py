"""A common format for fitted tree models from any trainer: a list of nodes whose leaf values sum to the prediction."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from metercast.kernels.ensembles import Ensembles, split_into_chunks
from metercast.kernels.trees import Trees, start_offsets

# A row goes to ``left_child`` if its feature value is at most the threshold, and otherwise to ``left_child + 1``.
# A leaf points to itself. ``weight`` is a node's training row count, and ``gain`` is its reduction in squared error.
NODE_TYPE = pa.struct(
    {
        "is_root": pa.bool_(),
        "left_child": pa.int32(),
        "feature_index": pa.int32(),
        **dict.fromkeys(("threshold", "value", "weight", "gain"), pa.float64()),
    }
)


def iter_tree_levels(trees: Trees) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's internal nodes and their interleaved left and right children, starting at the roots."""
    nodes = trees.roots
    while len(parents := nodes[trees.left[nodes] != nodes]):
        nodes = (trees.left[parents, None] + [0, 1]).ravel()
        yield parents, nodes


def _compute_split_gains(trees: Trees, penalty: float) -> np.ndarray:
    """Compute each split's reduction in squared error from leaf values regularized by ``penalty``."""
    totals = trees.value * (trees.weight + penalty)
    gains = np.zeros(len(trees.left))
    for parents, children in reversed(list(iter_tree_levels(trees))):
        weights = trees.weight[children].reshape(-1, 2)
        sums = totals[children].reshape(-1, 2)
        totals[parents] = sums.sum(axis=1)
        gains[parents] = (
            weights.prod(axis=1)
            / weights.sum(axis=1)
            * np.diff(sums / weights).ravel() ** 2
        )
    return gains


class TreeModel(NamedTuple):
    """A forest or boosted model with per-node ``gains``. Its first tree is a single leaf holding the intercept."""

    trees: Trees
    gains: np.ndarray

    @classmethod
    def of(
        cls, trees: Trees, base: float = 0.0, rate: float = 1.0, penalty: float = 0.0
    ) -> Self:
        """Build a model that predicts ``base`` plus ``rate`` times the sum of the trees."""
        combined = Trees.join(
            [
                Trees.single_node(0, np.inf, base, 1.0),
                trees._replace(value=rate * trees.value),
            ]
        )
        return cls(combined, _compute_split_gains(combined, penalty))

    @classmethod
    def each_of(cls, batch: Ensembles, penalty: float) -> Iterator[Self]:
        """Yield each model of a batch, whose nodes are interleaved because the models were trained together."""
        trees = batch.trees
        model_ids = np.empty(len(batch.trees.left), int)
        model_ids[trees.roots] = np.arange(len(batch.base)).repeat(batch.tree_counts)
        for parents, children in iter_tree_levels(trees):
            model_ids[children] = model_ids[parents].repeat(2)
        order = np.argsort(model_ids, kind="stable")
        offsets = start_offsets(np.bincount(model_ids))
        local_ids = np.argsort(order) - offsets[model_ids]
        roots = np.split(local_ids[trees.roots], start_offsets(batch.tree_counts)[1:])
        for model_roots, nodes, base, rate in zip(
            roots, np.split(order, offsets[1:]), batch.base, batch.rate
        ):
            model_trees = Trees(
                model_roots,
                local_ids[trees.left[nodes]],
                *(values[nodes] for values in trees[2:]),
            )
            yield cls.of(model_trees, base, rate, penalty)

    @classmethod
    def from_nodes(cls, nodes: pa.StructArray) -> Self:
        """Deserialize a model from the output of :meth:`nodes`."""
        is_root, left, feature, *float_fields, gains = (
            nodes.field(field.name).to_numpy(False) for field in NODE_TYPE
        )
        return cls(
            Trees(
                np.flatnonzero(is_root),
                left.astype(int),
                feature.astype(int),
                *float_fields,
            ),
            gains,
        )

    def nodes(self) -> pa.StructArray:
        """Serialize the model as an array of ``NODE_TYPE``, with nodes indexed from 0."""
        is_root = np.bincount(self.trees.roots, minlength=len(self.gains)) > 0
        columns = [
            pa.array(values, field.type)
            for values, field in zip((is_root, *self.trees[1:], self.gains), NODE_TYPE)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(NODE_TYPE))

    def on_values(self, bin_edges: np.ndarray) -> Self:
        """Convert a model trained on bin indices to one for raw values, using each feature's ``bin_edges``."""
        trees = self.trees
        is_split = np.isfinite(self.trees.threshold)
        thresholds = trees.threshold.copy()
        thresholds[is_split] = bin_edges[
            trees.feature[is_split], trees.threshold[is_split].astype(int)
        ]
        return self._replace(trees=trees._replace(threshold=thresholds))

    def walks(self, n_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (row, root) pairs for ``n_rows`` rows, in chunks of rows."""
        for rows in split_into_chunks(np.full(n_rows, len(self.trees.roots))):
            yield rows.repeat(len(self.trees.roots)), np.tile(
                self.trees.roots, len(rows)
            )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""
        leaf_values = [
            self.trees.descend(features, rows, roots)
            for rows, roots in self.walks(len(features))
        ]
        return np.concatenate(
            [
                values.reshape(-1, len(self.trees.roots)).sum(axis=1)
                for values in leaf_values
            ]
        )

    def impurity(self, n_features: int) -> np.ndarray:
        """Return impurity-based importances: each feature's fraction of the total gain, or all 0 without splits."""
        return np.bincount(self.trees.feature, self.gains, n_features) / (
            self.gains.sum() or 1
        )


def to_node_lists(models: Sequence[TreeModel | None]) -> pa.ListArray:
    """Serialize models to a column of node lists, with an empty list for each missing model."""
    node_arrays = [
        pa.array([], NODE_TYPE),
        *(model.nodes() if model else pa.array([], NODE_TYPE) for model in models),
    ]
    return pa.ListArray.from_arrays(
        np.cumsum(list(map(len, node_arrays)), dtype=np.int32),
        pa.concat_arrays(node_arrays),
    )
