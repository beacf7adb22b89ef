"""Level-wise tree growth from aggregated row statistics, so that the rows can be distributed."""

from typing import NamedTuple, Self

import numpy as np

from metercast.kernels.trees import (
    TreeParams,
    Trees,
    split_gains,
    scramble,
    shuffle_features,
    midpoint_threshold,
    compact_active_indices,
)

# Up to this many nodes, comparing whole columns per node is cheaper than traversing the tree for every row.
_SMALL_NODE_COUNT = 128


class SampledRows(NamedTuple):
    """The ``rows`` of a ``features`` block sampled for a tree, with their counts and integer-valued target totals."""

    features: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray,
        residuals: np.ndarray,
        scale: float,
    ) -> Self:
        """Select the ``rows`` with nonzero ``counts`` and quantize their weighted ``residuals`` using ``scale``."""
        sampled = np.flatnonzero(counts)
        return cls(
            features,
            rows[sampled],
            counts[sampled].astype(float),
            np.rint(counts[sampled] * residuals[sampled] * scale),
        )

    def values(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the values at ``rows`` and ``features`` as floats, from a row-major or column-major block."""
        block = self.features
        flat_idx = (
            features * len(block) + rows
            if np.isfortran(block)
            else rows * block.shape[1] + features
        )
        return block.ravel("A").take(flat_idx).astype(float, copy=False)


class NodeSplits(NamedTuple):
    """Each open node's sums, best split and left-child sums. The threshold is infinite if there is no split."""

    weight: np.ndarray
    total: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_weight: np.ndarray
    left_total: np.ndarray


class PartialTree(NamedTuple):
    """A partially built ``tree`` whose values are still totals. Its ``open`` nodes, at ``depth``, may yet be split."""

    tree: Trees
    rules: TreeParams
    depth: int
    open: np.ndarray
    seeds: np.ndarray

    @classmethod
    def planted(cls, params: TreeParams) -> Self:
        """Create a tree with only a root node. ``params`` must have one entry."""
        return cls(
            Trees.single_node(0, np.inf, 0.0, 0.0),
            params,
            0,
            np.zeros(1, int),
            params.seed,
        )

    def tried(self) -> np.ndarray:
        """Return the candidate features of each open node, in tie-breaking order."""
        return shuffle_features(self.seeds[self.open], self.rules.allowed)[
            :, : self.rules.split_features[0]
        ]

    def seats(self) -> np.ndarray:
        """Return each node's slot (its index among the open nodes), or -1 if it is not open."""
        slots = np.full(len(self.seeds), -1)
        slots[self.open] = np.arange(len(self.open))
        return slots

    def seated(self, sample: SampledRows, target_slots: np.ndarray) -> np.ndarray:
        """Return the slot of each sampled row's open node, or -1 if it is not in ``target_slots``.

        Skewed targets produce long chains of splits that each separate a few rows. So for a column-major block, which
        must have no missing values, and few requested nodes, only their ancestors' splits are applied, column-wise.
        """
        tree = self.tree
        features = sample.features
        slots = np.full(len(self.seeds), -1)
        slots[self.open[target_slots]] = target_slots
        if not np.isfortran(features) or len(target_slots) > _SMALL_NODE_COUNT:
            return tree._replace(value=slots).leaves(features, sample.rows)

        ancestors = tree.ancestors(self.open[target_slots])
        row_slots = np.full(len(features), -1)
        stack = [(0, np.ones(len(features), bool))]
        while stack:
            node, in_node = stack.pop()
            if node in ancestors:
                goes_right = in_node & (
                    features[:, tree.feature[node]] > tree.threshold[node]
                )
                stack += [
                    (tree.left[node], in_node ^ goes_right),
                    (tree.left[node] + 1, goes_right),
                ]
            elif slots[node] >= 0:
                row_slots[np.flatnonzero(in_node)] = slots[node]
        return row_slots[sample.rows]

    def grown(self, splits: NodeSplits, min_weight: float = 0) -> Self:
        """Return the tree extended by one level. New nodes with weight below ``min_weight`` are not opened."""
        tree = Trees(*map(np.copy, self.tree))
        is_split = np.isfinite(splits.threshold)
        tree.weight[self.open], tree.value[self.open] = splits.weight, splits.total
        parents = self.open[is_split]
        applied = NodeSplits(*(values[is_split] for values in splits))
        children = len(tree.left) + np.arange(2 * len(parents))
        tree.left[parents], tree.feature[parents], tree.threshold[parents] = (
            children[::2],
            applied.feature,
            applied.threshold,
        )

        weights = np.column_stack(
            [applied.left_weight, applied.weight - applied.left_weight]
        ).ravel()
        totals = np.column_stack(
            [applied.left_total, applied.total - applied.left_total]
        ).ravel()
        leaves = (
            children,
            np.zeros_like(children),
            np.full(len(children), np.inf),
            totals,
            weights,
        )
        can_split = (self.depth + 1 < self.rules.max_depth) & (
            weights >= max(self.rules.min_split[0], min_weight)
        )
        return type(self)(
            Trees(tree.roots, *map(np.concatenate, zip(tree[1:], leaves))),
            self.rules,
            self.depth + 1,
            children[can_split],
            np.append(self.seeds, scramble(self.seeds[parents, None], np.arange(2))),
        )

    def finished(self, scale: float) -> Trees:
        """Return the tree with its totals converted to predictions, undoing the quantization ``scale``."""
        return self.tree._replace(
            value=self.tree.value
            / scale
            / np.maximum(self.tree.weight + self.rules.penalty, 1)
        )


def grow_from_binned_rows(
    sample: SampledRows, params: TreeParams, n_bins: int
) -> PartialTree:
    """Grow a full tree from in-memory rows whose features are bin indices below ``n_bins``."""
    partial_tree = PartialTree.planted(params)
    flat_bins = sample.features.ravel()
    n_features = sample.features.shape[1]
    # Pack each weight and total into a complex number to accumulate both in one pass.
    slots = np.zeros(len(sample.rows), int)
    row_offsets = sample.rows * n_features
    stats = sample.weights + 1j * sample.totals
    while len(slots) and len(partial_tree.open):
        # Rows that reached a final leaf stay in an extra slot until there are enough to be worth dropping.
        n_open = len(partial_tree.open)
        candidates = np.pad(partial_tree.tried(), ((0, 1), (0, 0)))
        histograms = np.zeros((candidates.shape[1], n_open + 1, n_bins), complex)
        slot_offsets = slots * n_bins
        for histogram, features in zip(histograms, candidates.T):
            np.add.at(
                histogram.ravel(),
                slot_offsets + flat_bins.take(row_offsets + features.take(slots)),
                stats,
            )

        histograms = histograms[:, :n_open].swapaxes(0, 1)
        cumulative = histograms.cumsum(axis=2).reshape(n_open, -1)
        nonempty = np.flatnonzero(histograms.real > 0)
        node_sums = cumulative[:, -1]
        gains = np.zeros(cumulative.shape)
        left = cumulative.take(nonempty)
        parent_sums = node_sums[nonempty // gains.shape[1]]
        gains.ravel()[nonempty] = split_gains(
            left.real,
            left.imag,
            parent_sums.real,
            parent_sums.imag,
            params.min_leaf,
            params.penalty,
        )
        node_idx = np.arange(n_open)
        best = gains.argmax(axis=1)
        next_bin = nonempty.take(
            nonempty.searchsorted(node_idx * gains.shape[1] + best) + 1, mode="clip"
        )
        threshold = np.where(
            gains[node_idx, best] > 0,
            midpoint_threshold(best % n_bins, next_bin % n_bins),
            np.inf,
        )
        feature = candidates[node_idx, best // n_bins]
        left = cumulative[node_idx, best]
        parents = partial_tree.open

        partial_tree = partial_tree.grown(
            NodeSplits(
                node_sums.real, node_sums.imag, feature, threshold, left.real, left.imag
            )
        )
        if n_next_open := len(partial_tree.open):
            children = partial_tree.tree.left[parents, None] + (
                np.arange(n_bins) > threshold[:, None]
            )
            next_slots = np.append(
                partial_tree.seats()[children] % (n_next_open + 1),
                np.full(n_bins, n_next_open),
            )
            slots = next_slots.take(
                slot_offsets
                + flat_bins.take(row_offsets + np.append(feature, 0).take(slots))
            )
            if (active := compact_active_indices(slots < n_next_open)) is not None:
                slots = slots[active]
                row_offsets = row_offsets[active]
                stats = stats[active]
    return partial_tree


def grow_from_cell_sums(
    cells: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    params: TreeParams,
    scale: float,
) -> Trees:
    """Fit a tree from the sampled weights and totals of grid ``cells``, whose bin indices must fit in a byte."""
    sampled = np.flatnonzero(weights)
    bins = np.ascontiguousarray(cells, np.uint8)
    sample = SampledRows(
        bins, sampled, weights[sampled].astype(float), np.rint(totals[sampled] * scale)
    )
    return grow_from_binned_rows(sample, params, int(bins.max()) + 1).finished(scale)
