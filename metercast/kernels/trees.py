"""Small regression trees, grown level-wise for many small training sets at once.

Random choices are hashes of each tree's seed and sums use integer arithmetic, so a tree is deterministic
regardless of which other trees share its batch.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np


def scramble(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash each key and salt to a deterministic pseudo-random 64-bit integer (SplitMix64)."""
    mixed = keys.astype(np.uint64) + np.atleast_1d(salt + 1).astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def shuffle_features(keys: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """For each key, return the allowed feature indices in random order, followed by the others."""
    hashes = scramble(keys[:, None], allowed.cumsum(axis=1) + 1)
    return np.argsort(np.where(allowed, hashes, np.iinfo(np.uint64).max), axis=1)


def compact_active_indices(is_active: np.ndarray) -> np.ndarray | None:
    """Return the indices of active traversals if enough have finished to make compaction worthwhile, else None."""
    return (
        np.flatnonzero(is_active)
        if 3 * np.count_nonzero(is_active) < 2 * len(is_active)
        else None
    )


class Trees(NamedTuple):
    """Trees stored as parallel node arrays. A right child follows its left sibling, and a leaf points to itself."""

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    @classmethod
    def join(cls, parts: Sequence[Self]) -> Self:
        """Concatenate all trees of ``parts`` into one set of arrays."""
        offsets = start_offsets(np.array([len(part.left) for part in parts]))
        shifted = [
            part._replace(roots=part.roots + offset, left=part.left + offset)
            for part, offset in zip(parts, offsets)
        ]
        return cls(*map(np.concatenate, zip(*shifted)))

    @classmethod
    def assemble(cls, parts: Mapping[str, Self], path: str = "") -> Self:
        """Assemble a tree from parts keyed by path: full subtrees, or single nodes whose children are separate parts."""
        if path + "0" not in parts:
            return parts[path]
        combined = cls.join(
            [
                parts[path],
                cls.assemble(parts, path + "0"),
                cls.assemble(parts, path + "1"),
            ]
        )
        order = np.concatenate(
            [
                combined.roots,
                np.setdiff1d(np.arange(len(combined.left)), combined.roots),
            ]
        )
        left = np.argsort(order)[combined.left[order]]
        left[0] = 1
        return cls(
            combined.roots[:1], left, *(values[order] for values in combined[2:])
        )

    @classmethod
    def single_node(
        cls, feature: int, threshold: float, value: float, weight: float
    ) -> Self:
        """Create a single-node part for :meth:`assemble`. An infinite threshold makes it a leaf."""
        return cls(
            *(np.array([field]) for field in (0, 0, feature, threshold, value, weight))
        )

    def ancestors(self, nodes: np.ndarray) -> set[int]:
        """Return all ancestors of the given ``nodes``."""
        splits = np.flatnonzero(self.left != np.arange(len(self.left)))
        parents = np.full(len(self.left), -1)
        parents[self.left[splits]] = parents[self.left[splits] + 1] = splits
        visited, parents = {-1}, parents.tolist()
        for node in nodes:
            while (node := parents[node]) not in visited:
                visited.add(node)
        return visited - {-1}

    def descend(
        self, features: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf value each row reaches from its start node. Missing values follow the higher-weight child."""
        flat_features = features.ravel("A")
        row_offsets = rows * features.shape[1]
        col_offsets = self.feature
        if np.isfortran(features):
            row_offsets = rows
            col_offsets = self.feature * len(features)
        leaf_ids = np.empty_like(nodes)
        output_idx = np.arange(len(nodes))
        while len(nodes):
            left = self.left[nodes]
            if (active := compact_active_indices(left != nodes)) is not None:
                leaf_ids[output_idx] = nodes
                output_idx = output_idx[active]
                nodes = nodes[active]
                left = left[active]
                row_offsets = row_offsets[active]
            values = flat_features[row_offsets + col_offsets[nodes]]
            goes_right = values > self.threshold[nodes]
            if (is_missing := np.isnan(values)).any():
                goes_right |= is_missing & (2 * self.weight[left] < self.weight[nodes])
            nodes = left + goes_right
        return self.value[leaf_ids]

    def leaves(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value that each of the ``rows`` reaches in a single tree."""
        return self.descend(features, rows, np.zeros_like(rows))

    def expectation(self, features: np.ndarray, root: int) -> np.ndarray:
        """Return one tree's expected prediction, where missing values take both branches, weighted by training rows."""
        rows = np.arange(len(features))
        nodes = np.full(len(features), root)
        probs = np.ones(len(features))
        while ((left := self.left[nodes]) != nodes).any():
            values = features[rows, self.feature[nodes]]
            missing = np.flatnonzero(np.isnan(values) & (left != nodes))
            right_probs = (
                probs[missing]
                * self.weight[left[missing] + 1]
                / self.weight[nodes[missing]]
            )
            probs[missing] -= right_probs
            nodes = np.concatenate(
                [left + (values > self.threshold[nodes]), left[missing] + 1]
            )
            rows = np.concatenate([rows, rows[missing]])
            probs = np.concatenate([probs, right_probs])
        return np.bincount(rows, probs * self.value[nodes], len(features))


class TreeParams(NamedTuple):
    """Hyperparameters, one entry per tree. The L2 ``penalty`` shrinks leaves as if that many zeros were added."""

    training_set: np.ndarray
    seed: np.ndarray
    allowed: np.ndarray
    split_features: np.ndarray
    max_depth: np.ndarray
    min_split: np.ndarray
    min_leaf: np.ndarray
    penalty: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the parameters at the given indices."""
        return self._make(values[indices] for values in self)

    def below(self, path: str) -> Self:
        """Return the parameters of the subtree at ``path``, where 0 selects the left child and 1 the right."""
        seed = reduce(scramble, map(int, path), self.seed)
        return self._replace(seed=seed, max_depth=self.max_depth - len(path))


class RowSamples(NamedTuple):
    """Training samples: each ``row`` with its ``node``, sample count and weighted target total."""

    node: np.ndarray
    row: np.ndarray
    weight: np.ndarray
    total: np.ndarray


class TreeReplicas(NamedTuple):
    """Trees that have their own ``seed`` but share the samples and parameters of an ``entry``.

    Trees can share an entry if they evaluate all of its allowed features. They then differ only in tie-breaking.
    """

    entry: np.ndarray
    seed: np.ndarray


def sort_keys_in_place(keys: np.ndarray, key_bound: int) -> np.ndarray:
    """Sort integers below ``key_bound`` in place along the last axis, and return their original indices."""
    bits = keys.shape[-1].bit_length()
    if key_bound << bits >= 2**63:
        order = keys.argsort(kind="stable")
        keys.sort()
        return order
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    keys <<= bits
    keys |= np.arange(keys.shape[-1])
    keys.sort()
    order = keys & (1 << bits) - 1
    keys >>= bits
    return order


def split_gains(
    left_weight: np.ndarray,
    left_total: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    min_leaf: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Compute each split's squared error reduction from left and node sums; 0 if a child is below ``min_leaf``."""
    gains = np.square(left_total)
    right = total - left_total
    divisor = weight - left_weight
    is_valid = (left_weight >= min_leaf) & (divisor >= min_leaf)
    right *= right
    right /= np.maximum(np.add(divisor, penalty, out=divisor), 1, out=divisor)
    gains /= np.maximum(np.add(left_weight, penalty, out=divisor), 1, out=divisor)
    gains += right
    # The margin prevents rounding error from splitting a node whose targets are all equal.
    gains -= total**2 / (weight + penalty) * (1 + 1e-12) + 1
    gains *= is_valid
    return gains


def _segmented_split_gains(
    weights: np.ndarray,
    totals: np.ndarray,
    lengths: np.ndarray,
    min_leaf: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Compute :func:`split_gains` for a split after each entry of several sorted segments."""
    left_sums, node_sums = [], []
    for column in (weights, totals):
        cumulative = np.cumsum(column)
        ends = cumulative[np.cumsum(lengths) - 1]
        sums = np.diff(ends, prepend=0)
        left_sums.append((cumulative - (ends - sums).repeat(lengths)).astype(float))
        node_sums.append(sums.astype(float).repeat(lengths))
    return split_gains(
        *left_sums, *node_sums, min_leaf.repeat(lengths), penalty.repeat(lengths)
    )


def _segmented_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment."""
    starts = start_offsets(lengths)
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, starts).repeat(lengths)
    )
    return max_indices[np.searchsorted(max_indices, starts)]


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two adjacent values, or the lower one if no float lies between them."""
    return np.minimum((lower + upper) / 2, np.nextafter(upper, lower))


def find_best_split(
    features: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    params: TreeParams,
) -> tuple[int, float] | None:
    """Find the feature and threshold that :class:`TreeBuilder` would choose for a node, given its histogram.

    The histogram holds a positive weight and an integer-valued total for each observed (feature, value) pair.
    """
    candidates = shuffle_features(params.seed, params.allowed)[
        0, : params.split_features[0]
    ]
    rank = np.full(params.allowed.shape[1], len(candidates))
    rank[candidates] = np.arange(len(candidates))
    order = np.lexsort((values, rank[features]))[
        : np.count_nonzero(rank[features] < len(candidates))
    ]
    if (
        params.max_depth[0] < 1
        or weights[features == candidates[0]].sum() < params.min_split[0]
    ):
        return None
    lengths = np.bincount(rank[features[order]])
    sums = np.stack([weights[order], totals[order]]).astype(np.int64)
    gains = _segmented_split_gains(
        *sums,
        lengths,
        params.min_leaf.repeat(len(candidates)),
        params.penalty.repeat(len(candidates)),
    )
    if gains.max() <= 0:
        return None
    lower, upper = order[gains.argmax() : gains.argmax() + 2]
    return int(features[lower]), float(midpoint_threshold(values[lower], values[upper]))


class _SplitCandidates(NamedTuple):
    """The splits tied for the best gain at each node, sorted by ``node``, with their left-child sums.

    ``order`` sorts the samples by each candidate feature. A split's left child spans ``start`` to ``last`` in it.
    """

    order: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    start: np.ndarray
    last: np.ndarray
    left_weight: np.ndarray
    left_total: np.ndarray


def _sample_features(
    seeds: np.ndarray, allowed: np.ndarray, n_candidates: np.ndarray
) -> np.ndarray:
    """Sample candidate features, indexed ``[rank, node]``. Nodes with fewer candidates are padded with their first."""
    shuffled = shuffle_features(seeds, allowed).T[: n_candidates.max()]
    return np.where(
        np.arange(len(shuffled))[:, None] < n_candidates, shuffled, shuffled[0]
    )


def _interleave_siblings(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    interleaved = left.repeat(2)
    interleaved[1::2] = right
    return interleaved


class TreeBuilder:
    """Builds trees on concatenated training sets of the given ``sizes``."""

    def __init__(self, features: np.ndarray, sizes: np.ndarray):
        """Precompute the dense rank of every value within its feature column."""
        self.features = features
        self.ranks = np.zeros((features.shape[1], sizes.sum()), np.int32)
        for ranks, column in zip(self.ranks, map(np.ascontiguousarray, features.T)):
            sorted_values = column[order := column.argsort()]
            ranks[order[1:]] = np.cumsum(sorted_values[1:] != sorted_values[:-1])

    def _best_cuts(
        self,
        samples: RowSamples,
        candidates: np.ndarray,
        min_leaf: np.ndarray,
        penalty: np.ndarray,
    ) -> _SplitCandidates:
        """Find the highest-gain splits. ``samples`` must be sorted by node and have integer weights and totals."""
        node = samples.node
        sizes = np.bincount(samples.node)
        n_rows = len(self.features)
        starts = start_offsets(sizes)
        flat_idx = (candidates * n_rows).take(node, axis=1)
        flat_idx += samples.row
        keys = self.ranks.take(flat_idx) + node * n_rows
        order = sort_keys_in_place(keys, len(sizes) * n_rows)

        # If every row is sampled once, as in boosting, the cumulative weights are the same for all features.
        left_sums, node_sums, weight_order = (
            [],
            [],
            order if samples.weight.max() > 1 else order[:1],
        )
        for column, column_order in (
            (samples.weight, weight_order),
            (samples.total, order),
        ):
            sums, cumulative = np.add.reduceat(column, starts), column.take(
                column_order
            ).cumsum(axis=1)
            cumulative -= start_offsets(sums)[node]
            left_sums.append(cumulative.astype(float))
            node_sums.append(sums.astype(float)[node])
        gains = split_gains(*left_sums, *node_sums, min_leaf[node], penalty[node])
        gains[:, :-1] *= keys[:, :-1] != keys[:, 1:]

        best_gain = np.maximum.reduceat(gains.max(axis=0), starts)
        last = np.flatnonzero(gains == np.where(best_gain > 0, best_gain, np.nan)[node])
        nodes = node[last % len(node)]
        last = last[sort_keys_in_place(nodes, len(sizes))]
        candidate_idx = last // len(node)
        start = candidate_idx * len(node) + starts[nodes]
        left_sums = [sums.take(last % sums.size) for sums in left_sums]
        return _SplitCandidates(
            order.ravel(),
            nodes,
            candidates[candidate_idx, nodes],
            start,
            last,
            *left_sums,
        )

    def grow(
        self,
        samples: RowSamples,
        params: TreeParams,
        scale: np.ndarray | None = None,
        twins: TreeReplicas | None = None,
    ) -> Trees:
        """Grow one tree per entry of ``params``, or per replica in ``twins``, greedily minimizing weighted squared error.

        Totals are multiplied by their entry's ``scale`` and rounded. A tree with no sampled rows predicts 0.
        """
        entry = np.arange(len(params.seed))
        if scale is None:
            scale = 2.0**50 / np.maximum(
                np.bincount(samples.node, np.abs(samples.total)), 1e-100
            )
        order = np.flatnonzero(samples.weight > 0)
        order = order[samples.node[order].argsort(kind="stable")]
        columns = samples.weight, np.rint(samples.total * scale[samples.node])
        sizes = np.bincount(samples.node[order], minlength=len(entry))
        weight, total = (
            np.bincount(samples.node[order], column[order], len(entry)).astype(float)
            for column in columns
        )
        samples, starts = RowSamples(
            *samples[:2], *(column.astype(np.int64) for column in columns)
        ), start_offsets(sizes)
        salts = params.allowed.cumsum(axis=1) + 1
        root_candidates = _sample_features(
            params.seed, params.allowed, params.split_features
        )
        uses_all_features = (params.split_features == params.allowed.sum(axis=1)).all()

        # Nodes reached by the same splits form a group, which shares its samples and is searched once.
        group, seed = twins or (entry, params.seed)
        roots = np.arange(len(group))
        levels = []
        first_id = 0
        while n_nodes := len(group):
            value = total / scale[entry] / np.maximum(weight + params.penalty[entry], 1)
            left = first_id + np.arange(n_nodes)
            feature = np.zeros(n_nodes, int)
            threshold = np.full(n_nodes, np.inf)
            can_split = (
                (len(levels) < params.max_depth[entry])
                & (weight >= params.min_split[entry])
                & (sizes > 1)
            )
            levels.append((left, feature, threshold, value[group], weight[group]))
            if not len(active := np.flatnonzero(can_split)):
                break
            active_entries, sample_idx = (
                entry[active],
                order[concat_ranges(starts[active], sizes[active])],
            )
            samples = RowSamples(
                np.arange(len(active_entries)).repeat(sizes[active]),
                *(column[sample_idx] for column in samples[1:]),
            )
            if uses_all_features:
                candidates = root_candidates.take(active_entries, axis=1)
            else:
                seeds = np.empty(len(entry), seed.dtype)
                seeds[group] = seed
                candidates = _sample_features(
                    seeds[active],
                    params.allowed.take(active_entries, axis=0),
                    params.split_features[active_entries],
                )
            best_splits = self._best_cuts(
                samples,
                candidates,
                params.min_leaf[active_entries],
                params.penalty[active_entries],
            )
            if not len(best_splits.node):
                break

            # Break ties by choosing the split whose feature comes first in the node's shuffled order.
            tie_counts = np.bincount(active[best_splits.node], minlength=len(entry))
            split_nodes = np.flatnonzero(tie_counts[group])
            n_tied = tie_counts[group[split_nodes]]
            tied_splits = concat_ranges(
                start_offsets(tie_counts)[group[split_nodes]], n_tied
            )
            hashes = scramble(
                seed[split_nodes].repeat(n_tied),
                salts[active_entries[best_splits.node], best_splits.feature][
                    tied_splits
                ],
            )
            chosen = tied_splits[_segmented_argmax(~hashes, n_tied)]
            is_used = np.bincount(chosen) > 0
            used, split_idx, order = (
                np.flatnonzero(is_used),
                (is_used.cumsum() - 1)[chosen],
                best_splits.order,
            )
            node, features, start, last, left_weight, left_total = (
                values[used] for values in best_splits[1:]
            )

            thresholds = midpoint_threshold(
                *(
                    self.features[samples.row[order[pos]], features]
                    for pos in (last, last + 1)
                )
            )
            first_id += n_nodes
            left[split_nodes] = first_id + 2 * np.arange(len(split_nodes))
            feature[split_nodes], threshold[split_nodes] = (
                features[split_idx],
                thresholds[split_idx],
            )
            group = _interleave_siblings(2 * split_idx, 2 * split_idx + 1)
            seed = _interleave_siblings(
                *scramble(seed[split_nodes], np.arange(2)[:, None])
            )

            parent, left_size = active[node], last + 1 - start
            entry, starts = entry[parent].repeat(2), _interleave_siblings(
                start, last + 1
            )
            stats = (left_size, sizes), (left_weight, weight), (left_total, total)
            sizes, weight, total = (
                _interleave_siblings(left_stat, node_stat[parent] - left_stat)
                for left_stat, node_stat in stats
            )
        return Trees(roots, *map(np.concatenate, zip(*levels)))
