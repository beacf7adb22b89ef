"""Random forests trained on all rows of a table with a small number of features.

Spark draws every tree's bootstrap sample and aggregates it per grid cell in one pass, then grows the trees from
those sums. If all cells fit in one task, each tree is grown within a task. Otherwise, the same trees are split into
subtrees and grown across tasks; see :mod:`metercast.operators.large_trees`. Unlike in MLlib, forests over different
row subsets can share a pass, and the bootstrap samples can be reproduced for out-of-bag scoring.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_get,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from metercast.functions.naming import alias_columns
from metercast.functions.numbers import sum_columns
from metercast.kernels.pools import POISSON_CDF, build_tree_params
from metercast.kernels.saplings import grow_from_cell_sums
from metercast.kernels.trees import Trees
from metercast.names import POD_MONTH_KEYS, SEED
from metercast.operators.feature_grid import FeatureGrid
from metercast.operators.features import LAG_FEATURES
from metercast.operators.large_trees import NODE_KEYS, grow_subtree, split_large_nodes
from metercast.operators.skew import (
    with_distributed_row_number,
    repartition_for_compute,
    get_num_partitions,
)
from metercast.session import materialize

# Maximum number of nodes to collect and broadcast, at 40 bytes per node.
MAX_NODES = 4_000_000
MAX_CELLS_PER_TASK = 200_000

_INTEGERS = pa.list_(pa.int64())
_FLOATS = pa.list_(pa.float64())
_NODE_TYPES = {
    "left": _INTEGERS,
    "feature": _INTEGERS,
    "threshold": _FLOATS,
    "value": _FLOATS,
    "weight": _FLOATS,
}
_TREE_SCHEMA = pa.schema(
    {"model": pa.int32(), "tree": pa.int32(), "path": pa.string(), **_NODE_TYPES}
)
_MAX_FORESTS = 63
# Trees are aggregated and grown in blocks, with columns per tree, which reduces shuffled rows by this factor.
_TREES_PER_BLOCK = 5
_SUM_COLUMNS = [
    f"{name}_{slot}" for slot in range(_TREES_PER_BLOCK) for name in ("weight", "total")
]


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters of a bootstrapped random forest."""

    trees: int = 50
    max_depth: int = 10
    split_features: int = 3

    @property
    def settings(self) -> dict[str, object]:
        """The per-tree hyperparameters as a forest settings dict."""
        return {
            "max_depth": self.max_depth,
            "feature_rule": "count",
            "feature_value": self.split_features,
        }


@dataclass(frozen=True)
class GridTable:
    """A materialized training table with the target ``kwh``, a grid ``cell`` and a ``row_hash`` per row.

    ``cells`` is the number of non-empty cells, and ``task_cells`` is the maximum number of cells per task.
    """

    rows: DataFrame
    keys: Sequence[str]
    grid: FeatureGrid
    cells: int
    task_cells: int = MAX_CELLS_PER_TASK

    @classmethod
    def of(
        cls,
        table: DataFrame,
        features: Sequence[str] = LAG_FEATURES,
        keys: Sequence[str] = POD_MONTH_KEYS,
    ) -> Self:
        """Fit a feature grid to ``table`` and assign each row to a cell. ``keys`` must uniquely identify a row."""
        df = materialize(table)
        grid = FeatureGrid.fit(df, features)
        df = df.withColumns(
            {"cell": grid.cell(), "row_hash": xxhash64(lit(SEED), *keys)}
        )
        return cls(df, keys, grid, df.select("cell").distinct().count())

    def numbered(self, order_by: Sequence[str]) -> Self:
        """Return a copy with a 1-based row number in ``place``. ``order_by`` must break all ties."""
        numbered_df = with_distributed_row_number(
            self.rows.drop(*self.grid.features), [], order_by, "place"
        )
        return replace(self, rows=materialize(numbered_df))


def _uniform_draw(tree: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) that depends only on the row and the tree."""
    return shiftrightunsigned(xxhash64("row_hash", tree), 11) * 2.0**-53


def _bootstrap_weight(uniform_col: str) -> Column:
    """Convert a row's uniform draw to its bootstrap sample count using the inverse Poisson(1) CDF."""
    cases = " ".join(
        f"WHEN {uniform_col} < {cdf!r}D THEN {count}"
        for count, cdf in enumerate(POISSON_CDF.tolist())
    )
    return expr(f"CASE {cases} ELSE {len(POISSON_CDF)} END")


def is_in_bag(tree: Column) -> Column:
    """Return whether the row is in the tree's bootstrap sample."""
    return _uniform_draw(tree) >= math.exp(-1)


def compute_bootstrap_sums(
    table: GridTable, subset_filters: Sequence[Column], trees: int
) -> DataFrame:
    """Sum each tree's bootstrap weights and weighted targets per ``forest``, tree ``block`` and ``cell``.

    Forest i samples from the rows matching ``subset_filters[i]``. Rows that belong to the same
    forests are pre-aggregated, so adding forests does not multiply the per-row work.
    """
    membership_mask = sum_columns(
        shiftleft(condition.cast("bigint"), forest_id)
        for forest_id, condition in enumerate(subset_filters)
    )
    return compute_bootstrap_sums_by_mask(
        table, membership_mask, len(subset_filters), trees
    )


def compute_bootstrap_sums_by_mask(
    table: GridTable, membership_mask: Column, num_forests: int, trees: int
) -> DataFrame:
    """Like :func:`compute_bootstrap_sums`, but bit i of ``membership_mask`` selects the rows for forest i."""
    if num_forests > _MAX_FORESTS:
        raise ValueError(f"At most {_MAX_FORESTS} forests can share a pass")
    slots = range(_TREES_PER_BLOCK)
    first_tree_id = col("block") * _TREES_PER_BLOCK
    return (
        table.rows.select(
            "cell", "kwh", "row_hash", membership_mask.alias("membership")
        )
        # Avoid every task shuffling partial sums for nearly every cell. Range partitioning still splits skewed cells.
        .repartitionByRange(get_num_partitions(table.rows), "cell", "row_hash")
        .sortWithinPartitions("cell")
        .withColumn(
            "block", explode(sequence(lit(0), lit((trees - 1) // _TREES_PER_BLOCK)))
        )
        .withColumns(
            {f"draw_{slot}": _uniform_draw(first_tree_id + slot) for slot in slots}
        )
        .withColumns(
            {f"weight_{slot}": _bootstrap_weight(f"draw_{slot}") for slot in slots}
        )
        .withColumns(
            {f"total_{slot}": col(f"weight_{slot}") * col("kwh") for slot in slots}
        )
        .transform(_aggregate_sums, "membership", "block", "cell")
        .withColumn("forest", explode(sequence(lit(0), lit(num_forests - 1))))
        .where(bit_get("membership", "forest") == 1)
        .drop("membership")
    )


def _aggregate_sums(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(
        *alias_columns({name: F.sum(name) for name in _SUM_COLUMNS})
    )


@dataclass(frozen=True)
class GridForests:
    """Fitted forests keyed by ID. Trees and forests with an empty bootstrap sample are omitted.

    ``nodes`` holds the node arrays in a broadcast variable, so this object is cheap to serialize with a task.
    """

    grid: FeatureGrid
    nodes: Broadcast
    tree_numbers: dict[int, list[int]]

    def trees(self, forest_id: int = 0) -> Trees:
        """Return the trees of one forest."""
        return Trees(*self.nodes.value[forest_id])

    def tree_values(self, cells: np.ndarray, forest_id: int = 0) -> np.ndarray:
        """Return each tree's prediction for each cell as a (tree, cell) matrix."""
        trees = self.trees(forest_id)
        levels = self.grid.decode(cells)
        row_indices = np.arange(len(cells))
        return np.stack(
            [
                trees.descend(levels, row_indices, np.full(len(row_indices), root))
                for root in trees.roots
            ]
        )

    def values(self, cells: np.ndarray, forest_id: int = 0) -> np.ndarray:
        """Return the forest's prediction for each cell."""
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        return (
            sum(self.tree_values(unique_cells, forest_id))
            / len(self.tree_numbers[forest_id])
        )[inverse]

    def expectations(self, cells: np.ndarray, forest_id: int = 0) -> np.ndarray:
        """Return the expected prediction per cell, following both branches of splits on unknown features."""
        trees = self.trees(forest_id)
        levels = self.grid.decode(cells)
        return sum(trees.expectation(levels, root) for root in trees.roots) / len(
            trees.roots
        )

    def _as_column(
        self,
        predict_fn: Callable[[np.ndarray, int], np.ndarray],
        cell: Column,
        forest_id_col: Column,
    ) -> Column:
        def predict_batch(cell_array: pa.Array, forest_id_array: pa.Array) -> pa.Array:
            cells = cell_array.to_numpy()
            forest_ids = forest_id_array.to_numpy()
            predictions = np.full(len(cell_array), np.nan)
            for forest_id in self.tree_numbers.keys() & set(np.unique(forest_ids)):
                predictions[forest_ids == forest_id] = predict_fn(
                    cells[forest_ids == forest_id], forest_id
                )
            return pa.array(predictions, from_pandas=True)

        return arrow_udf(predict_batch, "double")(cell, forest_id_col)

    def predict(self, cell: Column, forest_id: Column | int = 0) -> Column:
        """Return :meth:`values` as a column, or null if the forest is missing."""
        return self._as_column(self.values, cell, lit(forest_id))

    def expect(self, cell: Column, forest_id: Column | int = 0) -> Column:
        """Return :meth:`expectations` as a column, or null if the forest is missing."""
        return self._as_column(self.expectations, cell, lit(forest_id))

    def impurity_importance(self) -> dict[str, float]:
        """Return each feature's fraction of the total squared error reduction across all forests."""
        total_gains = np.zeros(len(self.grid.features))
        for trees in map(self.trees, self.tree_numbers):
            splits = np.flatnonzero(trees.left != np.arange(len(trees.left)))
            for child in (trees.left[splits], trees.left[splits] + 1):
                gains = (
                    trees.weight[child]
                    * (trees.value[child] - trees.value[splits]) ** 2
                )
                total_gains += np.bincount(
                    trees.feature[splits], gains, len(total_gains)
                )
        return dict(
            zip(self.grid.features, (total_gains / (total_gains.sum() or 1)).tolist())
        )


def _grow_whole_trees(
    sums: DataFrame, grid: FeatureGrid, feature_indices: list[int], shape: ForestParams
) -> DataFrame:
    """Grow each block of trees in a single task and return one row of node arrays per tree."""

    def grow_block(cell_sums: pa.Table) -> pa.Table:
        forest_id = cell_sums["forest"][0].as_py()
        block_id = cell_sums["block"][0].as_py()
        levels = grid.decode(cell_sums["cell"].to_numpy())[:, feature_indices]
        tree_rows = []
        for slot, tree_id in enumerate(
            range(shape.trees)[block_id * _TREES_PER_BLOCK :][:_TREES_PER_BLOCK]
        ):
            weights = cell_sums[f"weight_{slot}"].to_numpy()
            totals = cell_sums[f"total_{slot}"].to_numpy()
            if weights.any():
                scale = 2.0**50 / max(np.abs(totals).sum(), 1e-100)
                tree = grow_from_cell_sums(
                    levels,
                    weights,
                    totals,
                    build_tree_params(shape.settings, tree_id, len(feature_indices)),
                    scale,
                )
                tree_rows.append(
                    {"model": forest_id, "tree": tree_id, "path": "", **tree._asdict()}
                )
        return pa.Table.from_pylist(tree_rows, _TREE_SCHEMA)

    # Assign blocks round-robin: with so few, hash partitioning would give some tasks several and others none.
    block_index = col("forest") * math.ceil(shape.trees / _TREES_PER_BLOCK) + col(
        "block"
    )
    partitioned_df = sums.withColumn("turn", block_index).repartitionById(
        get_num_partitions(sums), "turn"
    )
    blocks = _aggregate_sums(partitioned_df, "turn", "forest", "block", "cell").groupBy(
        "turn"
    )
    return blocks.applyInArrow(grow_block, from_arrow_schema(_TREE_SCHEMA))


def _grow_subtree_table(draws: pa.Table) -> pa.Table:
    node_key = {name: draws[name][0].as_py() for name in NODE_KEYS}
    return pa.Table.from_pylist(
        [node_key | grow_subtree(draws)._asdict()], _TREE_SCHEMA
    )


def _grow_trees_distributed(
    sums: DataFrame, table: GridTable, features: Sequence[str], shape: ForestParams
) -> DataFrame:
    """Grow trees across tasks and return one row of node arrays per large node and per single-task subtree."""
    slots = array(
        *[
            expr(f"struct(weight_{n} AS weight, total_{n} AS total)")
            for n in range(_TREES_PER_BLOCK)
        ]
    )
    samples_df = materialize(
        _aggregate_sums(sums, "forest", "block", "cell")
        .select("*", posexplode(slots).alias("slot", "sums"))
        .selectExpr(
            "forest AS model",
            f"block * {_TREES_PER_BLOCK} + slot AS tree",
            "cell",
            "sums.*",
        )
        .where((col("weight") > 0) & (col("tree") < shape.trees))
    )
    (max_abs_sum,) = (
        samples_df.groupBy("model", "tree")
        .agg(F.sum(F.abs("total")).alias("sum"))
        .agg(F.max("sum"))
        .first()
    )
    settings = shape.settings | {"scale": 2.0**50 / (max_abs_sum or 1)}
    sample_cols = {
        "path": lit(""),
        "settings": struct(
            *alias_columns({name: lit(value) for name, value in settings.items()})
        ),
        "features": table.grid.levels_in(col("cell"), features),
    }
    partitioned = split_large_nodes(
        samples_df.withColumns(sample_cols).drop("cell"), table.task_cells
    )
    subtrees_df = (
        repartition_for_compute(partitioned.small, NODE_KEYS)
        .groupBy(*NODE_KEYS)
        .applyInArrow(_grow_subtree_table, from_arrow_schema(_TREE_SCHEMA))
    )
    single_node_arrays = map(
        array, (lit(0), "feature", "threshold", "node_value", "node_weight")
    )
    return subtrees_df.union(partitioned.splits.select(*NODE_KEYS, *single_node_arrays))


def grow_forests(
    sums: DataFrame,
    table: GridTable,
    shape: ForestParams,
    features: Sequence[str] | None = None,
) -> GridForests:
    """Grow trees from :func:`compute_bootstrap_sums` on ``features`` (default: all), check their size and collect them."""
    grid, features = table.grid, features or table.grid.features
    feature_indices = [grid.features.index(feature) for feature in features]
    sums = sums.withColumn("cell", col("cell").bitwiseAND(grid.bits_of(features)))
    if table.cells <= table.task_cells:
        trees_df = materialize(_grow_whole_trees(sums, grid, feature_indices, shape))
    else:
        trees_df = materialize(_grow_trees_distributed(sums, table, features, shape))
    if (trees_df.agg(F.sum(size("left"))).first()[0] or 0) > MAX_NODES:
        raise ValueError(
            f"Over {MAX_NODES} nodes are too many to broadcast; use fewer or shallower trees"
        )

    subtrees: dict[int, dict[int, dict[str, Trees]]] = {}
    for forest_id, tree_id, path, *node_arrays in (
        trees_df.toArrow().sort_by("tree").to_pandas().itertuples(index=False)
    ):
        subtrees.setdefault(forest_id, {}).setdefault(tree_id, {})[path] = Trees(
            np.zeros(1, int), *node_arrays
        )
    forests = {}
    for forest_id, subtrees_by_tree in subtrees.items():
        trees = Trees.join(
            [
                Trees.assemble(subtrees_by_path)
                for subtrees_by_path in subtrees_by_tree.values()
            ]
        )
        forests[forest_id] = tuple(
            trees._replace(feature=np.take(feature_indices, trees.feature))
        )
    tree_ids = {forest_id: list(subtrees[forest_id]) for forest_id in sorted(subtrees)}
    return GridForests(
        grid, sums.sparkSession.sparkContext.broadcast(forests), tree_ids
    )


def fit_grid_forests(
    table: GridTable,
    shape: ForestParams = ForestParams(),
    subset_filters: Sequence[Column] = (),
) -> GridForests:
    """Fit one forest per subset filter, with IDs from 0, or a single forest on all rows if none are given."""
    return grow_forests(
        compute_bootstrap_sums(table, list(subset_filters) or [lit(True)], shape.trees),
        table,
        shape,
    )
