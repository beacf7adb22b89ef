"""Distributed tree training for data that does not fit in a single task (Panda et al., 2009).

Nodes with too many rows are split level by level, using histograms that Spark aggregates over all their rows,
until each node fits in one task. Distributed and local splits apply the same criterion to integer sums, so
the trees do not depend on the per-task row limit.

The samples table has one row per node (``NODE_KEYS``) and sample, with its ``features``, bootstrap count
``weight``, weighted target sum ``total`` and the model's ``settings`` struct, whose ``scale`` quantizes totals
to integers. Samples start at the root, with an empty ``path``. Zero-weight samples are routed but not trained on.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, posexplode, rint
from pyspark.sql.types import StructType

from metercast.kernels.pools import build_tree_params
from metercast.kernels.saplings import grow_from_cell_sums
from metercast.kernels.trees import TreeParams, Trees, find_best_split
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

NODE_KEYS = ["model", "tree", "path"]

_SPLIT_SCHEMA = "feature int, threshold double, node_value double, node_weight double"


class PartitionedTrees(NamedTuple):
    """The large nodes (``splits``), samples in large leaves (``leaf``) and samples in small nodes (``small``).

    ``splits`` and ``leaf`` include a ``node_value``. An infinite ``threshold`` marks a leaf.
    """

    splits: DataFrame
    leaf: DataFrame
    small: DataFrame


def to_feature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``features`` column of equal-length lists to a matrix with one row per list."""
    return (
        pa.table(batch)["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(batch), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32), matrix.ravel()
    )


def _get_node_rules(node_rows: pa.Table, num_features: int) -> tuple[TreeParams, float]:
    settings = node_rows["settings"][0].as_py()
    return (
        build_tree_params(settings, node_rows["tree"][0].as_py(), num_features).below(
            node_rows["path"][0].as_py()
        ),
        settings["scale"],
    )


def grow_subtree(samples: pa.Table) -> Trees:
    """Grow the subtree rooted at a small node from all of its samples. Features must be grid levels."""
    features = to_feature_matrix(samples)
    sums = (samples[name].to_numpy() for name in ("weight", "total"))
    return grow_from_cell_sums(
        features, *sums, *_get_node_rules(samples, features.shape[1])
    )


def _choose_split(histogram: pa.Table) -> pa.Table:
    features, values, weights, totals = (
        histogram[name].to_numpy() for name in ("feature", "value", "weight", "total")
    )
    params, scale = _get_node_rules(histogram, features.max() + 1)
    in_bag = weights > 0
    feature, threshold = find_best_split(
        features[in_bag], values[in_bag], weights[in_bag], totals[in_bag], params
    ) or (0, np.inf)
    weight = float(weights[features == 0].sum())
    total = totals[features == 0].sum()
    value = total / scale / max(weight + params.penalty[0], 1)
    split = {
        "feature": np.int32([feature]),
        "threshold": [threshold],
        "node_value": [value],
        "node_weight": [weight],
    }
    return pa.table({name: histogram[name][:1] for name in NODE_KEYS} | split)


def _find_best_splits(samples_df: DataFrame) -> DataFrame:
    histograms_df = (
        samples_df.select("*", posexplode("features").alias("feature", "value"))
        .groupBy(*NODE_KEYS, "settings", "feature", "value")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(rint(col("total") * col("settings.scale"))).alias("total"),
        )
    )
    schema = StructType(
        [*samples_df.select(*NODE_KEYS).schema, *StructType.fromDDL(_SPLIT_SCHEMA)]
    )
    return histograms_df.groupBy(*NODE_KEYS).applyInArrow(_choose_split, schema)


def split_large_nodes(samples_df: DataFrame, task_rows: int) -> PartitionedTrees:
    """Split until no pending node has more than ``task_rows`` samples. Features must have bounded cardinality."""
    levels = []
    is_leaf = col("threshold") == float("inf")
    branch = (
        (col("features")[col("feature")] > col("threshold")).cast("int").cast("string")
    )
    while True:
        large_nodes_df = (
            samples_df.groupBy(*NODE_KEYS).count().filter(col("count") > task_rows)
        )
        splits_df = materialize(
            _find_best_splits(
                skew_aware_join(
                    samples_df,
                    large_nodes_df,
                    NODE_KEYS,
                    ["features", "total"],
                    "left_semi",
                )
            )
        )
        joined_df = materialize(
            skew_aware_join(
                samples_df, splits_df, NODE_KEYS, ["features", "total"], "left"
            )
        )
        small_node_samples_df = joined_df.filter(col("threshold").isNull()).select(
            *samples_df.columns
        )
        levels.append((splits_df, joined_df.filter(is_leaf), small_node_samples_df))
        if splits_df.filter(~is_leaf).isEmpty():
            return PartitionedTrees(
                *(reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels))
            )
        samples_df = (
            joined_df.filter(~is_leaf)
            .withColumn("path", concat("path", branch))
            .select(*samples_df.columns)
        )
