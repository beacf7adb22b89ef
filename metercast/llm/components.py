"""Connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, nvl, when

from metercast.llm.ragged import chunk_slices
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

_EDGE_BATCH_SIZE = 1 << 20


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        degrees = batch["neighbours"].value_lengths().to_numpy()
        for chunk in chunk_slices(degrees, _EDGE_BATCH_SIZE):
            neighbours = batch["neighbours"][chunk].flatten().to_numpy()
            yield _to_star_edges(
                np.repeat(batch["node"][chunk].to_numpy(), degrees[chunk]), neighbours
            )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction step towards the smallest node, preserving connectivity (Liu and Tarjan 2019).

    Each edge points from ``node`` to a smaller ``root``. A node keeps only the edge to its parent, its smallest
    neighbour, and reassigns its other edges to that parent. Each ``root`` is also replaced by its own parent, if any.
    """
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    joined = skew_aware_join(edges, parents, ["node"], ["root"])
    joined = skew_aware_join(
        joined, parents.toDF("root", "beyond"), ["root"], ["node"], "left"
    )
    endpoints = when(col("root") == col("lowest"), col("node")).otherwise(
        col("lowest")
    ), nvl("beyond", "root")
    has_changed = (col("root") != col("lowest")) | col("beyond").isNotNull()
    new_edges = joined.select(
        greatest(*endpoints).alias("node"),
        least(*endpoints).alias("root"),
        has_changed.alias("has_moved"),
    )
    return (
        new_edges.filter("node != root")
        .groupBy("node", "root")
        .agg(F.max("has_moved").alias("has_moved"))
    )


def connected_components(adjacency_df: DataFrame) -> DataFrame:
    """Compute components from adjacency lists ``(node, neighbours)``, returning ``(node, root)`` per non-root node.

    ``root`` is the smallest node in the component. Each task reduces its edges to a spanning forest before the
    shuffle, so the row count of a dense cluster scales with its nodes rather than its edges.
    """
    edges = materialize(
        adjacency_df.mapInArrow(_sparsify_edges, "node long, root long").distinct()
    )
    while True:
        edges = materialize(_contract_edges(edges.select("node", "root")))
        if not edges.agg(F.max("has_moved")).first()[0]:
            return edges.select("node", "root")
