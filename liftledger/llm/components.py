"""Distributed connected components for graphs too large for a single machine.

Nodes are hash-partitioned into shards. In each iteration, a shard computes the components of its local edges and sends
each node's root (the smallest reachable node) to the shard that owns the node. The root's own shard receives only one
node per shard, so a huge component stays distributed instead of causing skew at its root. The number of iterations is
logarithmic in the length of the longest path.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.tables import checkpoint_table
from liftledger.session import get_shuffle_partitions
from liftledger.sources.workspace import ship_package

EDGES_PER_SHARD = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the (``node``, ``other``) edge list with its component's smallest node as ``root``."""
    ship_package(edges.sparkSession)
    edges = checkpoint_table(edges)
    num_shards = max(
        get_shuffle_partitions(edges.sparkSession),
        math.ceil(2 * edges.count() / EDGES_PER_SHARD),
    )
    edges = edges.select("node", "other").union(edges.select("other", "node"))
    shard_id = F.pmod(F.xxhash64("node"), F.lit(num_shards)).cast("int")
    while True:
        sharded = edges.select(
            shard_id.alias("shard"), "node", "other"
        ).repartitionById(num_shards, "shard")
        edges = checkpoint_table(
            sharded.groupBy("shard").applyInArrow(
                _contract_edges, "node long, other long, root long"
            )
        )

        # Both endpoints of an edge share a root in the shard that processed it, so roots converge once all shards agree.
        root_bounds = edges.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("rival")
        )
        if not root_bounds.where(F.col("root") != F.col("rival")).count():
            return root_bounds.select("node", "root")


def _contract_edges(edges: pa.Table) -> pa.Table:
    """Replace a shard's edges with one from each node to its root, and one from each root to a node this shard owns."""
    nodes, node_indices = np.unique(
        np.r_[edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    local_nodes, neighbours = np.split(node_indices, 2)
    roots = _find_component_roots(local_nodes, neighbours, len(nodes))
    targets = np.where(roots == np.arange(len(nodes)), len(nodes), roots)
    np.minimum.at(targets, roots[local_nodes], local_nodes)
    return pa.table({"node": nodes, "other": nodes[targets], "root": nodes[roots]})


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run vectorised union-find: link each root to its smallest neighbouring root, then apply path compression."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
