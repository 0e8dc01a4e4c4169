"""Connected components of any size, with a bounded number of edges per task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.support.steps import checkpoint
from tablehaul.scale.skew import lookup_join

EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, given a materialized edge list of integer ``node`` and ``target`` ids.

    A component is identified by its smallest node, which has no output row of its own. Edges are partitioned, and each
    partition is contracted into star graphs. Pointer jumping then redirects each edge to its target's parent, and the
    edges are repartitioned by their larger node, repeating until only stars remain. That node has at most one edge per
    partition, so high-degree nodes cannot overload a task.
    """
    num_partitions = max(1, -(-links.count() // edges_per_task))
    forest = _contract_edges(links, num_partitions, "node", "target")
    while num_partitions > 1:
        parents = checkpoint(
            forest.groupBy("node").agg(
                F.min("target").alias("parent"), F.count("*").alias("links")
            )
        )
        joined = lookup_join(
            forest, parents.select(F.col("node").alias("target"), "parent"), ["target"]
        )
        if (
            parents.filter("links > 1").isEmpty()
            and joined.filter(F.isnotnull("parent")).isEmpty()
        ):
            break
        forest = _contract_edges(
            joined.select("node", F.coalesce("parent", "target").alias("target")),
            num_partitions,
            "node",
        )
    return forest.select("node", F.col("target").alias("component"))


def _contract_edges(
    links: DataFrame, num_partitions: int, *partition_cols: str
) -> DataFrame:
    partitioned = links.select(
        F.pmod(F.xxhash64(*partition_cols), num_partitions).alias("part"),
        "node",
        "target",
    )
    return checkpoint(
        partitioned.groupBy("part").applyInArrow(
            _build_star_edges, "node bigint, target bigint"
        )
    )


def _build_star_edges(links: pa.Table) -> pa.Table:
    """Connect each node directly to the smallest node reachable through the given edges."""
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["target"].to_numpy()]
    ).astype(np.int64)
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "target": nodes[roots[has_parent]]})
