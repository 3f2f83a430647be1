"""Connected components of an undirected graph, used to cluster near-duplicates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.graph.model import join_endpoints
from tallygraph.operators.joins import checkpoint_and_check_size
from tallygraph.storage import (
    checkpoint,
    checkpoint_observing,
    release_checkpoint,
    stage,
)


def compute_spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the smallest node in its component.

    This preserves connectivity, while a dense component of n nodes emits n - 1 edges instead of O(n^2).
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Input edges must point from a `node` to a smaller `parent`. Each iteration attaches every node to its smallest
    parent, shortcuts that edge to the grandparent, and rewires the node's other edges to the parents (Liu and
    Tarjan, 2019). The edge count never grows, and a path of n nodes converges in about log n iterations.
    """
    src, dst, src_parent, dst_parent = map(
        F.col, ("src", "dst", "src_parent", "dst_parent")
    )
    endpoints = F.when(dst == src_parent, src).otherwise(src_parent), F.coalesce(
        dst_parent, dst
    )
    edges = checkpoint(edges.select("node", "parent").toDF("src", "dst").distinct())
    while True:
        parents, is_small = checkpoint_and_check_size(
            edges.groupBy(src.alias("id")).agg(F.min(dst).alias("parent"))
        )
        # The root of a large component is a skewed join key; this join distributes its edges across tasks.
        joined, metrics = checkpoint_observing(
            join_endpoints(edges, parents, "left", is_small),
            unsettled=F.count_if((dst != src_parent) | dst_parent.isNotNull()),
        )
        release_checkpoint(edges)
        if not metrics["unsettled"]:
            release_checkpoint(joined)
            return stage(parents.toDF("node", "root"), "roots")
        rewired = joined.select(
            F.greatest(*endpoints).alias("src"), F.least(*endpoints).alias("dst")
        )
        edges = checkpoint(rewired.filter(src != dst).distinct())
        release_checkpoint(parents)
        release_checkpoint(joined)
