"""Biconnected components (blocks) and cut vertices (articulation points), ignoring edge direction.

In a BFS spanning forest, each vertex represents the edge to its parent. Every non-tree edge closes a cycle, which is
traced upwards from both endpoints, and the tree edges on that cycle share a block (cf. Tarjan and Vishkin 1985). Each
block is rooted at one vertex, its `top`. Each edge of a pendant tree is its own block.

The edges of a chain are either all bridges or all in one block, so the search replaces them with a single shortcut
edge between the chain's endpoints. Chain length therefore adds no hops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.graph.chains import find_undirected_chains
from tallygraph.graph.model import EdgeSet, join_endpoints
from tallygraph.graph.traversal import (
    BOTH_DIRECTIONS,
    OWN,
    Hop,
    propagate_max_values,
    traversal,
)
from tallygraph.operators.joins import (
    checkpoint_and_check_size,
    fits_broadcast,
    lookup_join,
)
from tallygraph.operators.merging import union_all
from tallygraph.session import bind_to_session
from tallygraph.storage import checkpoint, checkpoint_and_count


def find_biconnected_blocks(edge_set: EdgeSet) -> DataFrame:
    """Assign each non-isolated vertex to the unique `block` in which it lies below the `top`.

    `n_below` counts the block's vertices below its `top`. Each connected component has one root, whose `top` is null.
    """
    chains = find_undirected_chains(edge_set)
    end_id = F.when(F.col("is_end"), F.col("id"))
    spans = chains.groupBy("chain").agg(
        F.min(end_id).alias("src"),
        F.max(end_id).alias("dst"),
        F.count("*").alias("length"),
    )
    shortcuts, n_shortcuts = checkpoint_and_count(spans.filter(F.col("length") > 2))
    if n_shortcuts:
        remaining_edges = join_endpoints(
            edge_set.edges, chains.filter("NOT is_end").select("id"), "left_anti"
        )
        contracted = EdgeSet.of(
            remaining_edges.unionByName(shortcuts.select("src", "dst"))
        )
        forest = _expand_chains(_label_forest_blocks(contracted), chains, shortcuts)
    else:
        forest = _label_forest_blocks(edge_set)
    assignments = checkpoint(forest.withColumn("block", F.coalesce("block", "id")))
    blocks = assignments.groupBy("block").agg(
        F.min_by("parent", "level").alias("top"), F.count("parent").alias("n_below")
    )
    blocks, can_broadcast = checkpoint_and_check_size(blocks)
    return checkpoint(
        lookup_join(assignments, blocks, "block", "inner", can_broadcast).drop(
            "parent", "level"
        )
    )


def assign_edges_to_blocks(edges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Label each edge with the `block` of its deeper endpoint, plus that block's `top` and `n_below`."""
    names = ("block", "top", "n_below")
    src_is_deeper = F.col("src_top") == F.col("dst")
    block_cols = [
        F.when(src_is_deeper, F.col(f"src_{name}"))
        .otherwise(F.col(f"dst_{name}"))
        .alias(name)
        for name in names
    ]
    return join_endpoints(edges, blocks).select("src", "dst", *block_cols)


def find_cut_vertices(edge_set: EdgeSet) -> DataFrame:
    """Return each cut vertex with `n_pieces`, the number of parts its component splits into when it is removed.

    `n_bridges` counts the bridges incident to the vertex.
    """
    non_roots = find_biconnected_blocks(edge_set).dropna(subset="top")
    memberships = non_roots.select(
        F.explode(F.array("id", "top")).alias("id"), "block", "n_below"
    ).distinct()
    block_counts = memberships.groupBy("id").agg(
        F.count("*").alias("n_pieces"),
        F.count_if(F.col("n_below") == 1).alias("n_bridges"),
    )
    return block_counts.filter(F.col("n_pieces") > 1)


def _label_forest_blocks(edge_set: EdgeSet) -> DataFrame:
    """Return the spanning forest with a `block` label on each vertex whose parent edge lies on a cycle."""
    forest = _build_spanning_forest(edge_set)
    with traversal(EdgeSet.of(_find_cycle_edges(edge_set.edges, forest))) as adjacency:
        initial_state = adjacency.vertices.selectExpr(
            "id", "struct(in_degree + out_degree AS degree, id) AS best"
        )
        labels = propagate_max_values(
            adjacency, initial_state, {"best": BOTH_DIRECTIONS}, lead_by="best"
        )
    return forest.join(labels.selectExpr("id", "best.id AS block"), "id", "left")


def _expand_chains(
    forest: DataFrame, chains: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Restore each chain's interior vertices into its shortcut's block, or as a tree path if the shortcut is a bridge.

    Their `level` is not an exact depth; it only places them below some other vertex of the block.
    """
    deeper_end_exprs = [
        f"IF(src_level > dst_level, src{suffix}, dst{suffix})"
        for suffix in ("", "_level", "_block")
    ]
    spans = join_endpoints(shortcuts, forest).selectExpr(
        "chain", "src", *deeper_end_exprs
    )
    spans, can_broadcast = checkpoint_and_check_size(
        spans.toDF("chain", "low_end", "deeper_end", "level", "block")
    )
    members = lookup_join(chains, spans, "chain", "inner", can_broadcast)
    restored = members.filter(
        "NOT is_end OR id = deeper_end AND block IS NULL"
    ).selectExpr(
        "id",
        "level + 1 AS level",
        "IF(deeper_end = low_end, high_side, low_side) AS parent",
        "block",
    )
    return forest.join(restored, "id", "left_anti").unionByName(restored)


def _build_spanning_forest(edge_set: EdgeSet) -> DataFrame:
    """Compute each vertex's `level` and `parent` by BFS from all vertices, keeping the highest-degree root's tree."""
    is_own = f"way = {OWN}"
    candidate = f"root, IF({is_own}, 0, -1) - level AS height, {is_own} AS is_own, IF({is_own}, parent, sender) AS parent"
    output_exprs = [
        "id",
        "best.root",
        "-best.height AS level",
        "best.parent",
        "id AS sender",
        "NOT best.is_own AS active",
    ]
    hop = Hop(
        ["id"],
        [f"max(struct({candidate})) AS best"],
        output_exprs,
        forward="active",
        backward="active",
    )
    with traversal(edge_set, weight=4) as adjacency:
        initial_exprs = [
            "struct(in_degree + out_degree, id) AS root",
            "0 AS level",
            "CAST(NULL AS BIGINT) AS parent",
        ]
        initial_state = adjacency.vertices.selectExpr(
            "id", *initial_exprs, "id AS sender", "true AS active"
        )
        forest = adjacency.converge(initial_state, hop, lead_by="root")
    return bind_to_session(
        edge_set.edges.sparkSession, forest.select("id", "level", "parent")
    )


def _find_cycle_edges(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Return vertex pairs whose parent edges lie on the same cycle. The pair count is bounded by the edge count."""
    can_broadcast = fits_broadcast(forest)
    non_tree_edges = checkpoint(
        join_endpoints(edges, forest, small=can_broadcast).filter(
            "NOT (src_parent <=> dst OR dst_parent <=> src)"
        )
    )
    cycle_edge_dfs = [non_tree_edges.select("src", "dst")]
    pairs = non_tree_edges
    n_pairs = 1
    while n_pairs:
        # Move the deeper endpoint to its parent, or both at equal depth, unless they share a parent.
        active_pairs = pairs.filter(
            "src_level != dst_level OR src_parent != dst_parent"
        ).selectExpr(
            "src",
            "dst",
            "IF(src_level >= dst_level, src_parent, src) AS src_next",
            "IF(dst_level >= src_level, dst_parent, dst) AS dst_next",
        )
        cycle_edge_dfs.append(
            active_pairs.selectExpr(
                "stack(2, src, src_next, dst, dst_next) AS (src, dst)"
            )
        )
        next_pairs = active_pairs.selectExpr(
            "least(src_next, dst_next) AS src", "greatest(src_next, dst_next) AS dst"
        ).distinct()
        pairs, n_pairs = checkpoint_and_count(
            join_endpoints(next_pairs, forest, small=can_broadcast)
        )
    return union_all(cycle_edge_dfs).distinct()
