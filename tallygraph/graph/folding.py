"""Exact path sums for a large graph using biconnected block decomposition (cf. Sariyüce et al. 2013).

Every path into or out of a block passes through one of its cut vertices, so the subgraph beyond that vertex can be
reduced to a vertex weight: the count and total length of its incoming or outgoing paths. Weights are first aggregated
up the block tree. Each block is then searched once with those weights, and the results are propagated back down.
Bridges need no search, so pendant trees are reduced using joins alone.

The `way` column indicates whether a row counts paths `INTO` or `OUT_OF` a vertex. `top` is a block's root vertex.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.graph.model import join_endpoints
from tallygraph.operators.joins import lookup_join, within_broadcast_limit
from tallygraph.operators.merging import union_all
from tallygraph.storage import (
    checkpoint,
    checkpoint_and_count,
    release_checkpoint,
    stage,
)

INTO, OUT_OF = 1, -1

# Computes path sums per `shard` and `id` from edges with endpoint weights, optionally including betweenness.
Search = Callable[[DataFrame, bool], DataFrame]

_ROW_BYTES = 32


def compute_path_sums_by_block(
    vertices: DataFrame, edges: DataFrame, search: Search, with_betweenness: bool
) -> DataFrame:
    """Compute `PATH_SUMS` from the output of `find_biconnected_blocks` and `assign_edges_to_blocks`.

    `vertices` must also have an `is_source` column.
    """
    members = vertices.dropna(subset="top")
    is_bridge = F.col("n_below") == 1
    bridges = edges.filter(is_bridge).selectExpr(
        "IF(src = top, dst, src) AS id",
        f"IF(src = top, {OUT_OF}, {INTO}) AS way",
        "1L AS length",
        "0D AS share",
    )

    def compute_root_paths(inner_edges: DataFrame, with_shares: bool) -> DataFrame:
        results = [
            _search_from_block_roots(inner_edges, direction, search, with_shares)
            for direction in (INTO, OUT_OF)
        ]
        return checkpoint(
            union_all([bridges, *results]).join(
                members.select("id", "block", "top"), "id"
            )
        )

    upward_paths = compute_root_paths(edges.filter(~is_bridge), with_shares=False)
    initial_totals = vertices.selectExpr(
        "id",
        f"stack(2, {INTO}, bigint(is_source), {OUT_OF}, 1L) AS (way, n)",
        "0L AS hops",
    )
    subtree_totals = _propagate_totals(
        initial_totals, upward_paths.withColumnRenamed("top", "to"), upwards=True
    )
    block_totals = checkpoint(
        _sum_path_totals(
            _extend_paths(upward_paths.join(subtree_totals, ["id", "way"])),
            "top",
            "block",
        )
    )

    weights = subtree_totals.groupBy("id").agg(*_sums_by_direction())
    weighted_edges = stage(
        join_endpoints(edges.filter(~is_bridge), weights), "weighted-blocks"
    )
    # A block root's weight depends on the rest of the graph, so it is excluded here and added in the downward pass.
    search_results = checkpoint(
        search(_build_block_shards(weighted_edges), with_betweenness).withColumnRenamed(
            "shard", "block"
        )
    )
    internal_totals = search_results.join(
        members, ["id", "block"], "left_semi"
    ).selectExpr(
        "id",
        "block",
        f"stack(2, {INTO}, n_reaching, hops_in, {OUT_OF}, n_reached, hops_out) AS (way, n, hops)",
    )

    # Flip the direction: a path into the block root is a path out of the vertex, and vice versa.
    downward_paths = (
        compute_root_paths(weighted_edges, with_shares=True)
        if with_betweenness
        else upward_paths
    ).withColumn("way", -F.col("way"))
    child_blocks = members.selectExpr("top AS id", "block AS to").distinct()
    partial_totals = checkpoint(
        _sum_path_totals(
            subtree_totals.unionByName(internal_totals.drop("block")), "id"
        )
    )
    root_totals = lookup_join(child_blocks, partial_totals, "id", "inner").selectExpr(
        "to AS id", "way", "n", "hops"
    )
    totals_excluding_block = _sum_path_totals(
        root_totals.union(block_totals.selectExpr("block", "way", "-n", "-hops")), "id"
    )
    block_pointers = lookup_join(
        child_blocks, downward_paths, "id", "inner"
    ).selectExpr("block AS id", "to", "way", "length")
    external_totals = _propagate_totals(
        totals_excluding_block, block_pointers, upwards=False
    ).withColumnRenamed("id", "block")
    external_paths = _extend_paths(
        lookup_join(downward_paths, external_totals, "block", "inner", also=["way"])
    )

    branch_totals = [
        block_totals.withColumnRenamed("top", "id"),
        internal_totals,
        external_paths.select(*internal_totals.columns),
    ]
    shares = search_results.select("id", "betweenness").union(
        external_paths.selectExpr("id", "n * share")
    )
    path_sums = _combine_path_sums(union_all(branch_totals), shares, vertices)
    return path_sums if with_betweenness else path_sums.drop("betweenness")


def _search_from_block_roots(
    edges: DataFrame, direction: int, search: Search, with_shares: bool
) -> DataFrame:
    """Return each vertex's path `length` to or from its block root, and its weighted betweenness `share`."""
    from_col, to_col, weight_col = (
        ("src", "dst", "dst_n_out")
        if direction == OUT_OF
        else ("dst", "src", "src_n_in")
    )
    exprs = [
        "block",
        from_col,
        to_col,
        f"{from_col} = top",
        "1L",
        "0L",
        weight_col if with_shares else "1L",
        "0L",
    ]
    names = [
        "shard",
        "src",
        "dst",
        "is_source",
        "src_n_in",
        "src_hops_in",
        "dst_n_out",
        "dst_hops_out",
    ]
    reached = search(edges.selectExpr(*exprs).toDF(*names), with_shares).filter(
        F.col("n_reaching") > 0
    )
    return reached.selectExpr(
        "id", f"{direction} AS way", "hops_in AS length", "betweenness AS share"
    )


def _combine_path_sums(
    branch_totals: DataFrame, shares: DataFrame, vertices: DataFrame
) -> DataFrame:
    """Aggregate path sums per vertex.

    Betweenness is the sum of the within-block `shares` and the paths that enter via one block and leave via another.
    """
    n_in = F.col("n_in").cast("double")
    n_out = F.col("n_out")
    totals = (
        branch_totals.groupBy("id", "block")
        .agg(*_sums_by_direction())
        .groupBy("id")
        .agg(
            (F.sum(n_in) * F.sum(n_out) - F.sum(n_in * n_out)).alias("across"),
            *[
                F.sum(name).alias(name)
                for name in ("n_in", "hops_in", "n_out", "hops_out")
            ],
        )
    )
    internal_betweenness = shares.groupBy("id").agg(
        F.sum("betweenness").alias("inside")
    )
    return (
        totals.join(internal_betweenness, "id", "left")
        .join(vertices, "id")
        .selectExpr(
            "id",
            "across + coalesce(inside, 0) AS betweenness",
            "n_in AS n_reaching",
            "hops_in",
            "IF(is_source, n_out, 0) AS n_reached",
            "IF(is_source, hops_out, 0) AS hops_out",
        )
    )


def _propagate_totals(
    totals: DataFrame, pointers: DataFrame, upwards: bool
) -> DataFrame:
    """Add to each `id` all totals that reach it through `pointers`, the (`id`, `to`) edges of a forest.

    Uses pointer doubling, so the number of iterations is logarithmic in the depth of the forest.
    """

    def materialize(df: DataFrame) -> tuple[DataFrame, int, bool]:
        df, n_rows = checkpoint_and_count(df)
        return df, n_rows, within_broadcast_limit(df.sparkSession, _ROW_BYTES * n_rows)

    totals, _, can_broadcast_totals = materialize(totals.filter(F.col("n") != 0))
    pointers, n_pointers, can_broadcast_pointers = materialize(
        pointers.select("id", "to", "way", "length")
    )
    while n_pointers:
        previous_checkpoints = (totals, pointers)
        extended = _extend_paths(
            lookup_join(
                pointers, totals, "id", "inner", can_broadcast_totals, also=["way"]
            )
        )
        incoming = extended.selectExpr("to AS id", "way", "n", "hops")
        totals, _, can_broadcast_totals = materialize(
            _sum_path_totals(totals.unionByName(incoming), "id")
        )
        pointers, n_pointers, can_broadcast_pointers = materialize(
            _double_pointers(pointers, upwards, can_broadcast_pointers)
        )
        for df in previous_checkpoints:
            release_checkpoint(df)
    return totals


def _double_pointers(
    pointers: DataFrame, upwards: bool, can_broadcast: bool
) -> DataFrame:
    """Compose consecutive pointers. Each has at most one neighbour towards the root, so the row count never grows."""
    first = pointers.toDF("id", "via", "way", "before")
    second = pointers.toDF("via", "to", "way", "after")
    child_side, parent_side = (first, second) if upwards else (second, first)
    joined = lookup_join(
        child_side, parent_side, "via", "inner", can_broadcast, also=["way"]
    )
    return joined.select(
        "id", "to", "way", (F.col("before") + F.col("after")).alias("length")
    )


def _extend_paths(totals: DataFrame) -> DataFrame:
    """Update the total `hops` by extending each of the `n` paths by `length`."""
    return totals.withColumn("hops", F.col("hops") + F.col("n") * F.col("length"))


def _sum_path_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys, "way").agg(
        F.sum("n").alias("n"), F.sum("hops").alias("hops")
    )


def _sums_by_direction() -> list[Column]:
    return [
        F.sum(F.when(F.col("way") == direction, F.col(name)).otherwise(0)).alias(
            f"{name}_{suffix}"
        )
        for direction, suffix in ((INTO, "in"), (OUT_OF, "out"))
        for name in ("n", "hops")
    ]


def _build_block_shards(weighted_edges: DataFrame) -> DataFrame:
    weight_cols = (
        ("src", "src_n_in"),
        ("src", "src_hops_in"),
        ("dst", "dst_n_out"),
        ("dst", "dst_hops_out"),
    )
    non_root_weights = [
        f"IF({endpoint} = top, 0, {name}) AS {name}" for endpoint, name in weight_cols
    ]
    return weighted_edges.selectExpr(
        "block AS shard", "src", "dst", "src != top AS is_source", *non_root_weights
    )
