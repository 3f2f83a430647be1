"""Exact all-pairs path sums for graphs made up of regions with few paths between them.

A shard is a set of sources plus every edge reachable from them, so it can be searched independently.
A shard that fits in a task is searched in memory, with large source sets split across tasks. Oversized
shards are decomposed into biconnected blocks, which are searched the same way. Only blocks that are
still too large fall back to join-based BFS. All strategies produce the same result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import SparkConf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.numbers import integer_divide
from tallygraph.graph import paths
from tallygraph.graph.blocks import assign_edges_to_blocks, find_biconnected_blocks
from tallygraph.graph.components import Landmarks
from tallygraph.graph.folding import compute_path_sums_by_block
from tallygraph.graph.kernels import PATH_SUM_SCHEMA, compute_subgraph_path_sums
from tallygraph.graph.model import ENDPOINT_COLUMNS, EdgeSet
from tallygraph.graph.traversal import FORWARD, OWN, Adjacency, Hop, traversal
from tallygraph.operators.joins import (
    checkpoint_and_check_size,
    fits_broadcast,
    lookup_join,
)
from tallygraph.operators.merging import union_all
from tallygraph.operators.ordering import add_row_index_and_count
from tallygraph.session import bind_to_session, partitions_for
from tallygraph.storage import (
    checkpoint,
    checkpoint_observing,
    release_checkpoint,
    scratch_scope,
    stage,
)

PATH_SUMS = ("betweenness", "n_reaching", "hops_in", "n_reached", "hops_out")

# Maximum shard edges per task, used when `spark.executor.pyspark.memory` is not set.
MAX_SHARD_EDGES = 2_000_000
# Python worker memory requirements: a fixed overhead plus a cost per shard edge.
WORKER_MEMORY_BYTES = 512 << 20
BYTES_PER_EDGE = 250
# Target sources per shard. Larger groups are split across shards where their landmarks allow.
SHARD_SOURCES = 2000
# Target work per task, measured in edge traversals. Each task still gets at least
# `MIN_TASK_SOURCES` sources, so that replicating the shard costs less than searching it.
TASK_WORK = 20_000_000
MIN_TASK_SOURCES = 256
# Per-core budget for one pass of join-based BFS, measured in edges times source lanes.
LANE_EDGES_PER_CORE = 20_000_000
MAX_SOURCES_PER_PASS = 200_000


def build_reachability_shards(edge_set: EdgeSet, landmarks: Landmarks) -> DataFrame:
    """Group vertices by their higher-ranked landmark and expand each group to everything reachable from it.

    Vertices with the same landmark reach mostly the same region, so few edges are replicated across shards.
    Returns `shard`, `src`, `dst` and `is_source`, which flags a `src` that belongs to the original group.

    A chain belongs to one group and is reached entirely or not at all, so it is contracted and traversed in one hop.
    """
    spark = edge_set.edges.sparkSession
    chains = landmarks.chains
    initial_frontier = _assign_source_shards(landmarks).withColumns(
        {"is_source": F.lit(True), "active": F.lit(True)}
    )
    hop = Hop(
        keys=["shard", "id"],
        totals=[f"max(IF(way = {OWN}, is_source, NULL)) AS known"],
        outcome=[
            "shard",
            "id",
            "known <=> true AS is_source",
            "known IS NULL AS active",
        ],
        forward="active",
    )
    with traversal(chains.edge_set, [FORWARD]) as adjacency:
        members = adjacency.converge(initial_frontier, hop)
        if not chains.n_merged:
            return bind_to_session(spark, _build_shard_edges(members, adjacency))
    members = chains.expand(bind_to_session(spark, members))
    with traversal(edge_set, [FORWARD]) as adjacency:
        return bind_to_session(spark, _build_shard_edges(members, adjacency))


def compute_path_sums(shards: DataFrame, betweenness: bool = True) -> DataFrame:
    """Search from every source in every shard and aggregate `PATH_SUMS` per vertex.

    `n_reaching` and `hops_in` are the number of sources that reach a vertex and their total distance to it.
    `n_reached` and `hops_out` are the outbound equivalents. Disabling `betweenness` is cheaper and leaves that sum at 0.
    """
    sums, oversized = _search_in_tasks(shards, betweenness)
    partial_results = [sums.drop("shard")]
    if oversized is not None:
        partial_results.append(_search_by_blocks(oversized, betweenness))
    return _sum_partial_results(partial_results)


def max_shard_edges(conf: SparkConf) -> int:
    """The edges that fit one core's share of `spark.executor.pyspark.memory`. This changes the route, not the sums."""
    memory_mb = conf._jconf.getSizeAsMb("spark.executor.pyspark.memory", "0")
    if not memory_mb:
        return MAX_SHARD_EDGES
    bytes_per_core = (memory_mb << 20) // int(conf.get("spark.executor.cores", "1"))
    return (
        max(bytes_per_core - WORKER_MEMORY_BYTES, bytes_per_core // 4) // BYTES_PER_EDGE
    )


def _build_shard_edges(members: DataFrame, adjacency: Adjacency) -> DataFrame:
    edges = adjacency.send(
        members.withColumn("src", F.col("id")), forward="true", own=False
    )
    return stage(
        edges.select("shard", "src", F.col("id").alias("dst"), "is_source"), "shards"
    )


def _assign_source_shards(landmarks: Landmarks) -> DataFrame:
    """Assign a `shard` to each `id` in the contracted graph.

    A hub that many regions link to must not merge them into one shard, so oversized groups are
    split by their lower-ranked landmark, which keeps each component intact.
    """
    primary_landmark = F.greatest("up", "down").alias("better")
    ranked = landmarks.found.select(
        "id", primary_landmark, F.least("up", "down").alias("other")
    )
    split_counts = (
        landmarks.of_all_vertices()
        .groupBy(primary_landmark)
        .agg(F.ceil(F.count("*") / SHARD_SOURCES).alias("n_parts"))
    )
    oversized_groups, can_broadcast = checkpoint_and_check_size(
        split_counts.filter(F.col("n_parts") > 1)
    )
    bucket = F.pmod(F.xxhash64("other"), F.coalesce("n_parts", F.lit(1)))
    return lookup_join(
        ranked, oversized_groups, "better", "left", can_broadcast
    ).select(F.xxhash64("better", bucket).alias("shard"), "id")


def _search_in_tasks(
    shards: DataFrame, betweenness: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return partial sums for each `shard` that fits in a task, and the edges of any oversized shards (or None)."""
    spark = shards.sparkSession
    vertex_stats = shards.groupBy("shard", "src").agg(
        F.count("*").alias("n_edges"), F.max("is_source").alias("is_source")
    )
    shard_stats = vertex_stats.groupBy("shard").agg(
        F.sum("n_edges").alias("n_edges"), F.count_if("is_source").alias("n_sources")
    )
    fits_in_task = (
        F.col("n_edges") <= max_shard_edges(spark.sparkContext.getConf())
    ) | (F.col("n_sources") == 0)
    sources_per_task = F.greatest(F.lit(MIN_TASK_SOURCES), TASK_WORK / F.col("n_edges"))
    n_tasks = F.least(
        F.ceil(F.col("n_sources") / sources_per_task),
        F.lit(4 * spark.sparkContext.defaultParallelism),
    )
    shard_stats, metrics = checkpoint_observing(
        shard_stats.withColumn(
            "n_tasks", F.when(fits_in_task, n_tasks).otherwise(-1).cast("int")
        ),
        work=F.sum(
            F.when(fits_in_task, F.col("n_edges").cast("double") * F.col("n_sources"))
        ),
        n_too_large=F.count_if(~fits_in_task),
    )

    def search_shard(edges: pa.Table) -> pa.Table:
        sums = compute_subgraph_path_sums(edges, betweenness)
        return sums.append_column(
            "shard", pa.repeat(edges["shard"][0], len(sums)).cast(pa.int64())
        )

    task_count_overrides, can_broadcast = checkpoint_and_check_size(
        shard_stats.filter(F.col("n_tasks") != 1).select("shard", "n_tasks")
    )
    planned_edges = lookup_join(
        shards, task_count_overrides, "shard", "left", can_broadcast
    ).fillna(1, ["n_tasks"])
    task_ids = F.explode(F.sequence(F.lit(0), F.col("n_tasks") - 1))
    replicated_edges = planned_edges.filter(F.col("n_tasks") > 0).withColumn(
        "task", task_ids
    )
    is_task_source = F.col("is_source") & (
        F.pmod(F.xxhash64("src"), F.col("n_tasks")) == F.col("task")
    )
    n_partitions = partitions_for(
        spark, metrics["work"] or 0, least=TASK_WORK // 20, most=10 * TASK_WORK
    )
    task_edges = (
        replicated_edges.withColumn("is_source", is_task_source)
        .drop("n_tasks")
        .repartition(n_partitions, "shard", "task")
    )
    sums = task_edges.groupBy("shard", "task").applyInArrow(
        search_shard, f"{PATH_SUM_SCHEMA}, shard bigint"
    )
    return sums, (
        planned_edges.filter(F.col("n_tasks") < 0) if metrics["n_too_large"] else None
    )


def _search_by_blocks(shards: DataFrame, betweenness: bool) -> DataFrame:
    def search_with_fallback(
        block_edges: DataFrame, with_betweenness: bool
    ) -> DataFrame:
        sums, oversized = _search_in_tasks(block_edges, with_betweenness)
        return (
            sums
            if oversized is None
            else sums.unionByName(_path_sums_by_joins(oversized, with_betweenness))
        )

    edge_set = EdgeSet.of(shards.select(*ENDPOINT_COLUMNS).distinct())
    blocks = find_biconnected_blocks(edge_set)
    sources = shards.filter("is_source").selectExpr("src AS id", "is_source").distinct()
    vertices = checkpoint(
        blocks.join(sources, "id", "left").fillna(False, ["is_source"])
    )
    return compute_path_sums_by_block(
        vertices,
        stage(assign_edges_to_blocks(edge_set.edges, blocks), "blocks"),
        search_with_fallback,
        betweenness,
    )


def _path_sums_by_joins(shards: DataFrame, betweenness: bool) -> DataFrame:
    """Compute weighted path sums per shard with join-based BFS, batching sources to fit the cluster's capacity.

    Sources are never collected to the driver. Each pass updates a running total and releases its intermediate data.
    """
    spark, (nodes, edge_set) = shards.sparkSession, _build_disjoint_union(shards)
    # Sort by shard so that sources that traverse the same edges share lanes.
    sources, n_sources = add_row_index_and_count(
        nodes.filter("is_source"), ["shard", "id"]
    )
    lane_budget = (
        LANE_EDGES_PER_CORE * spark.sparkContext.defaultParallelism // edge_set.size
    )
    batch_size = max(
        paths.MAX_SOURCES, min(lane_budget * paths.COUNTING_WIDTH, MAX_SOURCES_PER_PASS)
    )
    lanes = paths.LaneLayout.for_table(
        min(n_sources, batch_size), count_paths=betweenness
    )
    index_in_batch = F.col("ordinal") % batch_size
    slot_columns = {
        "lane": integer_divide(index_in_batch, lanes.width).cast("int"),
        "slot": (index_in_batch % lanes.width).cast("int"),
    }
    total = None
    with traversal(edge_set, weight=lanes.weight) as adjacency:
        for offset in range(0, n_sources, batch_size):
            batch, previous_total = (
                sources.filter(
                    F.col("ordinal").between(offset, offset + batch_size - 1)
                ).withColumns(slot_columns),
                total,
            )
            with scratch_scope() as outer_scope, paths.path_search(
                adjacency, lanes, sources=batch
            ) as search:
                sums = _weighted_sums(search, batch, nodes)
                total = outer_scope.run(
                    checkpoint,
                    _sum_partial_results(
                        sums if previous_total is None else [*sums, previous_total]
                    ),
                )
            if previous_total is not None:
                release_checkpoint(previous_total)
    return (
        nodes.select("id", "shard", "vertex")
        .join(total, "id")
        .selectExpr("shard", "vertex AS id", *PATH_SUMS)
    )


def _build_disjoint_union(shards: DataFrame) -> tuple[DataFrame, EdgeSet]:
    """Give each (`shard`, `vertex`) a unique `id` so shards are disjoint. Return the weighted nodes and remapped edges."""
    weight_columns = ("is_source", "n_before", "hops_before", "n_after", "hops_after")
    stack_args = "src, is_source, src_n_in, src_hops_in, 0L, 0L, dst, false, 0L, 0L, dst_n_out, dst_hops_out"
    endpoints = shards.selectExpr(
        "shard", f"stack(2, {stack_args}) AS (vertex, {', '.join(weight_columns)})"
    )
    nodes = endpoints.groupBy("shard", "vertex").agg(
        *[F.max(name).alias(name) for name in weight_columns]
    )
    nodes = checkpoint(nodes.withColumn("id", F.monotonically_increasing_id()))
    id_mapping = nodes.select("shard", "vertex", "id")
    edges = shards.select("shard", *ENDPOINT_COLUMNS)
    can_broadcast = fits_broadcast(id_mapping)
    for endpoint in ENDPOINT_COLUMNS:
        edges = lookup_join(
            edges,
            id_mapping.toDF("shard", endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            can_broadcast,
            also=["shard"],
        )
    return nodes, EdgeSet.of(edges.selectExpr("new_src AS src", "new_dst AS dst"))


def _weighted_sums(
    search: paths.PathSearch, sources: DataFrame, nodes: DataFrame
) -> list[DataFrame]:
    """Return one pass's weighted contributions to the path sums. `MAX_SOURCES_PER_PASS` bounds both broadcasts."""
    search = search.extended(
        lambda level: level.join(nodes.select("id", "n_after", "hops_after"), "id")
    )
    source_slots = F.broadcast(
        sources.selectExpr("lane", "slot", "id AS source", "n_before", "hops_before")
    )
    pairs = (
        search.arrivals().filter(F.col("hops") > 0).join(source_slots, ["lane", "slot"])
    )
    inbound = pairs.selectExpr(
        "id", "n_before AS n_reaching", "n_before * hops + hops_before AS hops_in"
    )
    outbound = pairs.selectExpr(
        "source AS id",
        "n_after AS n_reached",
        "n_after * hops + hops_after AS hops_out",
    )
    if not search.lanes.count_paths:
        return [inbound, outbound]
    weights_by_slot = F.sort_array(F.collect_list(F.struct("slot", "n_before")))[
        "n_before"
    ].alias("by_slot")
    lane_weights = F.broadcast(checkpoint(sources.groupBy("lane").agg(weights_by_slot)))
    search = search.extended(lambda level: level.join(lane_weights, "lane"))
    return [
        inbound,
        outbound,
        search.dependencies(weight="double(n_after) * by_slot[{slot}]").drop("lane"),
    ]


def _sum_partial_results(partial_results: list[DataFrame]) -> DataFrame:
    aligned_results = [
        df.withColumns({name: F.lit(0) for name in PATH_SUMS if name not in df.columns})
        for df in partial_results
    ]
    return (
        union_all(aligned_results)
        .groupBy("id")
        .agg(*[F.sum(name).alias(name) for name in PATH_SUMS])
    )
