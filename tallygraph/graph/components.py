"""Strongly connected components (SCCs) and derived graph structures.

A forward-backward pass assigns each vertex two landmarks: its highest-ranked ancestor and its
highest-ranked descendant. If they match, the vertex belongs to that landmark's SCC, which resolves
a giant component in one pass. Otherwise, all vertices in its SCC share the same landmark pair, so
the pairs partition the remaining graph into subgraphs. Small subgraphs are solved within a task and
large ones get another pass (cf. Slota, Rajamanickam and Madduri 2014). Chains are contracted before
each pass, so their length does not add iterations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.numbers import integer_divide
from tallygraph.graph.chains import Contraction, contract_chains
from tallygraph.graph.kernels import COMPONENT_SCHEMA, components_of_piece
from tallygraph.graph.model import EdgeSet, Graph, join_endpoints
from tallygraph.graph.traversal import (
    BACKWARD,
    BOTH_DIRECTIONS,
    FORWARD,
    propagate_max_values,
    traversal,
)
from tallygraph.operators.joins import (
    broadcast_if_small,
    checkpoint_and_check_size,
    lookup_join,
)
from tallygraph.operators.merging import union_all
from tallygraph.operators.ordering import add_group_row_index
from tallygraph.session import bind_to_session, partitions_for
from tallygraph.storage import checkpoint, checkpoint_and_count, checkpoint_observing

# Maximum number of edges in a subgraph that is solved within a single task.
MAX_PIECE_EDGES = 500_000


class Landmarks(NamedTuple):
    """The highest rank among the ancestors (`up`) and descendants (`down`) of each vertex in a contracted graph."""

    chains: Contraction
    found: DataFrame

    def of_all_vertices(self) -> DataFrame:
        return self.chains.expand(self.found)


def find_landmarks(edge_set: EdgeSet) -> Landmarks:
    """Propagate the maximum rank forward and backward. Each vertex counts as its own ancestor and descendant.

    Ranks are unique and favour vertices with high in- and out-degree. Ties are broken by hash, since ranks that
    increase along a path would resolve only one component per pass. Remaining chain vertices rank lowest, so their
    two landmarks match only if they lie on a cycle.
    """
    is_chain = (F.col("in_degree") == 1) & (F.col("out_degree") == 1)
    degree_score = F.when(is_chain, 0).otherwise(
        1 + F.floor(4 * F.log2(F.least("in_degree", "out_degree") + 1))
    )
    rank = F.shiftleft(degree_score, 55) + F.monotonically_increasing_id()
    chains = contract_chains(edge_set)
    with traversal(chains.edge_set) as adjacency:
        ranked = checkpoint(
            adjacency.vertices.sortWithinPartitions(F.xxhash64("id")).select(
                "id", rank.alias("up")
            )
        )
        max_ranks = propagate_max_values(
            adjacency,
            ranked.withColumn("down", F.col("up")),
            {"up": [FORWARD], "down": [BACKWARD]},
        )
    return Landmarks(chains, bind_to_session(edge_set.edges.sparkSession, max_ranks))


def strongly_connected_components(
    graph: Graph, landmarks: Landmarks | None = None
) -> DataFrame:
    """Return each vertex's `component` (the smallest vertex id in its SCC) and `component_size`.

    Pass `landmarks` if `find_landmarks` has already been run on the graph's path edges.
    """
    nontrivial = _find_nontrivial_components(
        landmarks or find_landmarks(graph.path_edges)
    )
    labelled = graph.vertices.select("id").join(nontrivial, "id", "left")
    size = F.coalesce("component_size", F.lit(1)).alias("component_size")
    return checkpoint(
        labelled.select("id", F.coalesce("component", "id").alias("component"), size)
    )


def component_members(components: DataFrame, piece_size: int = 1000) -> DataFrame:
    """Return each component's `members` in ascending order, split into numbered chunks to bound the row size."""
    is_large = F.col("component_size") > piece_size
    large_components = add_group_row_index(
        components.filter(is_large), ["component"], ["id"]
    )
    indexed = large_components.unionByName(
        components.filter(~is_large).withColumn("position", F.lit(0))
    )
    return indexed.groupBy(
        "component", integer_divide(F.col("position"), piece_size).alias("piece_no")
    ).agg(
        F.sort_array(F.collect_list("id")).alias("members"),
        F.max("component_size").alias("component_size"),
    )


def condense(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Collapse each component to one vertex and count the rows of `edges` between different components."""
    labelled_edges = join_endpoints(
        edges,
        components.select("id", "component", F.col("component_size").alias("size")),
    )
    cross_edges = labelled_edges.filter(
        F.col("src_component") != F.col("dst_component")
    )
    return cross_edges.groupBy(
        "src_component", "dst_component", "src_size", "dst_size"
    ).agg(F.count("*").alias("n_links"))


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update `components` after edge insertions. `edges` must contain both old and new edges.

    Components can only merge, so the search runs on the much smaller condensation of the existing components.
    """
    merge_mapping = _find_nontrivial_components(
        find_landmarks(_build_component_edges(edges, components))
    )
    merge_mapping, can_broadcast = checkpoint_and_check_size(
        merge_mapping.selectExpr("id AS component", "component AS merged")
    )
    relabelled = lookup_join(
        components, merge_mapping, "component", "left", can_broadcast
    )
    relabelled = checkpoint(
        relabelled.select("id", F.coalesce("merged", "component").alias("component"))
    )
    sizes = (
        relabelled.groupBy("component")
        .agg(F.count("*").alias("component_size"))
        .filter(F.col("component_size") > 1)
    )
    sizes, can_broadcast = checkpoint_and_check_size(sizes)
    with_sizes = lookup_join(
        relabelled, sizes, "component", "left", can_broadcast
    ).fillna(1, ["component_size"])
    return with_sizes.select("id", "component", "component_size")


def bow_tie(graph: Graph) -> DataFrame:
    """Return each vertex's bow-tie `region` relative to the largest SCC (Broder et al. 2000).

    The region is 'core' for members of that SCC, 'in' if the vertex reaches the core, 'out' if the core
    reaches it, 'attached' if it is only weakly connected to the core, and 'detached' otherwise.
    """
    components = strongly_connected_components(graph)
    largest = components.orderBy(F.desc("component_size"), "component").first()
    core_id = F.lit(None if largest is None else largest.component)
    directions = {
        "leads_in": [BACKWARD],
        "led_to": [FORWARD],
        "attached": BOTH_DIRECTIONS,
    }
    with traversal(
        _build_component_edges(graph.path_edges.edges, components)
    ) as adjacency:
        seeds = adjacency.vertices.select(
            "id",
            *[F.when(F.col("id") == core_id, 1).alias(name) for name in directions],
        )
        reached = propagate_max_values(adjacency, seeds, directions).withColumnRenamed(
            "id", "component"
        )
    region = (
        F.when(F.col("component") == core_id, "core")
        .when(F.col("leads_in").isNotNull(), "in")
        .when(F.col("led_to").isNotNull(), "out")
        .when(F.col("attached").isNotNull(), "attached")
        .otherwise("detached")
    )
    return lookup_join(components, reached, "component", "left").select(
        "id", region.alias("region")
    )


def _build_component_edges(edges: DataFrame, components: DataFrame) -> EdgeSet:
    return EdgeSet.of(
        condense(edges, components).selectExpr(
            "src_component AS src", "dst_component AS dst"
        )
    )


def _find_nontrivial_components(landmarks: Landmarks) -> DataFrame:
    """Return `id`, `component` and `component_size` for vertices in SCCs with more than one vertex."""
    labelled = checkpoint(_label_cycle_vertices(landmarks))
    components = labelled.groupBy("label", "step").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    components, can_broadcast = checkpoint_and_check_size(
        components.filter(F.col("component_size") > 1)
    )
    return lookup_join(
        labelled, components, "label", "inner", can_broadcast, also=["step"]
    ).drop("label", "step")


def _label_cycle_vertices(landmarks: Landmarks, step: int = 0) -> DataFrame:
    """Label every vertex on a cycle, and possibly others. A `label` identifies an SCC only within its `step`."""
    resolved = landmarks.found.filter("up = down").selectExpr(
        "id", "up AS label", f"{step} AS step"
    )
    local_components, remaining_edges = _resolve_small_subgraphs(
        landmarks.chains.edge_set, landmarks.found
    )
    results = [
        resolved,
        local_components.selectExpr("id", "component AS label", f"{step + 1} AS step"),
    ]
    if remaining_edges is not None:
        results.append(_label_cycle_vertices(find_landmarks(remaining_edges), step + 2))
    return landmarks.chains.expand(checkpoint(union_all(results)))


def _resolve_small_subgraphs(
    edge_set: EdgeSet, landmarks: DataFrame
) -> tuple[DataFrame, EdgeSet | None]:
    """Return the SCCs of the small unresolved subgraphs and the edges of the large ones, if any."""
    labelled_edges = join_endpoints(
        edge_set.edges, landmarks.filter(F.col("up") != F.col("down"))
    )
    internal_edges = labelled_edges.filter(
        (F.col("src_up") == F.col("dst_up")) & (F.col("src_down") == F.col("dst_down"))
    )
    # Hash collisions are harmless: the colliding subgraphs are processed together.
    internal_edges, n_internal = checkpoint_and_count(
        internal_edges.select(
            "src", "dst", F.xxhash64("src_up", "src_down").alias("piece")
        )
    )
    remaining_edges = None
    if n_internal > MAX_PIECE_EDGES:
        sizes = (
            internal_edges.groupBy("piece")
            .count()
            .filter(F.col("count") > MAX_PIECE_EDGES)
        )
        large_subgraphs, metrics = checkpoint_observing(sizes, n_edges=F.sum("count"))
        if metrics["n_edges"]:
            large_subgraphs = broadcast_if_small(large_subgraphs.select("piece"))
            remaining_edges = EdgeSet.of(
                internal_edges.join(large_subgraphs, "piece", "left_semi")
            )
            internal_edges = internal_edges.join(large_subgraphs, "piece", "left_anti")
            n_internal = n_internal - metrics["n_edges"]
    n_bins = partitions_for(
        internal_edges.sparkSession, n_internal, least=10_000, most=MAX_PIECE_EDGES
    )
    binned = internal_edges.select(
        "src", "dst", F.pmod("piece", F.lit(n_bins)).alias("bin")
    ).repartition(n_bins, "bin")
    return (
        binned.groupBy("bin").applyInArrow(components_of_piece, COMPONENT_SCHEMA),
        remaining_edges,
    )
