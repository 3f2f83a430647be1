"""Exact and approximate betweenness and closeness centrality. Self-loops and parallel edges add no paths.

Betweenness sums, over ordered pairs of other vertices, the fraction of their shortest paths that
pass through a vertex; it is not normalised. Closeness is the number of other vertices connected to a
vertex in one direction, divided by the sum of their distances, or 0 if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.numbers import is_finite, ratio_or_zero, zero_if_null
from tallygraph.graph.components import (
    Landmarks,
    find_landmarks,
    strongly_connected_components,
)
from tallygraph.graph.degrees import degrees
from tallygraph.graph.dependencies import dependencies, source_betweenness
from tallygraph.graph.model import Graph, join_endpoints, join_vertex_metrics
from tallygraph.graph.paths import distance_totals
from tallygraph.graph.reach import estimate_mean_distances, estimate_reachable_pairs
from tallygraph.graph.sampling import sample_endpoints
from tallygraph.graph.shards import compute_path_sums, build_reachability_shards
from tallygraph.graph.traversal import BACKWARD, FORWARD, traversal
from tallygraph.schemas import GRAPH_FEATURES
from tallygraph.session import meanwhile, create_small_df
from tallygraph.storage import checkpoint, scratch_scope, stage

_DIRECTIONS = {"in": BACKWARD, "out": FORWARD}


def exact_centrality(
    graph: Graph, landmarks: Landmarks | None = None, betweenness: bool = True
) -> DataFrame:
    """Compute each vertex's `n_reaching`, `closeness_in`, `n_reached`, `closeness_out` and optionally `betweenness`.

    The cost scales with the number of connected pairs, which is quadratic in component size.
    """
    landmarks = find_landmarks(graph.path_edges) if landmarks is None else landmarks
    path_sums = compute_path_sums(
        build_reachability_shards(graph.path_edges, landmarks), betweenness
    )
    scores = _compute_centrality_scores(graph.vertices.select("id"), path_sums)
    return scores if betweenness else scores.drop("betweenness")


def centrality_by_group(graph: Graph, group_col: str) -> DataFrame:
    """Compute `exact_centrality` on the subgraph induced by each non-null value of an integer vertex column."""
    members = graph.vertices.select("id", group_col).dropna(subset=group_col)
    edges = join_endpoints(
        graph.edges.select("src", "dst"), members.withColumnRenamed(group_col, "shard")
    )
    intra_group_edges = edges.filter(
        (F.col("src_shard") == F.col("dst_shard")) & (F.col("src") != F.col("dst"))
    )
    shards = intra_group_edges.select(
        F.col("src_shard").alias("shard"), "src", "dst"
    ).distinct()
    return _compute_centrality_scores(
        members,
        compute_path_sums(stage(shards.withColumn("is_source", F.lit(True)), "shards")),
    )


def betweenness_centrality(
    graph: Graph, sources: Sequence[int] | None = None
) -> DataFrame:
    """Compute each vertex's exact `betweenness`, over all paths or only those starting at `sources`."""
    if sources is None:
        return exact_centrality(graph).select("id", "betweenness")
    scores = source_betweenness(graph.path_edges, sources)
    return graph.vertices.join(scores, "id", "left").select(
        "id", zero_if_null("betweenness")
    )


def closeness_centrality(
    graph: Graph, direction: str = "in", ids: Sequence[int] | None = None
) -> DataFrame:
    """Compute each vertex's exact `closeness` and `n_others` over incoming ('in') or outgoing ('out') paths.

    If `ids` is given, the cost is linear in graph size and the result also includes `total_hops` and `max_hops`.
    """
    if direction not in _DIRECTIONS:
        raise ValueError("direction must be 'in' or 'out'.")
    if ids is None:
        n_others = F.col("n_reaching" if direction == "in" else "n_reached").alias(
            "n_others"
        )
        closeness = F.col(f"closeness_{direction}").alias("closeness")
        return exact_centrality(graph, betweenness=False).select(
            "id", n_others, closeness
        )
    totals = distance_totals(graph.path_edges, ids, _DIRECTIONS[direction])
    return totals.withColumn("closeness", ratio_or_zero("n_others", "total_hops"))


def graph_metrics(graph: Graph) -> DataFrame:
    """Compute each vertex's degrees, strongly connected component, betweenness and incoming closeness."""
    landmarks = find_landmarks(graph.path_edges)

    def compute_structural_metrics() -> DataFrame:
        vertex_degrees = degrees(graph).select("id", "in_degree", "out_degree")
        return checkpoint(
            join_vertex_metrics(
                vertex_degrees, strongly_connected_components(graph, landmarks)
            )
        )

    with meanwhile(graph.vertices.sparkSession, compute_structural_metrics) as future:
        centrality = exact_centrality(graph, landmarks).withColumnRenamed(
            "closeness_in", "closeness"
        )
    return join_vertex_metrics(future.result(), centrality).select(
        "id", *GRAPH_FEATURES
    )


def estimate_betweenness(
    graph: Graph, n_samples: int = 128, seed: int = 1
) -> DataFrame:
    """Estimate each vertex's `betweenness` from `n_samples` forward and `n_samples` backward searches.

    Each search scales a vertex's contribution linearly with its position along the path, so the two
    directions sum to an unbiased estimate and neighbours of sampled vertices are not heavily overestimated
    (Geisberger, Sanders and Schultes 2008). The result is exact for graphs with at most `n_samples` vertices.
    """
    edge_set = graph.path_edges
    with scratch_scope(), traversal(edge_set, weight=2) as adjacency:
        sources, targets = sample_endpoints(adjacency, n_samples, seed)
    contributions = dependencies(
        edge_set, {FORWARD: sources.ids, BACKWARD: targets.ids}, by_position=True
    )
    scale = F.when(F.col("way") == FORWARD, sources.weight).otherwise(targets.weight)
    # Rounding to single precision masks differences in summation order, and loses far less than the sampling error.
    estimate = F.sum(F.col("betweenness") * scale).cast("float").cast("double")
    scores = contributions.groupBy("id").agg(estimate.alias("betweenness"))
    return graph.vertices.join(scores, "id", "left").select(
        "id", zero_if_null("betweenness")
    )


def estimate_closeness(graph: Graph) -> DataFrame:
    """Estimate each vertex's incoming `closeness`. It is exactly 0 for vertices with no incoming paths."""
    mean_distances = graph.vertices.join(
        estimate_mean_distances(graph.path_edges), "id", "left"
    )
    return mean_distances.select(
        "id", ratio_or_zero(F.lit(1.0), "mean_hops").alias("closeness")
    )


def distance_profile(graph: Graph, max_hops: int) -> DataFrame:
    """Estimate `n_pairs`, the number of ordered pairs of distinct vertices within each number of `hops`."""
    n_vertices = graph.vertices.count()
    rows = [
        (hops, n_vertices, n_pairs)
        for hops, n_pairs in enumerate(
            estimate_reachable_pairs(graph.path_edges, max_hops), start=1
        )
    ]
    return create_small_df(
        graph.vertices.sparkSession, rows, "hops int, n_vertices bigint, n_pairs double"
    )


def top_vertices(graph: Graph, score_col: str, n: int) -> list[int]:
    """Return the ids of the `n` vertices with the highest finite `score_col`, breaking ties by smallest id."""
    scored = graph.vertices.select("id", score_col).filter(is_finite(F.col(score_col)))
    return [row.id for row in scored.orderBy(F.desc(score_col), "id").take(n)]


def _compute_centrality_scores(vertices: DataFrame, path_sums: DataFrame) -> DataFrame:
    return vertices.join(path_sums, "id", "left").select(
        *vertices.columns,
        zero_if_null("betweenness"),
        zero_if_null("n_reaching"),
        ratio_or_zero("n_reaching", "hops_in").alias("closeness_in"),
        zero_if_null("n_reached"),
        ratio_or_zero("n_reached", "hops_out").alias("closeness_out"),
    )
