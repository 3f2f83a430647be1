"""Vertex degrees and adjacency lists. Degrees count distinct neighbours; a self-loop adds one in each direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.functions.numbers import zero_if_null
from tallygraph.graph.model import ENDPOINT_COLUMNS, Graph, join_endpoints


def edge_counts(edges: DataFrame) -> DataFrame:
    """Count the incoming and outgoing rows of `edges` for each endpoint in a single scan."""
    endpoints = edges.selectExpr("stack(2, dst, true, src, false) AS (id, enters)")
    return endpoints.groupBy("id").agg(
        F.count_if("enters").alias("in_degree"),
        F.count_if(~F.col("enters")).alias("out_degree"),
    )


def degrees(graph: Graph) -> DataFrame:
    """Return the vertices with their `in_degree` and `out_degree`."""
    with_degrees = graph.vertices.join(edge_counts(graph.distinct_edges), "id", "left")
    return with_degrees.fillna(0, ["in_degree", "out_degree"])


def in_degree(graph: Graph) -> DataFrame:
    """Return the vertices with their number of distinct predecessors."""
    return _add_degree_column(graph, "dst", "in_degree")


def out_degree(graph: Graph) -> DataFrame:
    """Return the vertices with their number of distinct successors."""
    return _add_degree_column(graph, "src", "out_degree")


def link_counts(graph: Graph) -> DataFrame:
    """Return the vertices with their outgoing, incoming and self-loop edge counts, including duplicates."""
    endpoints = graph.edges.selectExpr(
        "stack(2, src, true, src = dst, dst, false, false) AS (id, leaves, is_loop)"
    )
    counts = endpoints.groupBy("id").agg(
        F.count_if("leaves").alias("n_links_out"),
        F.count_if(~F.col("leaves")).alias("n_links_in"),
        F.count_if("is_loop").alias("n_self_links"),
    )
    return graph.vertices.join(counts, "id", "left").fillna(0, counts.columns[1:])


def degree_histogram(graph: Graph) -> DataFrame:
    """For each direction and degree, count the vertices with exactly that degree and with at least that degree.

    A graph with m edges has at most sqrt(2m) + 1 distinct degrees, which bounds the window partition size.
    """
    unpivoted = degrees(graph).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    counts = unpivoted.groupBy("direction", "degree").agg(
        F.count("*").alias("n_vertices")
    )
    descending_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return counts.withColumn(
        "n_vertices_at_least", F.sum("n_vertices").over(descending_window)
    )


def adjacency_list(graph: Graph) -> DataFrame:
    """Return each vertex's `targets` in ascending order, including duplicates.

    Each list must fit in a single row. Duplicates are shuffled as counts and expanded at the end.
    """
    pair_counts = graph.edges.groupBy("src", "dst").agg(
        F.count("*").cast("int").alias("repeats")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("dst", "repeats")))
    targets = F.flatten(
        F.transform(sorted_runs, lambda run: F.array_repeat(run.dst, run.repeats))
    )
    adjacency = pair_counts.groupBy(F.col("src").alias("id")).agg(
        targets.alias("targets")
    )
    targets_or_empty = F.coalesce(
        "targets", F.array().cast(adjacency.schema["targets"].dataType)
    )
    return (
        graph.vertices.select("id")
        .join(adjacency, "id", "left")
        .withColumn("targets", targets_or_empty)
    )


def group_links(vertices: DataFrame, edges: DataFrame, group_col: str) -> DataFrame:
    """Count the distinct internal, outgoing and incoming edges for each non-null value of the vertex `group_col`.

    Edges with an endpoint missing from `vertices` are ignored.
    """
    labelled_edges = join_endpoints(
        edges.select(*ENDPOINT_COLUMNS),
        vertices.select("id", F.col(group_col).alias("group")),
        distinct=True,
    )
    endpoints = labelled_edges.withColumn(
        "inside", F.col("src_group").eqNullSafe(F.col("dst_group"))
    ).selectExpr(
        "stack(2, src_group, IF(inside, 'internal', 'leaving'), dst_group, IF(inside, NULL, 'entering'))"
        " AS (group, kind)"
    )
    kinds = ("internal", "leaving", "entering")
    count_exprs = [
        F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds
    ]
    links = endpoints.groupBy(F.col("group").alias(group_col)).agg(*count_exprs)
    sizes = (
        vertices.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_vertices"))
    )
    summary = sizes.join(links, group_col, "left").select(
        *sizes.columns, *map(zero_if_null, links.columns[1:])
    )
    return summary.withColumn(
        "internal_share",
        F.try_divide("n_internal", F.col("n_internal") + F.col("n_leaving")),
    )


def _add_degree_column(graph: Graph, endpoint_col: str, output_col: str) -> DataFrame:
    counts = graph.distinct_edges.groupBy(F.col(endpoint_col).alias("id")).agg(
        F.count("*").alias(output_col)
    )
    return graph.vertices.join(counts, "id", "left").fillna(0, [output_col])
