"""Lookup, validation and aggregation queries over the stored pages and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.graph.degrees import (
    adjacency_list,
    degree_histogram,
    degrees,
    group_links,
    in_degree,
    out_degree,
)
from tallygraph.graph.model import (
    Graph,
    build_vertices,
    publish_graph,
    neighbors,
    lookup_vertices,
)
from tallygraph.graph.validation import integrity_report, sort_out_edges
from tallygraph.jobs.pages import vertices_to_pages, pages_to_vertices, renumber_pages
from tallygraph.operators.joins import lookup_join
from tallygraph.operators.ordering import top_n_per_group
from tallygraph.plans.inputs import read_stored_graph, read_stored_vertices
from tallygraph.sources.tables import read_table
from tallygraph.storage import checkpoint, new_scratch_path


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested page, flagging requests with no match."""
    attributes = ["page_name", "page_type", "created_at"]
    requests = pages_to_vertices(read_table(spark, data_dir, "page_lookups"))
    results = lookup_vertices(
        read_stored_vertices(spark, data_dir).select("id", *attributes), requests
    )
    return vertices_to_pages(results).select(
        "lookup_id", "page_id", "found", *attributes
    )


def page_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incoming and outgoing neighbors of each requested page."""
    graph = read_stored_graph(spark, data_dir)
    neighbor_pairs = checkpoint(
        neighbors(graph, pages_to_vertices(read_table(spark, data_dir, "page_lookups")))
    )
    name_lookup = graph.vertices.select(
        F.col("id").alias("neighbor_id"), F.col("page_name").alias("neighbor_name")
    )
    enriched = vertices_to_pages(
        lookup_join(neighbor_pairs, name_lookup, "neighbor_id", "inner")
    )
    return enriched.select("page_id", "direction", "neighbor_id", "neighbor_name")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links whose endpoints are both stored pages, and quarantine the rest."""
    links = read_table(spark, data_dir, "page_links")
    resolved, _ = sort_out_edges(
        read_stored_vertices(spark, data_dir), links, new_scratch_path(spark, "links")
    )
    return resolved


def graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations in the stored links by type."""
    return integrity_report(
        read_stored_vertices(spark, data_dir), read_table(spark, data_dir, "page_links")
    )


def dense_page_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based page indices and remap the links, for consumers that access pages by index."""
    stored_tables = read_table(spark, data_dir, "page_nodes"), read_table(
        spark, data_dir, "page_links"
    )
    return renumber_pages(*stored_tables, new_scratch_path(spark, "numbering"))


def numbered_graph_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the graph with vertex IDs 0 to n - 1, then reload it and compute each vertex's out-degree."""
    pages = read_table(spark, data_dir, "page_nodes")
    output_path = new_scratch_path(spark, "numbered-graph")
    links = renumber_pages(
        pages, read_table(spark, data_dir, "page_links"), output_path
    )
    publish_graph(
        Graph(
            build_vertices(spark, pages.count()),
            links.selectExpr("src_no AS src", "dst_no AS dst"),
        ),
        output_path,
    )
    return out_degree(Graph.load(spark, output_path)).withColumnRenamed("id", "page_no")


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree over distinct links."""
    return vertices_to_pages(degrees(read_stored_graph(spark, data_dir))).select(
        "page_id", "in_degree", "out_degree"
    )


def declared_in_degree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages whose declared in-degree is null or does not match the stored links."""
    pages = vertices_to_pages(in_degree(read_stored_graph(spark, data_dir)))
    declared = F.col("final_in_degree")
    actual = F.col("in_degree")
    mismatches = pages.filter(~declared.eqNullSafe(actual))
    return mismatches.select(
        "page_id", declared, actual, (actual - declared).alias("difference")
    )


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's adjacency list, including duplicate targets."""
    adjacency = vertices_to_pages(adjacency_list(read_stored_graph(spark, data_dir)))
    return adjacency.withColumn("n_targets", F.array_size("targets").cast("bigint"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree histograms to help identify hubs."""
    return degree_histogram(read_stored_graph(spark, data_dir)).toDF(
        "direction", "degree", "n_pages", "n_pages_at_least"
    )


def most_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 pages of each type by in-degree."""
    pages_with_type = vertices_to_pages(
        in_degree(read_stored_graph(spark, data_dir))
    ).dropna(subset="page_type")
    ranked = top_n_per_group(
        pages_with_type, ["page_type"], [F.desc("in_degree"), "page_id"], 10
    )
    return ranked.select("page_type", "place", "page_id", "page_name", "in_degree")


def community_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal, outgoing and incoming links to assess how well the supplied communities fit the graph."""
    links = read_table(spark, data_dir, "page_links")
    summary = group_links(
        read_stored_vertices(spark, data_dir), links, "louvain_community"
    )
    return summary.withColumnRenamed("n_vertices", "n_pages")
