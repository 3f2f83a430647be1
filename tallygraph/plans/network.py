"""Component, distance and centrality queries over the stored and exported graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygraph.graph import centrality, components
from tallygraph.graph.blocks import find_cut_vertices
from tallygraph.graph.chains import chain_sizes
from tallygraph.graph.paths import shortest_paths
from tallygraph.jobs.pages import (
    vertices_to_pages,
    export_graph_metrics,
    load_graph,
    refresh_components,
)
from tallygraph.plans.inputs import read_export_files, export_graph, read_stored_graph
from tallygraph.storage import join_path, new_scratch_path

# `components_refresh` treats links added at or after this UTC timestamp as new.
NEW_LINKS_CUTOFF = "2024-03-01 00:00:00"
# The pages with the highest values in this column are assumed to be visitors' entry pages.
PAGEVIEW_COLUMN = "pageview_share"


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every stored page with its strongly connected component."""
    return vertices_to_pages(
        components.strongly_connected_components(read_stored_graph(spark, data_dir))
    )


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages of each component in chunks of 1,000."""
    return components.component_members(
        components.strongly_connected_components(read_stored_graph(spark, data_dir))
    )


def component_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the condensation graph, counting the distinct links between components."""
    graph = read_stored_graph(spark, data_dir)
    component_edges = components.condense(
        graph.path_edges.edges, components.strongly_connected_components(graph)
    )
    return component_edges.select(
        "src_component", "dst_component", "n_links", "src_size", "dst_size"
    )


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored page a bow-tie region relative to the largest strongly connected component."""
    return vertices_to_pages(components.bow_tie(read_stored_graph(spark, data_dir)))


def page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of stored pages with in-degree and out-degree 1, such as the parts of a series."""
    return vertices_to_pages(chain_sizes(read_stored_graph(spark, data_dir).path_edges))


def cut_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored graph's cut vertices (articulation points) and count the biconnected components each joins."""
    return vertices_to_pages(
        find_cut_vertices(read_stored_graph(spark, data_dir).path_edges)
    )


def components_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update stored components with the links added since March 2024, flagging those that grew."""
    graph = read_stored_graph(spark, data_dir)
    return vertices_to_pages(
        refresh_components(
            graph, NEW_LINKS_CUTOFF, new_scratch_path(spark, "components")
        )
    )


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances and shortest-path counts from the 10 most viewed pages to every reachable page."""
    graph = read_stored_graph(spark, data_dir)
    return vertices_to_pages(
        shortest_paths(
            graph.path_edges, centrality.top_vertices(graph, PAGEVIEW_COLUMN, 10)
        )
    )


def distance_profile_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stored page pairs within each distance from 1 to 30 hops."""
    return centrality.distance_profile(read_stored_graph(spark, data_dir), 30).toDF(
        "hops", "n_pages", "n_pairs_estimate"
    )


def entry_page_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every stored page's betweenness, using the 100 most viewed pages as sources."""
    graph = read_stored_graph(spark, data_dir)
    return vertices_to_pages(
        centrality.betweenness_centrality(
            graph, centrality.top_vertices(graph, PAGEVIEW_COLUMN, 100)
        )
    )


def entry_page_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact incoming closeness of the 100 most viewed pages."""
    graph = read_stored_graph(spark, data_dir)
    scores = centrality.closeness_centrality(
        graph, "in", centrality.top_vertices(graph, PAGEVIEW_COLUMN, 100)
    )
    return vertices_to_pages(scores).withColumnRenamed("n_others", "n_reaching")


def betweenness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every stored page's betweenness, for graphs too large for all-pairs shortest paths."""
    return centrality.estimate_betweenness(read_stored_graph(spark, data_dir)).toDF(
        "page_id", "betweenness_estimate"
    )


def closeness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every stored page's incoming closeness, for graphs too large for all-pairs shortest paths."""
    return centrality.estimate_closeness(read_stored_graph(spark, data_dir)).toDF(
        "page_id", "closeness_estimate"
    )


def community_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page betweenness and incoming closeness within each community's induced subgraph."""
    scores = centrality.centrality_by_group(
        read_stored_graph(spark, data_dir), "louvain_community"
    )
    return vertices_to_pages(scores).selectExpr(
        "page_id", "louvain_community", "betweenness", "closeness_in AS closeness"
    )


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness of every exported page."""
    return vertices_to_pages(
        centrality.betweenness_centrality(export_graph(spark, data_dir))
    )


def closeness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact incoming and outgoing closeness of every exported page."""
    return vertices_to_pages(
        centrality.exact_centrality(export_graph(spark, data_dir), betweenness=False)
    )


def graph_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, and write each page's degrees, component, betweenness and closeness as CSV."""
    output_path = new_scratch_path(spark, "graph-metrics")
    return export_graph_metrics(
        load_graph(
            *read_export_files(spark, data_dir), join_path(output_path, "graph")
        ),
        output_path,
    )
