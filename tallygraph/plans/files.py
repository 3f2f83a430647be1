"""Queries for loading, validating, merging and publishing raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.graph.degrees import degrees, link_counts
from tallygraph.graph.history import graph_changes
from tallygraph.graph.model import Graph, publish_graph
from tallygraph.jobs import census, pages
from tallygraph.operators.ordering import take_first_n, add_row_index
from tallygraph.plans.inputs import read_export_files, read_stored_graph
from tallygraph.schemas import CENSUS_SCHEMA, LINE_KEY, MESSAGE_KEY
from tallygraph.sources.delimited import read_export_lines, write_sorted_csv
from tallygraph.sources.inference import infer_file_types
from tallygraph.sources.records import (
    CENSUS_FILE_FORMAT,
    LINK_FILE_FORMAT,
    PAGE_FILE_FORMAT,
    to_csv_line,
    load_records,
    read_records,
)
from tallygraph.sources.tables import read_table
from tallygraph.sources.topics import FolderTopic, publish_messages, with_payload_text
from tallygraph.storage import new_scratch_path

# Declared page and link counts for the link files.
DECLARED_PAGES = 1976
DECLARED_LINKS = 17_235


def census_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load census CSV files into a typed table and quarantine lines that do not match the schema."""
    lines_df = read_table(spark, data_dir, "census_lines")
    return load_records(
        lines_df, CENSUS_FILE_FORMAT, new_scratch_path(spark, "census")
    ).records


def page_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load page TSV files, setting unparseable fields to null and counting them."""
    return load_records(
        read_table(spark, data_dir, "page_lines"),
        PAGE_FILE_FORMAT,
        new_scratch_path(spark, "pages"),
    ).records


def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load link files as an edge list, without checking that the referenced pages exist."""
    return load_records(
        read_table(spark, data_dir, "link_lines"),
        LINK_FILE_FORMAT,
        new_scratch_path(spark, "links"),
    ).records


def census_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each census file's column types to detect schema drift."""
    return infer_file_types(
        read_table(spark, data_dir, "census_lines"), len(CENSUS_SCHEMA)
    )


def link_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, malformed, dangling, duplicate and new lines in each link file before loading."""
    return pages.audit_link_files(*read_export_files(spark, data_dir))


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `DECLARED_LINKS` links in file and line order."""
    links_df = read_records(read_table(spark, data_dir, "link_lines"), LINK_FILE_FORMAT)
    return take_first_n(links_df, DECLARED_LINKS, LINE_KEY).select(
        "ordinal", *links_df.columns
    )


def link_only_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a graph from only the link files and declared page count, and count each page's links."""
    lines_df = read_table(spark, data_dir, "link_lines")
    graph = pages.load_link_graph(
        lines_df, DECLARED_PAGES, new_scratch_path(spark, "graph")
    )
    return pages.vertices_to_pages(link_counts(graph)).drop("n_self_links")


def graph_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exported pages and links for later runs, and count each page's links."""
    graph = pages.load_graph(
        *read_export_files(spark, data_dir), new_scratch_path(spark, "graph")
    )
    return pages.vertices_to_pages(link_counts(graph)).select(
        "page_id", "n_links_out", "n_links_in", "n_self_links"
    )


def census_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming census files into the stored table, keeping the latest record for each key."""
    stored_df = read_table(spark, data_dir, "census_records")
    lines_df = read_table(spark, data_dir, "census_lines")
    return census.merge_deliveries(
        stored_df, lines_df, new_scratch_path(spark, "merged-census")
    )


def page_attribute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the page export into the stored pages without overwriting existing values with nulls."""
    stored_df = read_table(spark, data_dir, "page_nodes")
    lines_df = read_table(spark, data_dir, "page_lines")
    return pages.merge_page_export(
        stored_df, lines_df, new_scratch_path(spark, "merged-pages")
    )


def graph_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export into the stored graph and count the resulting links for each pair of pages."""
    stored_tables = read_table(spark, data_dir, "page_nodes"), read_table(
        spark, data_dir, "page_links"
    )
    merged_graph = pages.merge_graph_export(
        *stored_tables,
        *read_export_files(spark, data_dir),
        new_scratch_path(spark, "merged-graph"),
    )
    counts_df = merged_graph.edges.groupBy("src", "dst", "origin").agg(
        F.count("*").alias("n_links")
    )
    return counts_df.select("src", "dst", "n_links", "origin")


def graph_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored graph, update it with the export, and diff the two versions by page."""
    graph_dir = new_scratch_path(spark, "graph")
    publish_graph(read_stored_graph(spark, data_dir), graph_dir)
    pages.update_graph(graph_dir, *read_export_files(spark, data_dir))
    return pages.vertices_to_pages(
        graph_changes(
            Graph.load(spark, graph_dir, version=1), Graph.load(spark, graph_dir)
        )
    )


def census_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each data line of the census files as a message, and read the topic back."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    census.publish_lines(read_table(spark, data_dir, "census_lines"), topic)
    return with_payload_text(topic.read(spark)).select(
        "topic", *MESSAGE_KEY, "payload_text", "n_bytes"
    )


def census_table_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored census records as losslessly serialized CSV messages, and read the topic back."""
    records_df = read_table(spark, data_dir, "census_records")
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_messages(records_df, to_csv_line(records_df, CENSUS_SCHEMA.names), topic)
    key = F.substring_index("payload_text", ",", 1).cast("bigint").alias("x")
    return with_payload_text(topic.read(spark)).select(
        key, "topic", "payload_text", "n_bytes"
    )


def ordered_degree_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export page degrees as CSV sorted by ascending page id, and read the lines back with a row index."""
    degrees_df = degrees(read_stored_graph(spark, data_dir)).select(
        "id", "in_degree", "out_degree"
    )
    path = new_scratch_path(spark, "degrees")
    write_sorted_csv(
        degrees_df.toDF("page_id", "Indegree", "Outdegree"), ["page_id"], path
    )
    return add_row_index(read_export_lines(spark, path), LINE_KEY).select(
        "ordinal", "line_text"
    )
