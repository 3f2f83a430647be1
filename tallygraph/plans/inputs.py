"""Shared readers for the standard input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygraph.graph.model import Graph
from tallygraph.jobs.pages import pages_to_vertices, read_exported_graph
from tallygraph.operators.cleaning import clean_records
from tallygraph.schemas import INCOME_TASK, TIMESTAMPED_LINKS_SCHEMA
from tallygraph.sources.tables import read_table, read_table_stream, table_path
from tallygraph.sources.topics import FILES_PER_TRIGGER, read_message_stream


def read_clean_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored census records, dropping those with missing values."""
    return clean_records(read_table(spark, data_dir, "census_records"), INCOME_TASK)


def read_census_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the census topic from its earliest offsets."""
    return read_message_stream(spark, table_path(data_dir, "census_messages"))


def read_link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(
        spark,
        table_path(data_dir, "page_links"),
        TIMESTAMPED_LINKS_SCHEMA,
        FILES_PER_TRIGGER,
    )


def read_stored_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_to_vertices(read_table(spark, data_dir, "page_nodes"))


def read_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build a graph from the stored pages and the links between them."""
    return Graph.from_tables(
        read_stored_vertices(spark, data_dir), read_table(spark, data_dir, "page_links")
    )


def read_export_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw lines of the exported page files and link files."""
    return read_table(spark, data_dir, "page_lines"), read_table(
        spark, data_dir, "link_lines"
    )


def export_graph(spark: SparkSession, data_dir: str) -> Graph:
    return read_exported_graph(*read_export_files(spark, data_dir))
