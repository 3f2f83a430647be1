"""Edge validation: report invalid or redundant edges, and quarantine those with null or unknown endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.numbers import zero_if_null
from tallygraph.graph.model import ENDPOINT_COLUMNS, flag_known_endpoints
from tallygraph.session import create_small_df
from tallygraph.storage import write_table

EDGE_STATUSES = (
    "null_end",
    "both_unknown",
    "unknown_src",
    "unknown_dst",
    "self_link",
    "valid",
)


def classify_edge() -> Column:
    """Return the first status in `EDGE_STATUSES` that matches a row from `flag_known_endpoints`."""
    src_unknown = ~F.col("src_known")
    dst_unknown = ~F.col("dst_known")
    return (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), "null_end")
        .when(src_unknown & dst_unknown, "both_unknown")
        .when(src_unknown, "unknown_src")
        .when(dst_unknown, "unknown_dst")
        .when(F.col("src") == F.col("dst"), "self_link")
        .otherwise("valid")
    )


def integrity_report(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the row count, distinct endpoint pair count and maximum rows per pair for every edge status."""
    flagged = flag_known_endpoints(
        vertices, edges.select(*ENDPOINT_COLUMNS)
    ).withColumn("verdict", classify_edge())
    pair_counts = flagged.groupBy("verdict", *ENDPOINT_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )
    counts = pair_counts.groupBy("verdict").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_pairs"),
        F.max("n_rows").alias("max_repeats"),
    )
    statuses = create_small_df(
        edges.sparkSession, [(status,) for status in EDGE_STATUSES], "verdict string"
    )
    return statuses.join(counts, "verdict", "left").select(
        "verdict", *map(zero_if_null, counts.columns[1:])
    )


def sort_out_edges(
    vertices: DataFrame, edges: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write edges in one pass, to `part=resolved` if both endpoints exist and to `part=quarantine` otherwise.

    Returns the resolved and quarantined edges; the latter include each row's status in `verdict`.
    """
    is_resolved = F.col("src_known") & F.col("dst_known")
    flagged = flag_known_endpoints(vertices, edges).select(
        *edges.columns,
        F.when(~is_resolved, classify_edge()).alias("verdict"),
        F.when(is_resolved, "resolved").otherwise("quarantine").alias("part"),
    )
    stored = write_table(flagged, path, partition_by=["part"])
    return (
        stored.filter(F.col("part") == "resolved").drop("part", "verdict"),
        stored.filter(F.col("part") == "quarantine").drop("part"),
    )
