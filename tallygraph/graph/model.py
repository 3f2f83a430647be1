"""A graph represented as vertex and edge DataFrames, with helpers for joining them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators.joins import (
    repartition_by_row_count,
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tallygraph.storage import join_path, stage_and_count, write_table
from tallygraph.versions import VersionedFolder

ENDPOINT_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class EdgeSet:
    """Materialized, distinct (`src`, `dst`) pairs without self-loops, used for path searches."""

    edges: DataFrame
    size: int

    @classmethod
    def of(cls, edges: DataFrame) -> EdgeSet:
        """Drop self-loops and stage the remaining edges. The input must already be deduplicated."""
        endpoints = edges.select(
            *[F.col(endpoint).cast("bigint") for endpoint in ENDPOINT_COLUMNS]
        )
        return cls(
            *stage_and_count(endpoints.filter(F.col("src") != F.col("dst")), "edges")
        )


@dataclass(frozen=True)
class Graph:
    """A directed graph of vertices with a unique integer `id` and edges whose `src` and `dst` reference them.

    Both tables may have extra columns. Duplicate edges and self-loops are allowed. `links` holds the input
    edges, which are used as is if `resolved` and may otherwise have null or unknown endpoints.
    """

    vertices: DataFrame
    links: DataFrame
    resolved: bool = True

    @classmethod
    def from_tables(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Build a graph, excluding edges with null or unknown endpoints."""
        return cls(vertices, edges, resolved=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> Graph:
        """Load the vertex and edge tables from a versioned store, defaulting to the latest version."""
        version_dir = VersionedFolder(spark, path).folder(version)
        return cls(
            spark.read.parquet(join_path(version_dir, "vertices")),
            spark.read.parquet(join_path(version_dir, "edges")),
        )

    @cached_property
    def edges(self) -> DataFrame:
        return self.links if self.resolved else resolve_edges(self.vertices, self.links)

    @cached_property
    def distinct_edges(self) -> DataFrame:
        endpoints = self.links.select(*ENDPOINT_COLUMNS)
        return (
            endpoints.distinct()
            if self.resolved
            else resolve_edges(self.vertices, endpoints, distinct=True)
        )

    @cached_property
    def path_edges(self) -> EdgeSet:
        return EdgeSet.of(self.distinct_edges)


def publish_graph(graph: Graph, path: str) -> Graph:
    """Publish both tables as the next version of the store at `path`, and return the stored graph."""
    with VersionedFolder(graph.vertices.sparkSession, path).publishing() as version_dir:
        vertices = write_table(graph.vertices, join_path(version_dir, "vertices"))
        return Graph(
            vertices, write_table(graph.edges, join_path(version_dir, "edges"))
        )


def build_vertices(spark: SparkSession, n_vertices: int) -> DataFrame:
    """Generate vertices 0 to `n_vertices` - 1 for edge lists that have no vertex table."""
    return spark.range(n_vertices)


def join_endpoints(
    edges: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    small: bool | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join a table with one row per `id` to both endpoints of each edge, as `src_<column>` and `dst_<column>`.

    Hubs can heavily skew the join keys, so a table too large to broadcast uses a salted join. With `distinct`,
    the `dst` salt is derived from `src`, which co-locates duplicates so they can be dropped without another shuffle.
    """
    small = fits_broadcast(lookup_df) if small is None else small
    n_edges = edges.count() if distinct or not small else 0
    hot_keys = None if small else find_hot_keys(edges, ENDPOINT_COLUMNS, n_edges)
    joined = edges
    for endpoint, salt_source in zip(
        ENDPOINT_COLUMNS, (None, F.col("src") if distinct else None), strict=True
    ):
        endpoint_df = lookup_df.toDF(
            *[
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in lookup_df.columns
            ]
        )
        if small:
            joined = joined.join(F.broadcast(endpoint_df), endpoint, how)
        else:
            joined = salted_join(
                joined,
                endpoint_df,
                endpoint,
                how,
                hot_keys[endpoint],
                spread_by=salt_source,
                n_rows=n_edges,
            )
    if distinct and small:
        joined = repartition_by_row_count(joined, n_edges, *ENDPOINT_COLUMNS)
    return (joined.distinct() if distinct else joined).drop("_salt")


def resolve_edges(
    vertices: DataFrame, edges: DataFrame, distinct: bool = False
) -> DataFrame:
    """Keep edges whose endpoints both exist in `vertices`, deduplicating them only if `distinct` is set."""
    return join_endpoints(
        edges, vertices.select("id"), "left_semi", distinct=distinct
    ).select(*edges.columns)


def flag_known_endpoints(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `src_known` and `dst_known` flags indicating whether each endpoint exists in `vertices`."""
    flagged = join_endpoints(
        edges, vertices.select("id", F.lit(True).alias("known")), "left"
    )
    return flagged.select(
        *edges.columns,
        *[
            F.col(f"{endpoint}_known").isNotNull().alias(f"{endpoint}_known")
            for endpoint in ENDPOINT_COLUMNS
        ],
    )


def lookup_vertices(vertices: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join the vertex columns to `requests` on `id` and add a `found` flag."""
    joined = lookup_join(
        requests, vertices.withColumn("found", F.lit(True)), "id", "left"
    )
    return joined.withColumn("found", F.col("found").isNotNull())


def neighbors(
    graph: Graph, ids: DataFrame, directions: Sequence[str] = ("in", "out")
) -> DataFrame:
    """Return distinct (`id`, `direction`, `neighbor_id`) rows for the vertices in `ids`, using one edge scan."""
    endpoints = {"out": ("src", "dst"), "in": ("dst", "src")}
    neighbor_structs = [
        F.struct(
            F.col(endpoints[direction][0]).alias("id"),
            F.lit(direction).alias("direction"),
            F.col(endpoints[direction][1]).alias("neighbor_id"),
        )
        for direction in directions
    ]
    all_neighbors = graph.edges.select(F.inline(F.array(*neighbor_structs)))
    return lookup_join(
        all_neighbors, ids.select("id").distinct(), "id", "left_semi"
    ).distinct()


def join_vertex_metrics(vertices: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left join metric tables, each with one row per `id`, to the vertices."""
    for metric in metrics:
        vertices = vertices.join(metric, "id", "left")
    return vertices
