"""Hash a graph into bounded-size partitions that build their layouts once, then exchange messages via shuffles."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.graph import traversal
from tallygraph.graph.frontiers import lay_out
from tallygraph.graph.traversal import BACKWARD
from tallygraph.storage import checkpoint

MESSAGE_SCHEMA = "part int, kind string, lane int, origin int, data binary"


def partition_graph(
    edges: DataFrame,
    vertices: DataFrame,
    max_degrees: Mapping[str, int | None],
    direction: int,
    partition_offset: int,
    n_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Partition arcs and vertices for one direction. Arcs are hashed by source, or by destination if the source is a hub."""
    degree_type, arcs = (
        ("in", edges.selectExpr("dst AS src", "src AS dst"))
        if direction == BACKWARD
        else ("out", edges)
    )
    is_hub = F.col(f"{degree_type}_degree") > traversal.MAX_LIST_LENGTH
    hash_partition = {
        name: F.pmod(F.xxhash64(name), F.lit(n_partitions)).cast("int")
        for name in ("id", "src", "dst")
    }
    arc_partition = hash_partition["src"]
    route = hash_partition["dst"]
    if (max_degrees[degree_type] or 0) > traversal.MAX_LIST_LENGTH:
        # The broadcast is bounded: there is at most one hub per `MAX_LIST_LENGTH` edges.
        hubs = vertices.filter(is_hub).select("id", F.lit(True))
        for endpoint in ("src", "dst"):
            arcs = arcs.join(
                F.broadcast(hubs.toDF(endpoint, f"{endpoint}_is_hub")), endpoint, "left"
            )
        arc_partition = F.when(F.col("src_is_hub"), hash_partition["dst"]).otherwise(
            arc_partition
        )
        route = F.when(F.col("dst_is_hub"), n_partitions).otherwise(route)
    vertex_partitions = F.when(
        is_hub, F.sequence(F.lit(0), F.lit(n_partitions - 1))
    ).otherwise(F.array(hash_partition["id"]))
    members = vertices.select("id", F.explode(vertex_partitions).alias("place"))
    return (
        arcs.select(
            (partition_offset + arc_partition).alias("part"),
            route.alias("route"),
            "src",
            "dst",
        ),
        members.select(
            (partition_offset + F.col("place")).alias("part"),
            "id",
            (F.col("place") == hash_partition["id"]).alias("is_home"),
        ),
    )


def checkpoint_layouts(
    arcs: DataFrame, members: DataFrame, n_partitions: int
) -> DataFrame:
    """Build and checkpoint one row per partition containing its serialized `layout`."""
    cogrouped = (
        _repartition_by_part(arcs, n_partitions)
        .groupBy("part")
        .cogroup(_repartition_by_part(members, n_partitions).groupBy("part"))
    )
    layouts = cogrouped.applyInArrow(lay_out, "part int, layout binary")
    return checkpoint(
        _repartition_by_part(layouts, n_partitions).sortWithinPartitions("part")
    )


def run_superstep(
    layouts: DataFrame,
    messages: DataFrame,
    n_partitions: int,
    step_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages to their target partitions and apply `step_fn` to each partition's layout and messages."""
    # Re-alias the columns to avoid ambiguous references, since `layouts` also appears in the lineage of `messages`.
    aliased_layouts = layouts.select(
        *[F.col(name).alias(name) for name in layouts.columns]
    )
    return (
        aliased_layouts.groupBy("part")
        .cogroup(_repartition_by_part(messages, n_partitions).groupBy("part"))
        .applyInArrow(step_fn, schema)
    )


def _repartition_by_part(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition to one task per `part`. Hash partitioning would give some tasks several and others none."""
    return df.repartitionById(n_partitions, "part")
