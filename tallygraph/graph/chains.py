"""Contraction of chains: paths whose vertices each have in-degree 1 and out-degree 1.

A traversal needs one shuffle per hop, so a single long chain would be a bottleneck for the whole graph. Pointer
doubling (Wyllie 1979) finds each chain's end in O(log length) steps, and that end vertex then represents the
chain. A cycle has no end, so its smallest id is the representative.

In a two-way chain, such as pages linked by "next" and "previous", each vertex has edges to and from exactly two
neighbours. Both directions are resolved in the same steps, and the end with the smaller id is the representative.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.graph.model import EdgeSet, join_endpoints
from tallygraph.graph.traversal import loop_session
from tallygraph.operators.joins import (
    checkpoint_and_check_size,
    lookup_join,
    within_broadcast_limit,
)
from tallygraph.session import bind_to_session
from tallygraph.storage import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_observing,
    release_checkpoint,
    stage_and_count,
)


@dataclass(frozen=True)
class Contraction:
    """An edge set with each chain contracted to one vertex. `merged` maps each removed `id` to its `chain_end`.

    Contracting a cycle or a two-way chain leaves self-loops. A chain has the same cycle membership as its end vertex,
    and the same reachability to and from the rest of the graph.
    """

    edge_set: EdgeSet
    merged: DataFrame
    n_merged: int

    def expand(self, df: DataFrame) -> DataFrame:
        """Extend a table of the remaining vertices by copying each chain end's rows to every `id` merged into it."""
        if not self.n_merged:
            return df
        merged_rows = lookup_join(
            self.merged, df.withColumnRenamed("id", "chain_end"), "chain_end", "inner"
        )
        return df.unionByName(merged_rows.drop("chain_end"))


def contract_chains(edge_set: EdgeSet, two_way: bool = True) -> Contraction:
    spark = edge_set.edges.sparkSession
    with loop_session(spark, edge_set.size) as loop_spark:
        pointers = _resolve_chain_ends(
            _find_chain_segments(bind_to_session(loop_spark, edge_set.edges), two_way)
        )
        merged = (
            pointers.groupBy("id")
            .agg(F.min("ahead").alias("chain_end"))
            .filter("id != chain_end")
        )
        merged, n_merged = checkpoint_and_count(merged)
        release_checkpoint(pointers)
    merged = bind_to_session(spark, merged)
    if not n_merged:
        return Contraction(edge_set, merged, 0)
    joined_edges = join_endpoints(
        edge_set.edges, merged, "left", within_broadcast_limit(spark, 16 * n_merged)
    )
    src = F.coalesce("src_chain_end", "src")
    dst = F.coalesce("dst_chain_end", "dst")
    edges = joined_edges.filter(F.isnull("src_chain_end") | (src != dst)).select(
        src.alias("src"), dst.alias("dst")
    )
    return Contraction(EdgeSet(*stage_and_count(edges, "contracted")), merged, n_merged)


def chain_sizes(edge_set: EdgeSet) -> DataFrame:
    """Return the `chain_end` and `chain_length` (vertex count) for each vertex in a one-way chain of two or more."""
    merged = contract_chains(edge_set, two_way=False).merged
    lengths, can_broadcast = checkpoint_and_check_size(
        merged.groupBy("chain_end").agg((F.count("*") + 1).alias("chain_length"))
    )
    chain_ends = lengths.select(F.col("chain_end").alias("id"), "*")
    return chain_ends.unionByName(
        lookup_join(merged, lengths, "chain_end", "inner", can_broadcast)
    )


def find_undirected_chains(edge_set: EdgeSet) -> DataFrame:
    """Find paths of two or more vertices that each have exactly two neighbours, ignoring edge direction.

    Return each such `id` with its `chain`, an `is_end` flag, and its neighbours towards the smaller and the
    larger end as `low_side` and `high_side`. A cycle is broken at its smallest id, which is excluded, and its
    orientation is arbitrary.
    """
    spark = edge_set.edges.sparkSession
    symmetric_edges = edge_set.edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    ).distinct()
    with loop_session(spark, 2 * edge_set.size) as loop_spark:
        pointers = _resolve_chain_ends(
            _find_chain_segments(
                bind_to_session(loop_spark, symmetric_edges), two_way=True
            ).filter("n_ways = 2")
        )
        segment = F.struct("ahead", "behind")
        directions = pointers.groupBy("id").agg(
            F.min(segment).alias("down"), F.max(segment).alias("up")
        )
        members = directions.filter("id != down.ahead OR id != up.ahead").selectExpr(
            "id",
            "down.ahead AS chain",
            "IF(down.ahead = up.ahead, up.ahead IN (down.behind, up.behind), id IN (down.ahead, up.ahead)) AS is_end",
            "up.behind AS low_side",
            "down.behind AS high_side",
        )
        members = checkpoint(members)
        release_checkpoint(pointers)
    return bind_to_session(spark, members)


def _find_chain_segments(edges: DataFrame, two_way: bool) -> DataFrame:
    """Return one segment (`behind` -> `id` -> `ahead`) for each of the `n_ways` directions through a chain vertex."""
    null_id = "CAST(NULL AS BIGINT)"
    incident_edges = edges.selectExpr(
        f"stack(2, src, dst, {null_id}, dst, {null_id}, src) AS (id, successor, predecessor)"
    )
    neighbours = incident_edges.groupBy("id").agg(
        F.count("successor").alias("n_ways"),
        F.count("predecessor").alias("n_in"),
        F.array(F.min("predecessor"), F.max("predecessor")).alias("ins"),
        F.array(F.max("successor"), F.min("successor")).alias("outs"),
    )
    chain_vertices = neighbours.filter(
        f"n_in = n_ways AND (n_ways = 1 OR {two_way} AND n_ways = 2 AND ins = reverse(outs))"
    )
    return chain_vertices.selectExpr(
        "id",
        "n_ways",
        "inline(slice(arrays_zip(ins, outs), 1, n_ways)) AS (behind, ahead)",
    )


def _resolve_chain_ends(segments: DataFrame) -> DataFrame:
    """Use pointer doubling to set each segment's `ahead` to its chain end, or to the minimum id of its cycle.

    A segment points to the one that enters `ahead` from `via`. Until `arrived` is true, `least` tracks the minimum id
    from `id` through `via`. If the next range has the same minimum, the two ranges overlap, which indicates a
    cycle. No two unresolved segments point to the same segment, which keeps the join free of hot keys.
    """
    successors = segments.selectExpr(
        "behind AS id", "id AS ahead", "n_ways", "true AS goes_on"
    )
    pointers = segments.join(successors, ["id", "ahead", "n_ways"], "left").selectExpr(
        "id",
        "behind",
        "IF(goes_on, ahead, id) AS ahead",
        "id AS via",
        "id AS least",
        "goes_on IS NULL AS arrived",
    )
    n_unresolved = F.count_if(~F.col("arrived"))
    pointers, metrics = checkpoint_observing(pointers, n_open=n_unresolved)
    join_keys = {
        "target": F.expr("IF(arrived, id, ahead)"),
        "entrance": F.expr("IF(arrived, behind, via)"),
    }
    while metrics["n_open"]:
        previous = pointers
        targets = pointers.toDF(
            *join_keys, "further", "via_there", "least_there", "arrived_there"
        )
        doubled = (
            pointers.withColumns(join_keys)
            .join(targets, list(join_keys))
            .selectExpr(
                "id",
                "behind",
                "IF(NOT arrived_there AND least = least_there, least, further) AS ahead",
                "via_there AS via",
                "least(least, least_there) AS least",
                "arrived_there OR least = least_there AS arrived",
            )
        )
        pointers, metrics = checkpoint_observing(doubled, n_open=n_unresolved)
        release_checkpoint(previous)
    return pointers
