"""Approximate reachability for graphs too large to search from every vertex.

Vertices are hashed into fixed-size bitmaps that propagate along the edges, at a cost per hop that is linear
in the graph size (Palmer, Gibbons and Faloutsos 2002; Estan, Varghese and Fisk 2003). The graph is
hash partitioned, and on each hop Spark shuffles messages with the newly set bits between partitions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.graph.degrees import edge_counts
from tallygraph.graph.frontiers import LETTER, STATE
from tallygraph.graph.model import EdgeSet
from tallygraph.graph.parts import run_superstep, partition_graph, checkpoint_layouts
from tallygraph.graph.traversal import FORWARD, HOPS_PER_CHECKPOINT, loop_session
from tallygraph.graph.unions import Scale, SketchPartition
from tallygraph.session import bind_to_session
from tallygraph.storage import (
    checkpoint,
    checkpoint_observing,
    release_checkpoint,
    scratch_scope,
)


@dataclass(frozen=True)
class BitmapSketch:
    """A multiresolution bitmap sketch of a vertex set, with `n_bits` bits per lane.

    Lane j samples one in `thinning ** j` vertices and supports cardinalities up to
    `capacity * thinning ** j`. The number of lanes grows logarithmically with the graph size.
    """

    n_bits: int
    thinning: int
    seed: int = 1

    @property
    def capacity(self) -> int:
        return 2 * self.n_bits

    def n_lanes(self, n_vertices: int) -> int:
        return next(
            lanes
            for lanes in itertools.count(1)
            if self.capacity * self.thinning ** (lanes - 1) >= n_vertices
        )

    def count(self, n_set_bits: str) -> str:
        """Return SQL that estimates a lane's cardinality from its number of set bits (linear counting)."""
        return f"(ln(1 - least({n_set_bits}, {self.n_bits - 1}) / {self.n_bits}D) / {math.log1p(-1 / self.n_bits)!r}D)"

    def holds(self, lane: str) -> str:
        """Return a SQL predicate for whether vertex `id` is sampled into `lane`."""
        return f"(pmod(xxhash64(id, {self.seed}, 1), CAST(pow({self.thinning}, {lane}) AS BIGINT)) = 0)"

    def start(self, members: DataFrame, n_lanes: int) -> DataFrame:
        """Return the initial `bit` of each partition member for every `lane` that samples it."""
        lane_bits = members.selectExpr(
            "part",
            "id",
            f"explode(sequence(0, {n_lanes - 1})) AS lane",
            f"CAST(pmod(xxhash64(id, {self.seed}, 0), {self.n_bits}) AS INT) AS bit",
        )
        return lane_bits.filter(self.holds("lane"))

    def is_usable(self, n_set_bits: str, n_lanes: int) -> str:
        """Return a SQL predicate for whether a lane is within capacity. Always true for the last lane."""
        return f"(lane = {n_lanes - 1} OR {self.count(n_set_bits)} <= {self.capacity})"

    def size_share(self, n_set_bits: str, n_lanes: int) -> str:
        """Return SQL for one lane's contribution to a set's cardinality. Summing over all lanes gives the estimate."""
        scale = f"pow({self.thinning}, lane)"
        cardinality = f"{self.count(n_set_bits)} * {scale}"
        upper_bound = (
            f"IF(lane = {n_lanes - 1}, {cardinality}, {self.capacity} * {scale})"
        )
        lower_bound = f"IF(lane = 0, 1, {self.capacity / self.thinning} * {scale})"
        return f"greatest(least({cardinality}, {upper_bound}) - {lower_bound}, 0D)"

    def scale(self, spark: SparkSession, n_lanes: int, by_vertex: bool) -> Scale:
        """Build a lookup table from lane and number of set bits to `count` if `by_vertex`, otherwise `size_share`."""
        width = self.n_bits + 1
        grid = spark.range(0, n_lanes * width, 1, 1).selectExpr(
            f"id DIV {width} AS lane", f"id % {width} AS n_set"
        )
        size_sql = (
            self.count("n_set") if by_vertex else self.size_share("n_set", n_lanes)
        )
        table = grid.selectExpr(
            f"{size_sql} AS size", f"{self.is_usable('n_set', n_lanes)} AS usable"
        ).toArrow()
        return Scale(
            *(np.array(values).reshape(n_lanes, width) for values in table.columns),
            by_vertex,
        )


# Estimating a ratio within one set takes far fewer bits than estimating its cardinality.
MEAN_DISTANCE_SKETCH = BitmapSketch(n_bits=512, thinning=8)
PAIR_COUNT_SKETCH = BitmapSketch(n_bits=2048, thinning=4)


def estimate_mean_distances(
    edge_set: EdgeSet, sketch: BitmapSketch = MEAN_DISTANCE_SKETCH
) -> DataFrame:
    """For each `id` with incoming edges, estimate `mean_hops`, the mean distance from the vertices that reach it."""
    mean_hops = F.expr(
        f"try_divide(total_hops, {sketch.count('n_set')} - CAST({sketch.holds('lane')} AS INT))"
    )
    with scratch_scope() as outer_scope:
        vertices, finest_lanes = _propagate_sketches(edge_set, sketch, by_vertex=True)
        reached = vertices.filter(F.col("in_degree") > 0).join(
            finest_lanes, "id", "left"
        )
        # Clamp to at least 1: a sole predecessor goes undetected if its hash collides with the vertex's own bit.
        return outer_scope.run(
            checkpoint,
            reached.select("id", F.greatest(mean_hops, F.lit(1.0)).alias("mean_hops")),
        )


def estimate_reachable_pairs(
    edge_set: EdgeSet, max_hops: int, sketch: BitmapSketch = PAIR_COUNT_SKETCH
) -> list[float]:
    """Estimate the number of ordered pairs of distinct vertices within 1, 2, ... `max_hops` hops."""
    with scratch_scope():
        _, growth_df = _propagate_sketches(
            edge_set, sketch, by_vertex=False, max_hops=max_hops
        )
        growth_by_hop = dict(growth_df.groupBy("hops").sum("growth").collect())
    # Hops after convergence add no pairs. The one-hop count is exact, since it equals the number of edges.
    increments = [growth_by_hop.get(hops, 0.0) for hops in range(1, max_hops + 1)]
    return [
        float(edge_set.size),
        *[
            max(float(edge_set.size), total)
            for total in itertools.accumulate(increments)
        ][1:],
    ]


def _propagate_sketches(
    edge_set: EdgeSet, sketch: BitmapSketch, by_vertex: bool, max_hops: float = math.inf
) -> tuple[DataFrame, DataFrame]:
    """Merge each vertex's sketch with those of its predecessors until convergence or `max_hops`.

    Returns the vertex degrees, plus the finest usable lane per vertex if `by_vertex`, otherwise the growth per hop.
    """
    spark = edge_set.edges.sparkSession
    vertices, vertex_metrics = checkpoint_observing(
        edge_counts(edge_set.edges), n=F.count("*"), out=F.max("out_degree")
    )
    n_lanes = sketch.n_lanes(vertex_metrics["n"])
    scale = sketch.scale(spark, n_lanes, by_vertex)
    # A task holds one lane's bitmap for every vertex in its partition, so weight vertices more heavily than edges.
    with loop_session(
        spark, edge_set.size + vertex_metrics["n"] * sketch.n_bits / 256
    ) as loop_spark:
        n_partitions = int(loop_spark.conf.get("spark.sql.shuffle.partitions"))
        edges = bind_to_session(loop_spark, edge_set.edges)
        arcs, members = partition_graph(
            edges,
            bind_to_session(loop_spark, vertices),
            vertex_metrics,
            FORWARD,
            0,
            n_partitions,
        )
        layouts = checkpoint_layouts(arcs, members, n_partitions)
        messages = run_superstep(
            layouts,
            sketch.start(members, n_lanes),
            n_partitions,
            _make_init_step(n_partitions, scale),
        )
        hops, previous_checkpoint, n_pending = 0, None, 1
        while n_pending and hops < max_hops:
            hops += 1
            messages = run_superstep(
                layouts,
                messages,
                n_partitions,
                _make_step(
                    n_partitions, scale, SketchPartition.unite, hops, hops < max_hops
                ),
            )
            if hops % HOPS_PER_CHECKPOINT == 0:
                messages, step_metrics = checkpoint_observing(
                    messages, n_letters=F.count_if(F.col("kind") == LETTER)
                )
                if previous_checkpoint is not None:
                    release_checkpoint(previous_checkpoint)
                previous_checkpoint, n_pending = messages, step_metrics["n_letters"]
        result_fn = (
            SketchPartition.finest_lanes if by_vertex else SketchPartition.growth
        )
        schema = (
            "id bigint, lane int, n_set int, total_hops double"
            if by_vertex
            else "hops int, growth double"
        )
        states = messages.filter(F.col("kind") == STATE)
        result = checkpoint(
            run_superstep(
                layouts,
                states,
                n_partitions,
                _make_step(n_partitions, scale, result_fn),
                schema,
            )
        )
    return vertices, bind_to_session(spark, result)


def _make_init_step(
    n_partitions: int, scale: Scale
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda layout, bits: SketchPartition(
        layout, None, n_partitions, scale
    ).begin(bits)


def _make_step(
    n_partitions: int, scale: Scale, method: Callable, *args: object
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda layout, messages: method(
        SketchPartition(layout, messages, n_partitions, scale), *args
    )
