"""Betweenness contributions from selected source vertices, for graphs of any size (Brandes 2001).

Vertices are hashed into partitions of bounded size, whose edge layouts are built once and never reshuffled. In each
superstep, a task reads a partition's messages and emits new ones for Spark to shuffle. The forward pass propagates
path counts level by level. The backward pass then accumulates dependencies along shortest-path edges only.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygraph.graph import paths
from tallygraph.graph.degrees import edge_counts
from tallygraph.graph.frontiers import (
    LETTER,
    LEVEL,
    NO_PARTITION,
    STATE,
    LANE_WIDTH,
    GraphPartition,
    encode_start_message,
)
from tallygraph.graph.model import EdgeSet
from tallygraph.graph.parts import (
    MESSAGE_SCHEMA,
    run_superstep,
    partition_graph,
    checkpoint_layouts,
)
from tallygraph.graph.traversal import FORWARD, HOPS_PER_CHECKPOINT, loop_session
from tallygraph.operators.merging import union_all
from tallygraph.session import bind_to_session, create_small_df
from tallygraph.storage import (
    checkpoint,
    checkpoint_observing,
    join_path,
    release_checkpoint,
    delete_owned_dir,
    new_scratch_path,
    scratch_scope,
    stage,
    write_table,
)


def source_betweenness(edge_set: EdgeSet, sources: Sequence[int]) -> DataFrame:
    """Return the `betweenness` of each intermediate vertex `id` on the shortest paths from `sources`."""
    return (
        dependencies(edge_set, {FORWARD: sources})
        .groupBy("id")
        .agg(F.sum("betweenness").alias("betweenness"))
    )


def dependencies(
    edge_set: EdgeSet,
    sources_by_direction: Mapping[int, Sequence[int]],
    by_position: bool = False,
) -> DataFrame:
    """Return additive `betweenness` contributions per `id` and direction (`way`), searching from the given sources.

    With `by_position`, each path's contribution is scaled by the fraction of it between the source and the vertex.
    """
    spark = edge_set.edges.sparkSession
    directions = list(sources_by_direction)
    results = []
    source_batches = [
        itertools.batched(dict.fromkeys(ids), paths.MAX_SOURCES)
        for ids in sources_by_direction.values()
    ]
    max_degrees = {name: F.max(f"{name}_degree") for name in ("in", "out")}
    with scratch_scope() as outer_scope:
        vertices, metrics = checkpoint_observing(
            edge_counts(edge_set.edges), n=F.count("*"), **max_degrees
        )
        # A task holds 64 values per vertex, so vertices are weighted more than edges when sizing partitions.
        with loop_session(spark, 2 * edge_set.size + 4 * metrics["n"]) as loop_spark:
            n_partitions = int(loop_spark.conf.get("spark.sql.shuffle.partitions"))
            edges, vertices = bind_to_session(
                loop_spark, edge_set.edges
            ), bind_to_session(loop_spark, vertices)
            partition_sets = [
                partition_graph(
                    edges, vertices, metrics, direction, i * n_partitions, n_partitions
                )
                for i, direction in enumerate(directions)
            ]
            layouts = checkpoint_layouts(
                *map(union_all, zip(*partition_sets)), n_partitions
            )
            direction = F.get(
                F.lit(directions), F.expr(f"CAST(part DIV {n_partitions} AS INT)")
            ).alias("way")
            for batch in list(itertools.zip_longest(*source_batches, fillvalue=())) or [
                ()
            ]:
                with scratch_scope():
                    levels = _advance(
                        layouts,
                        _build_start_messages(loop_spark, batch, n_partitions),
                        n_partitions,
                    )
                    contributions = _run_backward_pass(
                        layouts, levels, n_partitions, by_position
                    ).select(direction, "id", "betweenness")
                    results.append(
                        outer_scope.run(stage, contributions, "dependencies")
                    )
    return bind_to_session(spark, union_all(results))


def _build_start_messages(
    spark: SparkSession,
    sources_by_direction: Sequence[Sequence[int]],
    n_partitions: int,
) -> DataFrame:
    """Replicate each direction's sources to all its partitions. A partition ignores sources it does not contain."""
    lane_messages = [
        (i * n_partitions, LETTER, lane, NO_PARTITION, encode_start_message(list(ids)))
        for i, sources in enumerate(sources_by_direction)
        for lane, ids in enumerate(itertools.batched(sources, LANE_WIDTH))
    ]
    partition_ids = F.explode(F.sequence("part", F.col("part") + n_partitions - 1))
    return (
        create_small_df(spark, lane_messages, MESSAGE_SCHEMA)
        .coalesce(1)
        .withColumn("part", partition_ids)
    )


def _advance(
    layouts: DataFrame, messages: DataFrame, n_partitions: int
) -> list[DataFrame]:
    """Run the forward pass and return the stored BFS levels. A hop's messages are deleted once the next is written."""
    spark = layouts.sparkSession
    levels = []
    previous_path = None
    n_messages = 1
    while n_messages:
        hop_path = new_scratch_path(spark, "hop")
        observation = Observation()
        messages = _run_partition_step(
            layouts, messages, n_partitions, GraphPartition.advance
        )
        messages = messages.observe(
            observation, F.count_if(F.col("kind") == LETTER).alias("n_letters")
        )
        stored = write_table(
            messages.withColumn("kept", (F.col("kind") == LEVEL).cast("int")),
            hop_path,
            ["kept"],
        )
        if previous_path is not None:
            delete_owned_dir(spark, previous_path)
        levels.append(stored.filter("kept = 1").drop("kept"))
        messages = stored.filter("kept = 0").drop("kept")
        previous_path = join_path(hop_path, "kept=0")
        n_messages = observation.get["n_letters"]
    return levels


def _run_backward_pass(
    layouts: DataFrame,
    levels: Sequence[DataFrame],
    n_partitions: int,
    by_position: bool,
) -> DataFrame:
    """Accumulate dependencies from the deepest level back. Level 0 holds the sources, which get no contribution."""
    messages = levels[0].limit(0)
    previous_checkpoint = None
    for depth in range(len(levels) - 1, 0, -1):
        messages = _run_partition_step(
            layouts,
            messages.unionByName(levels[depth]),
            n_partitions,
            _make_backward_step(depth, by_position),
        )
        if depth % HOPS_PER_CHECKPOINT == 1:
            messages = checkpoint(messages)
            if previous_checkpoint is not None:
                release_checkpoint(previous_checkpoint)
            previous_checkpoint = messages
    totals = messages.filter(F.col("kind") == STATE)
    return _run_partition_step(
        layouts,
        totals,
        n_partitions,
        GraphPartition.earnings,
        "part int, id bigint, betweenness double",
    )


def _make_backward_step(
    depth: int, by_position: bool
) -> Callable[[GraphPartition], pa.Table]:
    return lambda partition: partition.retreat(depth, by_position)


def _run_partition_step(
    layouts: DataFrame,
    messages: DataFrame,
    n_partitions: int,
    step_fn: Callable[[GraphPartition], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    return run_superstep(
        layouts,
        messages,
        n_partitions,
        lambda layout, incoming: step_fn(
            GraphPartition(layout, incoming, n_partitions)
        ),
        schema,
    )
