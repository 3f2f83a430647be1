"""Iterative graph traversal, with one join and one aggregation per hop.

Adjacency lists are partitioned once and never reshuffled. Each hop joins a state table to them, sends
each row as a message to its own vertex and its neighbours, and aggregates the messages per vertex, first
map-side and then after the shuffle. The state is checkpointed every few hops.

Most vertices converge early while a few long chains stay active. From then on the inactive rows are cached
separately, and a hop shuffles only the rows that receive a message.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.graph.degrees import edge_counts
from tallygraph.graph.model import EdgeSet
from tallygraph.operators.joins import broadcast_if_small
from tallygraph.session import bind_to_session, partitions_for, side_session
from tallygraph.storage import checkpoint, checkpoint_observing, release_checkpoint

# Values of the `way` column: the direction in which a message was sent.
OWN, FORWARD, BACKWARD = 0, 1, -1
BOTH_DIRECTIONS = (FORWARD, BACKWARD)

MIN_EDGES_PER_TASK = 40_000
MAX_EDGES_PER_TASK = 2_000_000
# A vertex with more neighbours is a hub; its adjacency list is split into chunks of about this length.
MAX_LIST_LENGTH = 250_000
HOPS_PER_CHECKPOINT = 4
# Inactive rows are cached separately once they reach this count per hop of a job and this fraction of all rows.
MIN_RESTING_ROWS = 100_000
MIN_RESTING_SHARE = 0.95

# Disable AQE so that checkpoints preserve their partitioning. Size estimates are unreliable after a few
# hops, so optimizations based on them are disabled too. Generated code is reused across hops, and a hop's
# shuffle files are removed as soon as its checkpoint is written.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class Hop:
    """One traversal step, defined by SQL expressions.

    Rows are sent `forward` and `backward` where those conditions hold. Messages are grouped by `keys` and
    aggregated with `totals`, and `outcome` projects the next state row, including its `active` flag. The result
    must not change if the messages include a stale version of a row.
    """

    keys: Sequence[str]
    totals: Sequence[str]
    outcome: Sequence[str]
    forward: str = "false"
    backward: str = "false"


class Checkpoint(NamedTuple):
    """Checkpointed `rows` and their `observed` metrics. `resting` holds the latest version of all other rows."""

    rows: DataFrame
    observed: dict
    resting: DataFrame | None


@dataclass(frozen=True)
class Adjacency:
    """The `id`, `in_degree` and `out_degree` of non-isolated `vertices`, and their adjacency `lists`.

    The `hubs` are excluded from `lists`. Each has `n_pieces` rows in `hub_lists`, spread across partitions.
    """

    vertices: DataFrame
    n_vertices: int
    n_partitions: int
    lists: DataFrame
    hubs: DataFrame | None = None
    hub_lists: DataFrame | None = None

    def send(
        self,
        rows: DataFrame,
        forward: str = "false",
        backward: str = "false",
        own: bool = True,
    ) -> DataFrame:
        """Send each row to its successors and predecessors where the SQL conditions `forward` and `backward` hold.

        A message has its recipient in `id` and its direction in `way`. With `own`, the row itself is included too.
        """
        rows = bind_to_session(self.lists.sparkSession, rows)
        receivers = {
            FORWARD: f"IF({forward}, successors, NULL)",
            BACKWARD: f"IF({backward}, predecessors, NULL)",
        }
        payload_cols = [name for name in rows.columns if name != "id"]
        joined = rows.join(self.lists, "id", "left")
        # Ids are never null, but `stack` needs the same type as the lists, whose elements are non-nullable.
        messages = _fan_out_messages(
            joined,
            payload_cols,
            {OWN: "array(coalesce(id, 0L))", **receivers} if own else receivers,
        )
        if self.hubs is None:
            return messages
        hub_rows = rows.filter(f"({forward}) OR ({backward})").join(self.hubs, "id")
        salted = hub_rows.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
        )
        return messages.unionByName(
            _fan_out_messages(
                salted.join(self.hub_lists, ["id", "piece"]), payload_cols, receivers
            )
        )

    def walk(
        self,
        rows: DataFrame,
        hop: Hop,
        checkpoint_interval: int = 1,
        max_hops: int | None = None,
        keep: bool = False,
        **aggregates: Column,
    ) -> Iterator[Checkpoint]:
        """Repeat `hop` until no row is `active` or `max_hops` is reached.

        Yields a checkpoint at least every `checkpoint_interval` hops. A checkpoint's files are removed once the
        next one is written, unless `keep` is set.
        """
        aggregates |= {"n_rows": F.count("*"), "n_active": F.count_if("active")}
        agg_exprs = list(map(F.expr, hop.totals))
        inactive = None
        previous = None
        n_hops = 0
        try:
            while max_hops is None or n_hops < max_hops:
                # With hubs or cached inactive rows a hop reads its input twice, so each extra hop doubles the plan.
                for _ in range(
                    checkpoint_interval if self.hubs is None and inactive is None else 1
                ):
                    rows = (
                        self._meet(rows, hop, inactive)
                        .groupBy(*hop.keys)
                        .agg(*agg_exprs)
                        .selectExpr(*hop.outcome)
                    )
                    n_hops += 1
                rows, observed = checkpoint_observing(rows, **aggregates)
                if previous is not None and not keep:
                    release_checkpoint(previous)
                yield Checkpoint(rows, observed, inactive)
                if not observed["n_active"]:
                    return
                previous, n_inactive = rows, observed["n_rows"] - observed["n_active"]
                threshold = max(
                    MIN_RESTING_ROWS * checkpoint_interval,
                    MIN_RESTING_SHARE * observed["n_rows"],
                )
                if inactive is None and n_inactive >= threshold:
                    previous, inactive, rows = (
                        None,
                        rows.filter("NOT active").persist(),
                        rows.filter("active"),
                    )
        finally:
            if inactive is not None:
                inactive.unpersist()

    def converge(
        self, rows: DataFrame, hop: Hop, lead_by: str | None = None
    ) -> DataFrame:
        """Repeat `hop` until no row is `active`, and return the full final state, checkpointed.

        Set `lead_by` to a column if the row with its maximum wins at every vertex it reaches. That row is then
        propagated a few hops first, so nearby vertices avoid sending values that would be overwritten.
        """
        if lead_by is not None:
            max_row = rows.orderBy(F.desc(lead_by)).limit(1)
            seeded = self._last(
                self.walk(max_row, hop, HOPS_PER_CHECKPOINT, HOPS_PER_CHECKPOINT), hop
            )
            rows = seeded.unionByName(
                rows.join(seeded, list(hop.keys), "left_anti"), allowMissingColumns=True
            )
        return self._last(self.walk(rows, hop, HOPS_PER_CHECKPOINT), hop)

    def _last(self, checkpoints: Iterator[Checkpoint], hop: Hop) -> DataFrame:
        *_, (rows, _, inactive) = checkpoints
        if inactive is None:
            return rows
        return checkpoint(
            inactive.join(
                rows.hint("shuffle_hash"), list(hop.keys), "left_anti"
            ).unionByName(rows)
        )

    def _meet(self, rows: DataFrame, hop: Hop, inactive: DataFrame | None) -> DataFrame:
        messages = self.send(rows, hop.forward, hop.backward)
        if inactive is None:
            return messages
        receivers = messages.filter(F.col("way") != OWN).select(*hop.keys).distinct()
        reactivated = inactive.join(
            receivers.hint("shuffle_hash"), list(hop.keys), "left_semi"
        )
        return messages.unionByName(reactivated.withColumn("way", F.lit(OWN)))


@contextmanager
def loop_session(spark: SparkSession, n_edges: float) -> Iterator[SparkSession]:
    """Yield a session tuned for many small iterations over `n_edges` edges, without affecting other queries."""
    n_partitions = partitions_for(
        spark, n_edges, least=MIN_EDGES_PER_TASK, most=MAX_EDGES_PER_TASK
    )
    with side_session(
        spark, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": n_partitions}
    ) as loop_spark:
        yield loop_spark


@contextmanager
def traversal(
    edge_set: EdgeSet, ways: Sequence[int] = BOTH_DIRECTIONS, weight: float = 1
) -> Iterator[Adjacency]:
    """Yield an `Adjacency` for repeated hops. Results needed after the block must be checkpointed inside it.

    `weight` is the message size per edge, relative to a single number. The hops run in a `loop_session`.
    """
    spark = edge_set.edges.sparkSession
    degree = sum(
        (
            F.col("out_degree" if direction == FORWARD else "in_degree")
            for direction in ways
        ),
        F.lit(0),
    )
    vertices, observed = checkpoint_observing(
        edge_counts(edge_set.edges), n=F.count("*"), widest=F.max(degree)
    )
    hubs = None
    if (observed["widest"] or 0) > MAX_LIST_LENGTH:
        n_chunks = F.ceil(degree / MAX_LIST_LENGTH).cast("int").alias("n_pieces")
        hubs = broadcast_if_small(
            vertices.filter(degree > MAX_LIST_LENGTH).select("id", n_chunks)
        )

    endpoint_exprs = {
        FORWARD: "src, dst, CAST(NULL AS BIGINT)",
        BACKWARD: "dst, CAST(NULL AS BIGINT), src",
    }
    arcs = edge_set.edges.selectExpr(
        f"stack({len(ways)}, {', '.join(endpoint_exprs[direction] for direction in ways)}) AS (id, successor, predecessor)"
    )
    with loop_session(spark, edge_set.size * len(ways) * weight) as loop_spark:
        n_partitions = int(loop_spark.conf.get("spark.sql.shuffle.partitions"))
        arcs = bind_to_session(loop_spark, arcs)
        if hubs is None:
            neighbor_lists = [_build_neighbor_lists(arcs, ["id"])]
        else:
            salt = F.pmod(
                F.hash(F.coalesce("successor", "predecessor")), F.col("n_pieces")
            )
            neighbor_lists = [
                _build_neighbor_lists(arcs.join(hubs, "id", "left_anti"), ["id"]),
                _build_neighbor_lists(
                    arcs.join(hubs, "id").withColumn("piece", salt), ["id", "piece"]
                ),
            ]
        try:
            yield Adjacency(
                bind_to_session(loop_spark, vertices),
                observed["n"],
                n_partitions,
                neighbor_lists[0],
                hubs,
                *neighbor_lists[1:],
            )
        finally:
            for cached_df in neighbor_lists:
                release_checkpoint(cached_df.unpersist())
            release_checkpoint(vertices)


def propagate_max_values(
    adjacency: Adjacency,
    start: DataFrame,
    ways: Mapping[str, Sequence[int]],
    lead_by: str | None = None,
) -> DataFrame:
    """For each column in `ways`, return the maximum value that reaches each vertex in that column's directions.

    `start` has one row per vertex in `adjacency`, with null where a vertex has no initial value. Optionally set
    `lead_by` to one column to propagate its maximum first.
    """
    send_conditions = (
        " OR ".join(f"{name}_moved" for name in ways if direction in ways[name])
        or "false"
        for direction in BOTH_DIRECTIONS
    )
    agg_exprs, change_conditions = [], []
    for name, directions in ways.items():
        agg_exprs.append(f"max(IF(way = {OWN}, {name}, NULL)) AS {name}_before")
        agg_exprs.append(
            f"max(IF(way IN {(OWN, *directions)}, {name}, NULL)) AS {name}"
        )
        change_conditions.append(f"{name} IS DISTINCT FROM {name}_before")
    change_flags = [
        f"{condition} AS {name}_moved"
        for name, condition in zip(ways, change_conditions, strict=True)
    ]
    select_exprs = [
        "id",
        *ways,
        *change_flags,
        f"{' OR '.join(change_conditions)} AS active",
    ]
    start = start.withColumns(
        {f"{name}_moved": F.col(name).isNotNull() for name in ways}
    )
    return adjacency.converge(
        start, Hop(["id"], agg_exprs, select_exprs, *send_conditions), lead_by
    ).select("id", *ways)


def _fan_out_messages(
    joined: DataFrame, payload_cols: Sequence[str], receivers: Mapping[int, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{direction}, {ids}" for direction, ids in receivers.items()
    )
    stacked = joined.selectExpr(
        *payload_cols, f"stack({len(receivers)}, {stack_args}) AS (way, receivers)"
    )
    return stacked.selectExpr(*payload_cols, "way", "explode(receivers) AS id")


def _build_neighbor_lists(arcs: DataFrame, keys: Sequence[str]) -> DataFrame:
    neighbor_lists = (
        arcs.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.collect_list("successor").alias("successors"),
            F.collect_list("predecessor").alias("predecessors"),
        )
    )
    return checkpoint(neighbor_lists.sortWithinPartitions(*keys)).persist()
