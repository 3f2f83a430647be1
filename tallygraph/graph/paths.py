"""Multi-source shortest paths for graphs of any size, using level-synchronous breadth-first search (BFS).

Searches are packed into lanes. Each row holds a bit, and optionally a path count, for every search in its
lane, so an edge is traversed once per lane and level rather than once per source (Then et al. 2014).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import long_array
from tallygraph.graph.model import EdgeSet
from tallygraph.graph.traversal import BACKWARD, FORWARD, OWN, Adjacency, Hop, traversal
from tallygraph.operators.merging import union_all
from tallygraph.session import bind_to_session, create_small_df
from tallygraph.storage import checkpoint, release_checkpoint, stage

# Maximum searches per lane, with and without path counting.
COUNTING_WIDTH, PLAIN_WIDTH = 32, 63
# Maximum sources per batch. The BFS levels store a path count for each (source, vertex) pair.
MAX_SOURCES = 512


@dataclass(frozen=True)
class LaneLayout:
    """Assignment of searches to lanes of `width` slots. The first `n_forward` lanes run forward, the rest backward."""

    starts: list[list[int]]
    width: int
    n_forward: int
    count_paths: bool

    @classmethod
    def pack(
        cls,
        sources: Sequence[int],
        targets: Sequence[int] = (),
        count_paths: bool = True,
    ) -> LaneLayout:
        """Pack forward searches from `sources` and backward searches from `targets` into lanes."""
        max_searches = max(len(sources), len(targets), 1)
        width = math.ceil(
            max_searches
            / math.ceil(max_searches / (COUNTING_WIDTH if count_paths else PLAIN_WIDTH))
        )
        forward_lanes, backward_lanes = (
            list(map(list, itertools.batched(ids, width))) for ids in (sources, targets)
        )
        return cls(
            forward_lanes + backward_lanes, width, len(forward_lanes), count_paths
        )

    @classmethod
    def for_table(cls, n_sources: int, count_paths: bool) -> LaneLayout:
        """Allocate empty forward lanes for sources passed to `path_search` as a DataFrame."""
        width = min(n_sources, COUNTING_WIDTH if count_paths else PLAIN_WIDTH)
        n_lanes = math.ceil(n_sources / width)
        return cls([[]] * n_lanes, width, n_lanes, count_paths)

    @property
    def counted_slots(self) -> range:
        return range(self.width if self.count_paths else 0)

    @property
    def weight(self) -> float:
        """The message size per edge and hop, relative to a single numeric value."""
        return max(1, len(self.starts)) * (1 + len(self.counted_slots) / 8)


@dataclass(frozen=True)
class PathSearch:
    """BFS results. In `levels[h]`, bit i of `fresh` is set if the lane's search i first reached the vertex at hop h.

    `paths[i]` holds the number of shortest paths and is valid only when that bit is set.
    """

    adjacency: Adjacency
    lanes: LaneLayout
    levels: list[DataFrame]

    def extended(self, add_columns: Callable[[DataFrame], DataFrame]) -> PathSearch:
        """Return a copy with `add_columns` applied to every level, adding columns per lane and vertex."""
        return replace(self, levels=list(map(add_columns, self.levels)))

    def arrivals(self) -> DataFrame:
        """Return one row per search (`lane`, `slot`) and reached `id`, with the distance in `hops`."""
        reached = (
            union_all(self.levels)
            .filter("active")
            .coalesce(self.adjacency.n_partitions)
        )
        slots = F.explode(F.sequence(F.lit(0), F.lit(self.lanes.width - 1)))
        return reached.withColumn("slot", slots).filter("bit_get(fresh, slot) = 1")

    def distances(self) -> DataFrame:
        """Return `hops`, and `n_paths` if counted, per `source_id` and reached `id`, including the source itself."""
        width = self.lanes.width
        sources = long_array(
            source_id
            for lane in self.lanes.starts
            for source_id in lane + [0] * (width - len(lane))
        )
        return self.arrivals().select(
            F.get(sources, F.col("lane") * width + F.col("slot")).alias("source_id"),
            (F.col("lane") < self.lanes.n_forward).alias("forward"),
            "id",
            "hops",
            *([F.expr("paths[slot] AS n_paths")] if self.lanes.count_paths else []),
        )

    def dependencies(self, weight: str = "1D") -> DataFrame:
        """Compute `betweenness` per lane and vertex by summing the fractions of shortest paths through the vertex.

        Dependencies are accumulated backward from the deepest level (Brandes 2001). `weight` is a SQL
        expression for the combined weight of the paths from search `{slot}` to a row's vertex.
        """
        slots = self.lanes.counted_slots
        n_forward = self.lanes.n_forward
        credit_sums = F.expr(
            f"array({', '.join(f'sum(credit[{slot}])' for slot in slots)}) AS pull"
        )
        credits_sql = ", ".join(
            f"IF(fresh & {1 << slot} = 0, 0D,"
            f" {weight.format(slot=slot)} / paths[{slot}] + IF(pull IS NULL, 0D, pull[{slot}]))"
            for slot in slots
        )
        dependency_sql = " + ".join(
            f"IF(fresh & {1 << slot} = 0, 0D, paths[{slot}] * pull[{slot}])"
            for slot in slots
        )
        output_exprs = [
            F.expr(f"array({credits_sql}) AS credit"),
            F.expr(f"{dependency_sql} AS share"),
        ]

        # Skip the last level, which is empty, and the first, whose source vertices get no betweenness.
        scored_levels = [
            self.levels[-1]
            .selectExpr("lane", "id", "paths AS credit", "0D AS share")
            .limit(0)
        ]
        for level in reversed(self.levels[1:-1]):
            messages = self.adjacency.send(
                scored_levels[-1],
                f"lane >= {n_forward}",
                f"lane < {n_forward}",
                own=False,
            )
            joined = level.filter("active").join(
                messages.groupBy("lane", "id").agg(credit_sums), ["lane", "id"], "left"
            )
            scored_levels.append(checkpoint(joined.select("lane", "id", *output_exprs)))
        contributions = (
            union_all(scored_levels)
            .filter(F.col("share") > 0)
            .coalesce(self.adjacency.n_partitions)
        )
        totals = checkpoint(
            contributions.groupBy("lane", "id").agg(F.sum("share").alias("betweenness"))
        )
        for level in scored_levels[1:]:
            release_checkpoint(level)
        return totals


@contextmanager
def path_search(
    adjacency: Adjacency,
    lanes: LaneLayout,
    max_hops: int | None = None,
    sources: DataFrame | None = None,
) -> Iterator[PathSearch]:
    """Run a multi-source BFS. Results must be materialized inside the `with` block.

    If `max_hops` truncates the search, only distances are valid.
    `sources` provides the `lane`, `slot` and `id` of each search when `lanes` does not list the start vertices.
    """
    initial_frontier = _init_frontier(adjacency, lanes, sources)
    levels = [
        level.rows
        for level in adjacency.walk(
            initial_frontier, _advance(lanes), max_hops=max_hops, keep=True
        )
    ]
    try:
        yield PathSearch(adjacency, lanes, [initial_frontier, *levels])
    finally:
        for level in levels:
            release_checkpoint(level)


def shortest_paths(edge_set: EdgeSet, sources: Sequence[int]) -> DataFrame:
    """Return the distance (`hops`) and shortest path count (`n_paths`) from each `source_id` to each reachable `id`."""
    batches = [LaneLayout.pack(batch) for batch in _batch_sources(sources)]
    return _search_batches(
        edge_set,
        [FORWARD],
        batches,
        lambda search: stage(search.distances().drop("forward"), "paths"),
    )


def distance_totals(
    edge_set: EdgeSet, start_ids: Sequence[int], direction: int
) -> DataFrame:
    """For each `id` in `start_ids`, count the other vertices reachable in `direction` and aggregate their distances.

    Returns `n_others`, `total_hops` and `max_hops`, which are all 0 if no other vertex is reachable.
    """

    def aggregate_distances(search: PathSearch) -> DataFrame:
        by_source = search.distances().groupBy(F.col("source_id").alias("id"))
        n_others = (F.count("*") - 1).alias("n_others")
        return checkpoint(
            by_source.agg(
                n_others,
                F.sum("hops").alias("total_hops"),
                F.max("hops").alias("max_hops"),
            )
        )

    endpoint_batches = [
        ((), batch) if direction == BACKWARD else (batch, ())
        for batch in _batch_sources(start_ids)
    ]
    return _search_batches(
        edge_set,
        [direction],
        [LaneLayout.pack(*pair, count_paths=False) for pair in endpoint_batches],
        aggregate_distances,
    )


def _batch_sources(sources: Sequence[int]) -> list[Sequence[int]]:
    """Deduplicate the sources and split them into batches to search sequentially. Returns at least one batch."""
    return list(itertools.batched(dict.fromkeys(sources), MAX_SOURCES)) or [()]


def _search_batches(
    edge_set: EdgeSet,
    directions: Sequence[int],
    batches: Sequence[LaneLayout],
    materialize: Callable[[PathSearch], DataFrame],
) -> DataFrame:
    results = []
    with traversal(edge_set, directions, batches[0].weight) as adjacency:
        for lanes in batches:
            with path_search(adjacency, lanes) as search:
                results.append(materialize(search))
    return bind_to_session(edge_set.edges.sparkSession, union_all(results))


def _init_frontier(
    adjacency: Adjacency, lanes: LaneLayout, sources: DataFrame | None
) -> DataFrame:
    if sources is None:
        source_rows = [
            (lane, slot, source_id)
            for lane, source_ids in enumerate(lanes.starts)
            for slot, source_id in enumerate(source_ids)
        ]
        sources = create_small_df(
            adjacency.lists.sparkSession, source_rows, "lane int, slot int, id bigint"
        )
    paths_sql = f"CAST(array({', '.join(f'IF(slot = {slot}, 1D, 0D)' for slot in lanes.counted_slots)}) AS array<double>)"
    bitmask_exprs = [f"shiftleft(1L, slot) AS {name}" for name in ("seen", "fresh")]
    return sources.selectExpr(
        "lane",
        "id",
        *bitmask_exprs,
        "0 AS hops",
        f"{paths_sql} AS paths",
        "true AS active",
    )


def _advance(lanes: LaneLayout) -> Hop:
    """Build the step to the next BFS level. Bit i of `seen` is set once the lane's search i has visited the vertex.

    Path counts that arrive after the first visit are propagated with the rest. They are never used,
    because every vertex they reach has already been visited by that search.
    """
    forward_filter, backward_filter = (
        f"active AND lane {op} {lanes.n_forward}" for op in ("<", ">=")
    )
    path_counts_sql = ", ".join(f"sum(paths[{slot}])" for slot in lanes.counted_slots)
    agg_exprs = [
        f"bit_or(IF(way = {OWN}, seen, 0L)) AS seen",
        "bit_or(fresh) AS offered",
        "max(hops) + 1 AS hops",
        f"CAST(array({path_counts_sql}) AS array<double>) AS paths",
    ]
    # With a single lane, group by vertex only to keep the state co-partitioned with the adjacency lists for the next hop.
    group_keys, lane_expr = (
        (["id"], "0 AS lane") if len(lanes.starts) == 1 else (["lane", "id"], "lane")
    )
    is_active = "offered & ~seen != 0"
    output_exprs = [
        lane_expr,
        "id",
        "seen | offered AS seen",
        "offered & ~seen AS fresh",
        "hops",
    ]
    output_exprs += [f"IF({is_active}, paths, NULL) AS paths", f"{is_active} AS active"]
    return Hop(group_keys, agg_exprs, output_exprs, forward_filter, backward_filter)
