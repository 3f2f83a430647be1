"""Tests for components, distances and centralities against reference results, on small- and large-graph code paths."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallygraph.graph import centrality, components, paths, reach, shards, traversal
from tallygraph.graph.model import Graph
from tallygraph.schemas import LINKS_SCHEMA
from tallygraph.session import settings, create_small_df
from tests.brute_force import AllPairsShortestPaths
from tests.helpers import assert_rows_equal, make_graph, rows


def generate_edge_case_graph(seed: int) -> tuple[list[int], list[tuple]]:
    """Generate random clusters, a hub and a chain of cycles, with extreme IDs, duplicates, self-loops and dangling edges."""
    rng = random.Random(seed)
    ids = [-(2**63), -1, 0, 2**40, 2**63 - 1, *rng.sample(range(1, 1000), 45)]
    rng.shuffle(ids)
    edges = [
        (rng.choice(cluster), rng.choice(cluster))
        for cluster in (ids[:20], ids[20:30])
        for _ in range(2 * len(cluster))
    ]
    edges += [(vertex, ids[0]) for vertex in ids[10:25]] + [
        (ids[0], vertex) for vertex in ids[1:8]
    ]
    for start in range(30, 42, 3):
        a, b, c, next_vertex = ids[start : start + 4]
        edges += [(a, b), (b, c), (c, a), (a, next_vertex)]
    return ids, edges + edges[:3] + [
        (ids[44], ids[45]),
        (ids[46], ids[46]),
        (ids[1], 5000),
        (None, ids[2]),
    ]


@pytest.fixture(scope="module")
def truth():
    return AllPairsShortestPaths(*generate_edge_case_graph(1))


@pytest.fixture
def graph(spark):
    return make_graph(spark, *generate_edge_case_graph(1))


@pytest.fixture(params=["small", "as if large"])
def route(request, spark, monkeypatch):
    """Run with defaults, then force the large-graph code paths: split hubs, set aside inactive rows, disable broadcasts."""
    if request.param == "small":
        yield
        return
    monkeypatch.setattr(traversal, "MAX_LIST_LENGTH", 5)
    monkeypatch.setattr(traversal, "MIN_RESTING_ROWS", 1)
    monkeypatch.setattr(traversal, "MIN_RESTING_SHARE", 0.3)
    monkeypatch.setattr(traversal, "partitions_for", lambda *args, **kwargs: 5)
    monkeypatch.setattr(components, "MAX_PIECE_EDGES", 4)
    monkeypatch.setattr(shards, "MAX_SHARD_EDGES", 30)
    monkeypatch.setattr(shards, "LANE_EDGES_PER_CORE", 1)
    monkeypatch.setattr(paths, "MAX_SOURCES", 24)
    monkeypatch.setattr(paths, "COUNTING_WIDTH", 5)
    monkeypatch.setattr(paths, "PLAIN_WIDTH", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_graph_metrics_match_hand_computed_values(spark):
    edges = [
        (0, 1),
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 3),
        (3, 0),
        (3, 4),
        (4, 5),
        (5, 5),
        (2, 9),
    ]
    assert_rows_equal(
        rows(centrality.graph_metrics(make_graph(spark, range(7), edges))),
        [
            (0, 1, 2, 0, 4.0, 3 / 5),
            (1, 1, 1, 0, 1.5, 1 / 2),
            (2, 1, 1, 0, 1.5, 1 / 2),
            (3, 2, 2, 0, 10.0, 3 / 4),
            (4, 1, 1, 4, 4.0, 1 / 2),
            (5, 2, 1, 5, 0.0, 5 / 13),
            (6, 0, 0, 6, 0.0, 0.0),
        ],
    )


def test_strongly_connected_components_match_brute_force(graph, truth, route):
    assert_rows_equal(
        rows(components.strongly_connected_components(graph)), truth.components()
    )


def test_components_converge_on_long_chain_of_cycles(spark):
    edges = [(n, n + 1) for n in range(59)] + [(n + 2, n) for n in range(0, 60, 3)]
    components_df = components.strongly_connected_components(
        make_graph(spark, range(60), edges)
    )
    assert_rows_equal(rows(components_df), [(n, n - n % 3, 3) for n in range(60)])


def test_incremental_components_match_full_recomputation(spark, graph, truth):
    ids, edges = generate_edge_case_graph(1)
    previous_df = create_small_df(
        spark,
        AllPairsShortestPaths(ids, edges[::2]).components(),
        "id bigint, component bigint, component_size bigint",
    )
    assert_rows_equal(
        rows(components.merge_components(previous_df, graph.edges)), truth.components()
    )


def test_large_component_members_are_listed_in_chunks(spark):
    labels = [(n, 0, 7) for n in range(7)] + [(7, 7, 3), (8, 7, 3), (9, 7, 3)]
    components_df = create_small_df(
        spark, reversed(labels), "id bigint, component bigint, component_size bigint"
    )
    assert rows(components.component_members(components_df, piece_size=3)) == [
        (0, 0, [0, 1, 2], 7),
        (0, 1, [3, 4, 5], 7),
        (0, 2, [6], 7),
        (7, 0, [7, 8, 9], 3),
    ]


def test_bow_tie_core_is_largest_component_with_lowest_id(spark):
    edges = [(1, 2), (2, 1), (3, 1), (2, 4), (3, 5), (6, 5), (7, 8), (8, 7)]
    regions = [
        "detached",
        "core",
        "core",
        "in",
        "out",
        "attached",
        "attached",
        "detached",
        "detached",
    ]
    assert rows(components.bow_tie(make_graph(spark, range(9), edges))) == list(
        enumerate(regions)
    )


def test_exact_centrality_matches_brute_force(graph, truth, route):
    betweenness = truth.betweenness()
    closeness_in = truth.closeness("in")
    closeness_out = truth.closeness("out")
    expected = [
        (vertex, betweenness[vertex], *closeness_in[vertex], *closeness_out[vertex])
        for vertex in truth.ids
    ]
    assert_rows_equal(rows(centrality.exact_centrality(graph)), expected)


def test_betweenness_is_unchanged_when_shard_sources_are_split_across_tasks(
    graph, truth, monkeypatch
):
    monkeypatch.setattr(shards, "TASK_WORK", 200)
    monkeypatch.setattr(shards, "MIN_TASK_SOURCES", 4)
    assert_rows_equal(
        rows(centrality.betweenness_centrality(graph)), truth.betweenness().items()
    )


def test_hub_does_not_merge_separate_regions_into_one_shard(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_SOURCES", 10)
    hub_edges = list(itertools.permutations(range(4), 2))
    edges = hub_edges + [
        edge for n in range(10, 90, 2) for edge in ((n, n + 1), (n + 1, n), (n, 0))
    ]
    graph = make_graph(spark, range(90), edges)
    shards_df = shards.build_reachability_shards(
        graph.path_edges, components.find_landmarks(graph.path_edges)
    )
    assert (
        max(row["count"] for row in shards_df.groupBy("shard").count().collect())
        < len(edges) / 2
    )
    actual = {
        row.id: row.betweenness
        for row in shards.compute_path_sums(shards_df).collect()
        if row.betweenness
    }
    assert actual == {
        vertex: score
        for vertex, score in AllPairsShortestPaths(range(90), edges)
        .betweenness()
        .items()
        if score
    }


def test_centrality_by_group_uses_only_intra_group_paths(graph):
    ids, edges = generate_edge_case_graph(1)
    grouped_graph = Graph(
        graph.vertices.withColumn("part", F.nullif(F.pmod("id", F.lit(3)), F.lit(2))),
        graph.edges,
    )
    expected = []
    for group in (0, 1):
        group_truth = AllPairsShortestPaths(
            [vertex for vertex in ids if vertex % 3 == group], edges
        )
        betweenness, closeness = group_truth.betweenness(), group_truth.closeness("in")
        expected += [
            (vertex, group, betweenness[vertex], closeness[vertex][1])
            for vertex in group_truth.ids
        ]
    assert_rows_equal(
        rows(
            centrality.centrality_by_group(grouped_graph, "part"),
            "id",
            "part",
            "betweenness",
            "closeness_in",
        ),
        expected,
    )


def test_paths_and_centralities_from_selected_sources_are_exact(graph, truth, route):
    sources = truth.ids[::2]
    expected = [
        (source, vertex, int(truth.hops[s, v]), truth.n_paths[s, v])
        for source, (v, vertex) in itertools.product(sources, enumerate(truth.ids))
        if np.isfinite(truth.hops[s := truth.place[source], v])
    ]
    assert_rows_equal(rows(paths.shortest_paths(graph.path_edges, sources)), expected)
    assert_rows_equal(
        rows(centrality.betweenness_centrality(graph, sources)),
        truth.betweenness(sources).items(),
    )
    closeness = rows(
        centrality.closeness_centrality(graph, "out", sources),
        "id",
        "n_others",
        "closeness",
    )
    assert_rows_equal(
        closeness, [(vertex, *truth.closeness("out")[vertex]) for vertex in sources]
    )


def test_path_counts_may_exceed_64_bits(spark):
    layers = [
        [0],
        *[range(20 * level, 20 * level + 20) for level in range(1, 17)],
        [999],
    ]
    edges = [
        edge
        for src_ids, dst_ids in itertools.pairwise(layers)
        for edge in itertools.product(src_ids, dst_ids)
    ]
    paths_df = paths.shortest_paths(
        make_graph(spark, itertools.chain(*layers), edges).path_edges, [0]
    )
    assert_rows_equal(rows(paths_df.filter("id = 999")), [(0, 999, 17, 20.0**16)])


@pytest.mark.parametrize("ids", [[], [4]], ids=["no vertex", "one self-loop"])
def test_algorithms_handle_graph_without_paths(spark, ids):
    graph = make_graph(spark, ids, [(4, 4)])
    assert rows(centrality.graph_metrics(graph)) == [(4, 1, 1, 4, 0.0, 0.0)][: len(ids)]
    assert rows(components.bow_tie(graph)) == [(4, "core")][: len(ids)]
    for estimator in (centrality.estimate_betweenness, centrality.estimate_closeness):
        assert rows(estimator(graph)) == [(4, 0.0)][: len(ids)]
    assert rows(centrality.betweenness_centrality(graph, ids)) == [(4, 0.0)][: len(ids)]
    assert (
        rows(centrality.closeness_centrality(graph, "in", ids))
        == [(4, 0, 0, 0, 0.0)][: len(ids)]
    )
    assert rows(centrality.distance_profile(graph, 2)) == [
        (1, len(ids), 0.0),
        (2, len(ids), 0.0),
    ]


def test_betweenness_estimate_is_exact_when_every_vertex_is_sampled(graph, truth):
    assert dict(rows(centrality.estimate_betweenness(graph))) == pytest.approx(
        truth.betweenness(), rel=1e-6
    )


def test_multi_lane_sketch_estimates_are_within_tolerance(spark, route):
    rng = random.Random(5)
    edges = [(rng.randrange(1200), rng.randrange(1200)) for _ in range(4000)]
    edges += [(n, n + 1) for n in range(1199, 1208)]
    truth = AllPairsShortestPaths(range(1209), edges)
    edge_set = make_graph(spark, range(1209), edges).path_edges
    estimated = dict(rows(reach.estimate_mean_distances(edge_set)))
    exact = {
        vertex: 1 / closeness
        for vertex, (_, closeness) in truth.closeness("in").items()
        if closeness
    }
    assert (
        set(estimated) == set(exact)
        and np.mean([abs(estimated[v] / exact[v] - 1) <= 0.1 for v in exact]) >= 0.95
    )
    pair_counts = reach.estimate_reachable_pairs(
        edge_set, 12, reach.BitmapSketch(n_bits=512, thinning=2)
    )
    assert pair_counts == pytest.approx(
        [truth.n_pairs_within(hops) for hops in range(1, 13)], rel=0.1
    )


def test_top_vertices_excludes_null_and_non_finite_scores(spark):
    scores = [
        (1, float("nan")),
        (2, float("inf")),
        (3, None),
        (5, 1.0),
        (4, 1.0),
        (6, -2.0),
    ]
    graph = Graph(
        create_small_df(spark, scores, "id bigint, views float"),
        create_small_df(spark, [], LINKS_SCHEMA),
    )
    assert centrality.top_vertices(graph, "views", 2) == [4, 5]
    assert centrality.top_vertices(graph, "views", 9) == [4, 5, 6]


def test_traversal_does_not_modify_caller_session_config(spark):
    original_conf = spark.conf.getAll
    aqe_key = "spark.sql.adaptive.enabled"
    with traversal.traversal(
        make_graph(spark, range(3), [(0, 1), (1, 2)]).path_edges
    ) as adjacency:
        messages_df = adjacency.send(
            create_small_df(spark, [(0,)], "id bigint"), forward="true", own=False
        )
        assert (spark.conf.getAll, messages_df.sparkSession.conf.get(aqe_key)) == (
            original_conf,
            "false",
        )
        assert rows(messages_df, "id") == [(1,)]
    assert SparkSession.getActiveSession()._jsparkSession == spark._jsparkSession
    assert (
        SparkSession.builder.getOrCreate() is spark
        and messages_df.sparkSession.conf.get(aqe_key) == "true"
    )
