"""Tests for degrees, neighbors and validation on a graph small enough to check by hand."""

from collections import Counter

import pytest

from tallygraph.graph.degrees import (
    adjacency_list,
    degree_histogram,
    degrees,
    group_links,
    in_degree,
    link_counts,
    out_degree,
)
from tallygraph.graph.model import (
    Graph,
    build_vertices,
    publish_graph,
    join_vertex_metrics,
    neighbors,
    lookup_vertices,
)
from tallygraph.graph.validation import integrity_report, sort_out_edges
from tallygraph.operators import joins
from tallygraph.schemas import LINKS_SCHEMA
from tallygraph.session import settings, create_small_df
from tests.helpers import assert_rows_equal, rows

# A parallel edge, a cycle with two shortest paths of equal length, a tail, a self-loop and an isolated vertex.
RESOLVED_EDGES = [
    (0, 1),
    (0, 1),
    (0, 2),
    (1, 3),
    (2, 3),
    (3, 0),
    (3, 4),
    (4, 5),
    (5, 5),
]
UNRESOLVED_EDGES = [(2, 9), (2, 9), (8, 0), (8, 9), (None, 1), (None, None)]
EXPECTED_DEGREES = [
    (0, 1, 2),
    (1, 1, 1),
    (2, 1, 1),
    (3, 2, 2),
    (4, 1, 1),
    (5, 2, 1),
    (6, 0, 0),
]


@pytest.fixture(autouse=True, params=["broadcast", "salted"])
def _join_strategy(spark, request):
    with settings(
        spark,
        (
            {"spark.sql.autoBroadcastJoinThreshold": -1}
            if request.param == "salted"
            else {}
        ),
    ):
        yield


@pytest.fixture
def edges(spark):
    return create_small_df(spark, RESOLVED_EDGES + UNRESOLVED_EDGES, LINKS_SCHEMA)


@pytest.fixture
def graph(spark, edges):
    return Graph.from_tables(build_vertices(spark, 7), edges)


def test_stored_graph_keeps_duplicate_edges_and_drops_dangling_edges(
    spark, graph, tmp_path
):
    publish_graph(graph, str(tmp_path))
    stored_graph = Graph.load(spark, str(tmp_path))
    assert (rows(stored_graph.edges), stored_graph.vertices.count()) == (
        RESOLVED_EDGES,
        7,
    )


def test_degrees_count_distinct_neighbors(graph):
    assert (
        rows(degrees(graph))
        == rows(join_vertex_metrics(in_degree(graph), out_degree(graph)))
        == EXPECTED_DEGREES
    )


def test_link_counts_and_adjacency_lists_include_duplicates(graph):
    assert [row for row in rows(link_counts(graph)) if row[0] in (0, 5, 6)] == [
        (0, 3, 1, 0),
        (5, 1, 2, 1),
        (6, 0, 0, 0),
    ]
    assert dict(rows(adjacency_list(graph))) == {
        0: [1, 1, 2],
        1: [3],
        2: [3],
        3: [0, 4],
        4: [5],
        5: [5],
        6: [],
    }


def test_degree_histogram_accumulates_from_highest_degree(graph):
    counts = [(0, 1, 7), (1, 4, 6), (2, 2, 2)]
    assert rows(degree_histogram(graph)) == [
        (direction, *count) for direction in ("in", "out") for count in counts
    ]


def test_lookups_and_neighbors_handle_duplicate_unknown_and_null_ids(spark, graph):
    ids_df = create_small_df(spark, zip([0, 0, 5, 6, 9, None]), "id bigint")
    expected_lookups = [
        (0, True),
        (0, True),
        (5, True),
        (6, True),
        (9, False),
        (None, False),
    ]
    assert_rows_equal(rows(lookup_vertices(graph.vertices, ids_df)), expected_lookups)
    expected_neighbors = [
        (0, "in", 3),
        (0, "out", 1),
        (0, "out", 2),
        (5, "in", 4),
        (5, "in", 5),
        (5, "out", 5),
    ]
    assert rows(neighbors(graph, ids_df)) == expected_neighbors


def test_each_edge_gets_exactly_one_validation_status(graph, edges, tmp_path):
    assert rows(integrity_report(graph.vertices, edges)) == [
        ("both_unknown", 1, 1, 1),
        ("null_end", 2, 2, 1),
        ("self_link", 1, 1, 1),
        ("unknown_dst", 2, 1, 2),
        ("unknown_src", 1, 1, 1),
        ("valid", 8, 7, 2),
    ]
    resolved_df, quarantine_df = sort_out_edges(graph.vertices, edges, str(tmp_path))
    assert rows(resolved_df) == RESOLVED_EDGES
    assert_rows_equal(rows(quarantine_df, "src", "dst"), UNRESOLVED_EDGES)


def test_vertex_with_null_group_is_external_to_all_groups(spark, edges):
    vertices_df = create_small_df(
        spark, enumerate([1, 1, 1, None, 2, 2, 3]), "id bigint, community bigint"
    )
    expected = [(1, 3, 2, 2, 1, 0.5), (2, 2, 2, 0, 1, 1.0), (3, 1, 0, 0, 0, None)]
    assert rows(group_links(vertices_df, edges, "community")) == expected


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20], ids=["salted", "broadcast"])
def test_edge_resolution_partitions_scale_with_edge_count(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_JOIN_ROWS", 200, raising=False)
    links_df = spark.range(6000, numPartitions=8).selectExpr(
        "id DIV 2 AS src", "IF(id % 20 < 2, 5, id DIV 4) AS dst"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        edges_df = Graph.from_tables(spark.range(2900), links_df).distinct_edges
        edge_rows = rows(edges_df.selectExpr("*", "spark_partition_id()"))
    assert_rows_equal(
        [row[:2] for row in edge_rows],
        {(src, dst) for src, dst in rows(links_df) if src < 2900},
    )
    assert max(Counter(partition_id for *_, partition_id in edge_rows).values()) < 400
