"""Tests for betweenness from selected sources, computed by message passing between partitions."""

import random

import pytest

from tallygraph.graph import centrality, traversal
from tests.brute_force import AllPairsShortestPaths
from tests.helpers import assert_rows_equal, measure_io_bytes, make_graph, rows


def generate_links_with_hubs(n: int) -> list[tuple[int, int]]:
    """Generate random edges, plus one hub with high out-degree and one with high in-degree."""
    rng = random.Random(2)
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(8 * n)]
    return (
        edges
        + [(0, vertex) for vertex in range(0, n, 4)]
        + [(vertex, 1) for vertex in range(0, n, 3)]
    )


@pytest.fixture
def split_hubs(monkeypatch):
    monkeypatch.setattr(traversal, "MAX_LIST_LENGTH", 12)
    monkeypatch.setattr(traversal, "partitions_for", lambda *args, **kwargs: 3)


def test_estimate_from_all_vertices_is_exact_with_full_lanes_and_split_hubs(
    spark, split_hubs
):
    estimates_df = centrality.estimate_betweenness(
        make_graph(spark, range(100), generate_links_with_hubs(100))
    )
    assert dict(rows(estimates_df)) == pytest.approx(
        AllPairsShortestPaths(range(100), generate_links_with_hubs(100)).betweenness(),
        rel=1e-6,
    )


def test_estimate_writes_bounded_bytes_per_source_and_vertex(spark):
    graph = make_graph(spark, range(3000), generate_links_with_hubs(3000))
    _, bytes_written = measure_io_bytes(
        spark, lambda: centrality.estimate_betweenness(graph).collect()
    )
    assert bytes_written < 20 * 256 * 3000


def test_betweenness_from_selected_sources_is_exact_with_bounded_writes(spark):
    graph = make_graph(spark, range(1500), generate_links_with_hubs(1500))
    sources = range(100)
    scores = []
    _, bytes_written = measure_io_bytes(
        spark,
        lambda: scores.extend(rows(centrality.betweenness_centrality(graph, sources))),
    )
    assert_rows_equal(
        scores,
        AllPairsShortestPaths(range(1500), generate_links_with_hubs(1500))
        .betweenness(sources)
        .items(),
    )
    assert bytes_written < 20 * 100 * 1500
