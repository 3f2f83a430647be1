"""Test network queries that have no SQL reference against brute-force results on the smallest sample tables."""

from pathlib import Path

import numpy as np
import pytest

from tallygraph.plans import network
from tallygraph.plans.inputs_sql import STORED_GRAPH
from tallygraph.plans.network_sql import select_most_viewed
from tests.brute_force import AllPairsShortestPaths
from tests.helpers import assert_rows_equal, create_duckdb_connection, rows


@pytest.fixture(scope="module")
def data_dir(data_dir):
    return str(Path(data_dir).with_name("sf0.001"))


@pytest.fixture(scope="module")
def table(data_dir):
    connection = create_duckdb_connection(data_dir)
    return lambda statement: connection.sql(
        f"WITH {STORED_GRAPH} {statement}"
    ).fetchall()


@pytest.fixture(scope="module")
def truth(table):
    return AllPairsShortestPaths(
        [vertex for (vertex,) in table("SELECT page_id FROM pages")],
        table("FROM links"),
    )


def test_entry_page_betweenness_matches_brute_force(spark, data_dir, table, truth):
    sources = [
        vertex for (vertex,) in table(f"SELECT page_id FROM {select_most_viewed(100)}")
    ]
    assert_rows_equal(
        rows(network.entry_page_betweenness(spark, data_dir)),
        truth.betweenness(sources).items(),
    )


def test_community_centrality_matches_brute_force(spark, data_dir, table):
    links, expected = table("FROM links"), []
    communities_sql = "SELECT louvain_community, list(page_id) FROM pages WHERE louvain_community IS NOT NULL GROUP BY 1"
    for community, members in table(communities_sql):
        community_paths = AllPairsShortestPaths(members, links)
        betweenness, closeness = (
            community_paths.betweenness(),
            community_paths.closeness("in"),
        )
        expected += [
            (vertex, community, betweenness[vertex], closeness[vertex][1])
            for vertex in members
        ]
    assert_rows_equal(rows(network.community_centrality(spark, data_dir)), expected)


def test_betweenness_estimate_is_within_tolerance(spark, data_dir, truth):
    exact = truth.betweenness()
    estimates = dict(rows(network.betweenness_estimate(spark, data_dir)))
    assert estimates == pytest.approx(exact, abs=0.02 * len(exact) ** 2)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(estimates[vertex] == 0 for vertex, score in exact.items() if score == 0)
    assert set(sorted(exact, key=exact.get)[-5:]) <= set(
        sorted(estimates, key=estimates.get)[-20:]
    )


def test_closeness_estimate_is_within_tolerance(spark, data_dir, truth):
    estimates = dict(rows(network.closeness_estimate(spark, data_dir)))
    pairs = [
        (exact, estimates[vertex])
        for vertex, (_, exact) in truth.closeness("in").items()
    ]
    assert all(
        0 <= estimate <= 1 and (estimate == 0) == (exact == 0)
        for exact, estimate in pairs
    )
    assert (
        np.mean(
            [abs(estimate - exact) <= 0.1 * exact for exact, estimate in pairs if exact]
        )
        >= 0.95
    )


def test_distance_profile_estimate_is_within_tolerance(spark, data_dir, truth):
    profile = sorted(network.distance_profile_estimate(spark, data_dir).collect())
    assert [(row.hops, row.n_pages) for row in profile] == [
        (hops, len(truth.ids)) for hops in range(1, 31)
    ]
    estimates = [row.n_pairs_estimate for row in profile]
    assert (
        estimates
        == sorted(estimates)
        == pytest.approx([truth.n_pairs_within(h) for h in range(1, 31)], rel=0.1)
    )
