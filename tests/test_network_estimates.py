"""Test the three network estimates on a graph of thousands of pages, far larger than their samples and sketches."""

import numpy as np
import pyarrow as pa
import pytest

from tallygraph.graph.kernels import compute_subgraph_path_sums
from tallygraph.plans import network
from tallygraph.plans.inputs_sql import STORED_GRAPH
from tests.helpers import rows


@pytest.fixture(scope="module")
def pages(sql):
    return [
        page
        for (page,) in sql.sql(
            f"WITH {STORED_GRAPH} SELECT page_id FROM pages"
        ).fetchall()
    ]


@pytest.fixture(scope="module")
def links(sql):
    return sorted(
        {
            (src, dst)
            for src, dst in sql.sql(f"WITH {STORED_GRAPH} FROM links").fetchall()
            if src != dst
        }
    )


@pytest.fixture(scope="module")
def n_reaching(pages, links):
    """Return an array whose row h counts, for each page, the other pages that can reach it within h hops."""
    bitsets = {page: 1 << index for index, page in enumerate(pages)}
    previous_bitsets = None
    counts = []
    while bitsets != previous_bitsets:
        counts.append([bitset.bit_count() - 1 for bitset in bitsets.values()])
        previous_bitsets = dict(bitsets)
        for src, dst in links:
            bitsets[dst] |= previous_bitsets[src]
    return np.array(counts)


def test_sampled_betweenness_approximates_exact_values(spark, data_dir, pages, links):
    src, dst = zip(*links)
    path_sums = compute_subgraph_path_sums(
        pa.table({"src": src, "dst": dst, "is_source": [True] * len(links)}),
        betweenness=True,
    )
    exact = dict.fromkeys(pages, 0.0) | dict(
        zip(path_sums["id"].to_pylist(), path_sums["betweenness"].to_pylist())
    )
    estimates = dict(rows(network.betweenness_estimate(spark, data_dir)))
    assert estimates == pytest.approx(exact, abs=0.02 * len(pages) ** 2)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(estimates[page] == 0 for page, score in exact.items() if score == 0)
    assert set(sorted(exact, key=exact.get)[-5:]) <= set(
        sorted(estimates, key=estimates.get)[-20:]
    )


def test_sketch_closeness_approximates_exact_values(spark, data_dir, pages, n_reaching):
    exact = n_reaching[-1] / np.maximum((n_reaching[-1] - n_reaching).sum(axis=0), 1)
    estimates_by_page = dict(rows(network.closeness_estimate(spark, data_dir)))
    estimates = np.array([estimates_by_page[page] for page in pages])
    assert np.array_equal(estimates == 0, exact == 0)
    assert np.mean((np.abs(estimates - exact) <= 0.1 * exact)[exact > 0]) >= 0.95


def test_sketch_distance_profile_approximates_exact_values(spark, data_dir, n_reaching):
    exact = [n_reaching[min(hops, len(n_reaching) - 1)].sum() for hops in range(1, 31)]
    profile = sorted(network.distance_profile_estimate(spark, data_dir).collect())
    assert [row.n_pairs_estimate for row in profile] == pytest.approx(exact, rel=0.1)
