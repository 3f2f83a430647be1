"""Tests for the per-task subgraph kernels and their memory-based size limits."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygraph.graph import shards
from tallygraph.graph.kernels import components_of_piece, compute_subgraph_path_sums
from tests.brute_force import AllPairsShortestPaths


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=30))
def test_subgraph_components_match_brute_force(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    actual = components_of_piece(pa.table({"src": src, "dst": dst}))
    expected = [
        row
        for row in AllPairsShortestPaths(range(16), edges).components()
        if row[2] > 1
    ]
    assert list(zip(*actual.to_pydict().values())) == expected


@pytest.mark.parametrize("n_vertices", [2_000, 50_000, 10_000_000])
def test_path_sums_stay_within_per_edge_memory_budget(n_vertices):
    src, dst = np.random.default_rng(0).integers(n_vertices, size=(2, 300_000))
    edges = pa.table({"src": src, "dst": dst, "is_source": np.arange(len(src)) < 8})
    tracemalloc.start()
    try:
        compute_subgraph_path_sums(edges, betweenness=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes + edges.nbytes <= shards.BYTES_PER_EDGE * len(edges)


def test_shard_limit_scales_with_python_memory_per_core(spark):
    def get_limit(memory, cores):
        overrides = [
            ("spark.executor.pyspark.memory", memory),
            ("spark.executor.cores", cores),
        ]
        return shards.max_shard_edges(spark.sparkContext.getConf().setAll(overrides))

    assert get_limit("0", "4") == shards.MAX_SHARD_EDGES
    assert (
        0
        < get_limit("1g", "4")
        < shards.MAX_SHARD_EDGES
        < get_limit("16g", "4")
        == get_limit("8192", "2")
    )
