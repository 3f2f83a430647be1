"""Test bitmap sketch propagation, where graph partitions exchange only newly set bits."""

import pytest

from tallygraph.graph import reach, traversal
from tests.helpers import measure_io_bytes, make_graph, rows
from tests.test_dependencies import generate_links_with_hubs


def split_hubs(monkeypatch) -> None:
    monkeypatch.setattr(traversal, "MAX_LIST_LENGTH", 40)
    monkeypatch.setattr(traversal, "partitions_for", lambda *args, **kwargs: 3)


def test_pair_counts_write_less_than_full_bitmaps_and_are_partition_invariant(
    spark, monkeypatch
):
    edge_set = make_graph(spark, range(3000), generate_links_with_hubs(3000)).path_edges
    pair_counts = []
    _, bytes_written = measure_io_bytes(
        spark, lambda: pair_counts.extend(reach.estimate_reachable_pairs(edge_set, 12))
    )
    assert bytes_written < 2 * 3000 * reach.PAIR_COUNT_SKETCH.n_bits / 8
    split_hubs(monkeypatch)
    assert reach.estimate_reachable_pairs(edge_set, 12) == pytest.approx(
        pair_counts, rel=1e-9
    )


def test_mean_distances_write_less_than_full_bitmaps_and_are_partition_invariant(
    spark, monkeypatch
):
    edge_set = make_graph(spark, range(3000), generate_links_with_hubs(3000)).path_edges
    mean_distances = {}
    _, bytes_written = measure_io_bytes(
        spark,
        lambda: mean_distances.update(rows(reach.estimate_mean_distances(edge_set))),
    )
    assert bytes_written < 3.5 * 3000 * reach.MEAN_DISTANCE_SKETCH.n_bits / 8
    split_hubs(monkeypatch)
    assert dict(rows(reach.estimate_mean_distances(edge_set))) == pytest.approx(
        mean_distances, rel=1e-9
    )
