"""Test the pivot index against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallygraph.llm import embeddings, queries
from tallygraph.llm.embeddings import (
    PivotIndex,
    measure_recall,
    find_near_duplicate_vectors,
    nearest_pivots,
)
from tallygraph.session import settings, create_small_df
from tallygraph.storage import stage
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import LARGE_DATA_SETTINGS
from tests.llm.test_simhash import reference_connected_components


def make_embeddings_df(spark, matrix):
    return create_small_df(
        spark,
        enumerate(matrix.astype(np.float32).tolist()),
        "vec_id bigint, embedding array<float>",
    )


def brute_force_adjacency(matrix):
    unit_vectors = matrix.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def rotate_vectors(vectors, cosine, rng):
    """Normalise each vector and rotate it in a random direction to the given cosine similarity with the original."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_pivots_are_sorted_nearest_first():
    pivots = np.array([[1, 0], [0, 1], [-1, 0], [0, -1]], np.float32)
    assert nearest_pivots(
        pa.array([[1.0, 2.0], [-3.0, -1.0]]), pivots, 3
    ).to_pylist() == [[1, 0, 2], [2, 3, 1]]


def test_tiling_counts_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((200, 3))
    matrix = np.vstack([matrix, matrix[:1].repeat(50, axis=0), 2 * matrix[1:5]])
    adjacency = brute_force_adjacency(matrix)
    component_ids = reference_connected_components(
        range(len(matrix)), list(zip(*np.nonzero(adjacency)))
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, matrix), index=PivotIndex(nearest=20)
    )
    assert sorted(rows(result)) == expected


@pytest.mark.parametrize("spread", [0.0, 0.75, 0.9])
def test_recall_at_similarity_threshold(spark, spread):
    rng = np.random.default_rng(1)
    base_vectors = rotate_vectors(np.ones((1500, 64)), spread, rng)
    matrix = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors, 0.951, rng),
            rotate_vectors(base_vectors[:300], 0.949, rng),
        ]
    )
    vectors = make_embeddings_df(spark, matrix)
    expected_degrees = brute_force_adjacency(matrix).sum(axis=1)
    result = find_near_duplicate_vectors(vectors)
    degrees = np.array(
        [n_links for _, n_links in sorted(rows(result, "vec_id", "n_links"))]
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.9 * expected_degrees.sum()
    assert measure_recall(vectors, result, n_queries=len(matrix)) == pytest.approx(
        degrees.sum() / expected_degrees.sum()
    )


@pytest.mark.parametrize("tile_rows", [1024, 12])
def test_fetches_only_candidate_vectors_regardless_of_tile_size(
    spark, monkeypatch, tile_rows
):
    def stage_spy(df, name):
        staged[name] = stage(df, name)
        return staged[name]

    staged, rng = {}, np.random.default_rng(2)
    monkeypatch.setattr(embeddings, "stage", stage_spy)
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    base_vectors = rng.standard_normal((1000, 64))
    result = find_near_duplicate_vectors(
        make_embeddings_df(
            spark,
            np.vstack([base_vectors, rotate_vectors(base_vectors[:30], 0.99, rng)]),
        )
    )
    assert sorted(rows(result.filter("NOT kept"), "vec_id", "component_id")) == [
        (1000 + n, n) for n in range(30)
    ]
    assert 60 <= staged["vector-candidates"].count() <= 66


def test_bit_signature_false_negative_rate_at_threshold_matches_config():
    rng = np.random.default_rng(3)
    index = PivotIndex(order_misses=0.01)
    base_vectors = rng.standard_normal((5000, 64))
    pivot_pairs = embeddings._random_unit_vectors(1, 2, 128, 64)
    batches = (
        pa.array(matrix.tolist())
        for matrix in (base_vectors, rotate_vectors(base_vectors, 0.95, rng))
    )
    signatures = [
        map(
            int.from_bytes,
            embeddings.compute_bit_signatures(batch, pivot_pairs).to_pylist(),
        )
        for batch in batches
    ]
    hamming_distances = np.array(
        [(left ^ right).bit_count() for left, right in zip(*signatures)]
    )
    standard_error = math.sqrt(0.01 / len(hamming_distances))
    assert (hamming_distances > index.max_swaps(0.95)).mean() == pytest.approx(
        0.01, abs=2 * standard_error
    )
    assert (index.max_swaps(1), index.max_swaps(-1)) == (0, 128)


def test_embedding_groups_query_groups_vectors_from_data_dir(spark, tmp_path):
    matrix = np.array([[1, 0, 0], [0, 1, 0], [1, 0.1, 0], [1, 0, 0]])
    make_embeddings_df(spark, matrix).selectExpr("*", "vec_id AS label").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = queries.embedding_groups(spark, str(tmp_path))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_rows_equal(
        rows(result),
        [(0, 2, 0, True), (1, 0, 1, True), (2, 2, 0, False), (3, 2, 0, False)],
    )


def test_duplicate_vectors_do_not_cause_partition_skew(spark):
    matrix = np.random.default_rng(4).standard_normal((3000, 64))
    matrix[::3] = matrix[0]
    with settings(spark, LARGE_DATA_SETTINGS):
        result = find_near_duplicate_vectors(
            make_embeddings_df(spark, matrix).repartition(8)
        )
        result_rows = rows(
            result.selectExpr("component_id", "n_links", "spark_partition_id()")
        )
    partition_sizes = Counter(
        partition_id
        for component, n_links, partition_id in result_rows
        if (component, n_links) == (0, 999)
    )
    assert partition_sizes.total() == 1000 and max(partition_sizes.values()) <= 500


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (12, [1e-300, 1.1e-300]),
        (13, [-1.0, -1.0]),
    ]
    mixed_dimension_rows = [(20, [1.0, 1.0, 0.0]), (21, [1.0, 1.0, 0.1]), (22, [1.0])]
    schema = "vec_id bigint, embedding array<double>"
    vectors = create_small_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, *mixed_dimension_rows], schema
    )
    vectors = vectors.selectExpr("*", "1 AS kept", "2 AS node", "3 AS vector")
    expected = [(n, 0, n, True) for n in [*range(8), 13, 22]] + [(10, 3, 10, True)] * 2
    expected += [
        (None, 3, 10, False),
        (12, 3, 10, False),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert_rows_equal(rows(find_near_duplicate_vectors(vectors)), expected)
    assert rows(find_near_duplicate_vectors(vectors.limit(0))) == []
