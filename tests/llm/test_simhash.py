"""Tests for SimHash fingerprints, multi-index search and near-duplicate grouping against brute-force references."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallygraph.llm import simhash
from tallygraph.llm.components import find_component_roots, compute_spanning_links
from tallygraph.llm.hamming import build_segments
from tallygraph.session import settings, create_small_df
from tallygraph.storage import stage
from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import LARGE_DATA_SETTINGS, EDGE_CASE_TEXTS, documents, prose


def reference_simhash(text: str | None, width: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_pairs_within_hamming_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_fingerprints_match_reference():
    texts = [
        "",
        " ",
        " A  b\tC\n",
        "a b c",
        "É é",
        "x ",
        " y",
        " ",
        "a b a b a b a b",
        *map(prose, range(20)),
    ]
    assert simhash.fingerprints(pa.array(texts), 4).to_pylist() == [
        reference_simhash(text) for text in texts
    ]
    assert simhash.fingerprints(pa.array(texts)[3:], 1).to_pylist() == [
        reference_simhash(t, 1) for t in texts[3:]
    ]


@pytest.mark.parametrize(
    ("radius", "count"), [(0, 2), (4, 2), (4, 3), (4, 5), (4, 6), (15, 8)]
)
def test_fingerprints_within_radius_share_a_segment_hamming_ball(radius, count):
    segments = build_segments(radius, count)
    rng = random.Random(1)
    for _ in range(500):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(
            diff_mask >> segment.shift & segment.mask in segment.flips
            for segment in segments
        )


def test_spanning_links_reduce_dense_component_to_star_graph():
    left, right = np.array(
        [*itertools.combinations(range(5, 60), 2), (90, 70), (80, 90)]
    ).T
    expected = {**dict.fromkeys(range(6, 60), 5), 80: 70, 90: 70}
    assert dict(zip(*compute_spanning_links(left, right))) == expected


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_of_path_and_star_graphs(spark, broadcast_limit):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (-5, 500),
        (500, -5),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = rows(find_component_roots(edges_df))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(actual) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize(("n_segments", "tile_rows"), [(2, 1024), (3, 7), (5, 7)])
def test_multi_index_search_matches_all_pairs_components(
    spark, monkeypatch, n_segments, tile_rows
):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    centres = centres * 5 + centres[:1] * 200
    noisy = (
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for centre in centres
    )
    fingerprints = sorted({value - (value >> 63 << 64) for value in noisy})
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = rows(
        simhash.link_similar_fingerprints(
            fingerprints_df, len(fingerprints), 4, n_segments
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_hamming_radius(fingerprints, 4)
    )


def test_groups_exact_duplicates_near_duplicates_and_edge_cases(spark):
    long_text = prose(0, 1500)
    texts = [
        long_text,
        long_text.upper().replace("É", "é"),
        long_text + " one more",
        *map(prose, range(1, 9)),
        prose(1),
        *EDGE_CASE_TEXTS,
    ]
    records = [*enumerate(texts), (4, prose(2)), (None, prose(3)), (None, prose(99))]
    actual = rows(
        simhash.find_near_duplicate_groups(
            documents(spark, records, ["fingerprint", "root", "id"])
        )
    )
    fingerprints = [reference_simhash(text) for _, text in records]
    roots = reference_connected_components(
        fingerprints, find_pairs_within_hamming_radius(set(fingerprints), 4)
    )
    doc_roots = [
        (doc_id, roots[fp])
        for (doc_id, _), fp in zip(records, fingerprints)
        if doc_id is not None
    ]
    ids_by_root = {
        root: [doc_id for doc_id, doc_root in doc_roots if doc_root == root]
        for root in fingerprints
    }
    expected = [
        (doc_id, fp, min(ids_by_root[roots[fp]], default=None))
        for (doc_id, _), fp in zip(records, fingerprints)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [component for doc_id, _, component in actual if doc_id in (0, 1, 2)] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_one_row_per_group(spark, broadcast_limit):
    records = [
        (5, prose(1)),
        (5, prose(1)),
        (7, prose(1)),
        (5, prose(2)),
        (None, prose(2)),
        (None, prose(3)),
    ]
    docs = documents(
        spark,
        [*records, (8, None), (9, ""), *[(None, prose(4))] * 2],
        ["row", "document", "a.b"],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduplicated_df = simhash.remove_near_duplicates(docs)
        actual = rows(deduplicated_df, "doc_id", "text")
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, prose(1)),
        (5, prose(2)),
        (None, prose(3)),
        (None, prose(4)),
        (8, None),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_skewed_group_is_spread_across_partitions(spark):
    docs = spark.range(0, 6000, 1, 8).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'a copy', string(id)) AS text"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        groups_df = simhash.find_near_duplicate_groups(docs).selectExpr(
            "component_id", "spark_partition_id() AS task"
        )
        rows_per_partition = Counter(
            partition_id
            for component, partition_id in rows(groups_df)
            if component == 0
        )
    assert (
        rows_per_partition.total() == 2000 and max(rows_per_partition.values()) <= 1000
    )


def test_deduplication_shuffles_texts_once(spark):
    docs = stage(documents(spark, [(1, prose(1)), (2, prose(1))]), "docs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        final_plan = get_physical_plan(simhash.remove_near_duplicates(docs)).partition(
            "== Initial Plan =="
        )[0]
    # One exchange for the documents and one for the keys of the retained rows.
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?:cast\()?row#", final_plan)) == 2
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
