"""Tests for source mixing: target sizes, sampling and block tokens. All texts are synthetic."""

import itertools
import random
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallygraph.llm import mixing
from tallygraph.llm.mixing import (
    Corpus,
    MixConfig,
    SlotSampler,
    mix_sources,
    compute_target_sizes,
)
from tallygraph.llm.queries import source_mix
from tallygraph.session import settings, create_small_df
from tests.helpers import assert_rows_equal, capture_executed_plans, rows
from tests.llm.corpus import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SMALL_RECIPE = MixConfig(scale=1.5, max_passes=2, block_length=8, shard_blocks=5)
WEIGHTS = {"web": 1, "books": 1, "code": 5, None: 0.2}


def allocate_with_caps(
    sizes: list[int], weights: list[float], scale: float, max_passes: int
) -> list[Fraction]:
    """Allocate tokens by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            idx: Fraction(weight)
            for idx, weight in enumerate(weights)
            if weight and idx not in capped
        }
        remaining = Fraction(scale) * sum(sizes) - sum(capped.values())
        shares = {
            idx: remaining * weight / sum(uncapped.values())
            for idx, weight in uncapped.items()
        }
        over_cap = {
            idx: max_passes * sizes[idx]
            for idx in uncapped
            if shares[idx] > max_passes * sizes[idx]
        }
        if not over_cap:
            return [(shares | capped).get(idx, 0) for idx in range(len(sizes))]
        capped |= over_cap


def assert_follows_targets(result: list, records: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, source, text in records
    ]
    names = sorted(
        {source for _, source, _ in records},
        key=lambda source: (source is None, source),
    )
    sizes = {
        name: sum(size for _, source, size in doc_sizes if source == name)
        for name in names
    }
    weights = list(itertools.islice(itertools.cycle([3, 1, 2]), len(names)))
    targets = dict(
        zip(names, allocate_with_caps(list(sizes.values()), weights, 1.5, 2))
    )
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, source, size in doc_sizes
    ]
    assert_rows_equal([row[:4] for row in result], expected)
    assert all(
        sum(row.taken for row in result if row.source == name) == round(targets[name])
        for name in names
    )
    assert all(0 <= row.taken <= 2 * row.size for row in result)


@pytest.fixture(scope="module")
def named_words() -> list[tuple]:
    """Return documents in which each word encodes its document ID and position."""
    rng = random.Random(3)
    sources = rng.choices(
        ["web", "books", "code", None, "spam"], [10, 4, 1, 2, 1], k=150
    )
    texts = [
        " ".join(f"{doc_id}:{pos}" for pos in range(rng.choice([0, 1, 8, 13, 90])))
        for doc_id in range(150)
    ]
    return list(zip(range(150), sources, texts))


def test_target_sizes_match_iterative_capped_allocation():
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randint(0, 7)
        config = MixConfig(rng.choice([0, 0.3, 1.5, 2, 5]), rng.randint(1, 3))
        sizes = rng.choices([0, 1, 10, 10, 77, 5000], k=n)
        weights = rng.choices([0, 0.5, 1, 2, 3], k=n)
        assert compute_target_sizes(sizes, weights, config) == allocate_with_caps(
            sizes, weights, config.scale, config.max_passes
        )


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    sizes = [4_000_003, 1_000_000, 77]
    targets = [Fraction(1_500_001), Fraction(500_000), Fraction(154)]
    sampler = SlotSampler(sizes, targets, MixConfig(block_length=10, shard_blocks=200))
    shards = [
        shard
        for shard_group in range(sampler.n_stretches)
        for shard in sampler.shards(shard_group)
    ]
    slots = pa.Table.from_batches(shards).to_pandas()
    assert slots.groupby("source_no")["block_size"].sum().tolist() == targets
    assert not slots.duplicated(["shard", "slot"]).any()
    assert not slots.duplicated(["source_no", "pass_no", "block"]).any()
    n_slots = slots.groupby("shard").size()
    source_slots = slots[slots["source_no"] == 1]
    assert (
        n_slots.index.tolist() == list(range(len(shards)))
        and 190 <= n_slots.min() <= n_slots.max() <= 200
    )
    assert source_slots.groupby("shard").size().var() == pytest.approx(
        n_slots.mean() * 0.25 * 0.75, rel=0.25
    )
    assert abs(np.corrcoef(source_slots["shard"], source_slots["block"])[0, 1]) < 0.02


def test_block_tokens_match_spans_and_meet_targets(spark, named_words, tmp_path):
    corpus = Corpus.of(create_small_df(spark, named_words, DOCS_SCHEMA))
    blocks = mix_sources(corpus, WEIGHTS, SMALL_RECIPE).write(str(tmp_path)).collect()
    for block in blocks:
        assert block.tokens.split() == [
            f"{doc_id}:{start + i}"
            for doc_id, start, n in block.spans
            for i in range(n)
        ]
    weights = [WEIGHTS.get(source, 0) for source in corpus.sources]
    for source, target in zip(
        corpus.sources,
        allocate_with_caps(list(corpus.sources.values()), weights, 1.5, 2),
    ):
        source_blocks = [
            block.tokens.split() for block in blocks if block.source == source
        ]
        word_counts = Counter(itertools.chain(*source_blocks))
        counts = [
            word_counts[word]
            for _, name, text in named_words
            if name == source
            for word in text.split()
        ]
        assert word_counts.total() == sum(counts) == round(target)
        assert max(counts) <= min(min(counts) + 1, 2)
        assert (
            sum(len(words) != SMALL_RECIPE.block_length for words in source_blocks) <= 2
        )
    for shard_dir in tmp_path.glob("shard=*"):
        (file,) = shard_dir.glob("*.parquet")
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_mix_depends_only_on_distinct_rows_and_seed(spark, named_words):
    def run_mix(
        records: list[tuple], n_partitions: int, config: MixConfig
    ) -> list[tuple]:
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": n_partitions,
                "spark.sql.adaptive.enabled": False,
            },
        ):
            corpus = Corpus.of(
                create_small_df(spark, records, DOCS_SCHEMA).repartition(n_partitions)
            )
            return rows(mix_sources(corpus, WEIGHTS, config).blocks())

    baseline = run_mix(named_words, 1, SMALL_RECIPE)
    assert baseline == run_mix(named_words[::-1] + named_words[:9], 7, SMALL_RECIPE)
    assert baseline != run_mix(named_words, 1, replace(SMALL_RECIPE, seed=2))


def test_span_join_shuffles_tokens_once(spark, named_words):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        mixture = mix_sources(
            Corpus.of(create_small_df(spark, named_words, DOCS_SCHEMA)),
            WEIGHTS,
            SMALL_RECIPE,
        )
        (plan,) = capture_executed_plans(spark, mixture.documents().collect)
    assert len(re.findall(r"\) Exchange\nInput .*(?:valueSet|[ \[]tokens)#", plan)) == 1


def test_token_ids_are_mixed_as_arrays(spark):
    records = [
        ("a", 1, list(range(20))),
        ("b", 1, None),
        ("c", 2, list(range(20, 25))),
        ("d", 2, []),
    ]
    corpus = Corpus.of(
        create_small_df(spark, records, "doc string, size int, ids array<int>"),
        "doc",
        "size",
        "ids",
    )
    blocks = (
        mix_sources(corpus, {"1": 1, "2": 1}, replace(SMALL_RECIPE, scale=9))
        .blocks()
        .collect()
    )
    assert sorted(
        token for block in blocks if block.pass_no == 1 for token in block.tokens
    ) == list(range(25))
    assert sorted(len(block.tokens) for block in blocks) == [4, 4, 5, 5, 8, 8, 8, 8]


@pytest.mark.parametrize("n_rows", [0, 2, 24])
def test_source_mix_meets_targets_on_edge_cases(spark, tmp_path, n_rows):
    sources = itertools.cycle(["b", None, "", "～", "😀", "B", "a"])
    records = list(zip(range(n_rows), sources, itertools.cycle(EDGE_CASE_TEXTS)))
    records += [
        (None, "a", "no key"),
        (4, "😀", "another text"),
        (30, "a", "long " * 400_000),
    ] * (n_rows > 2)
    docs = create_small_df(spark, records + records[-5:], DOCS_SCHEMA).selectExpr(
        "*", "1 AS size", "2 AS doc", "3 AS tokens"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_follows_targets(source_mix(spark, str(tmp_path)).collect(), records)


def test_rejects_too_many_sources_and_negative_weights(spark, named_words, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        compute_target_sizes([1], [-1], MixConfig())
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="at most 4 sources"):
        Corpus.of(create_small_df(spark, named_words, DOCS_SCHEMA))


def test_source_mix_meets_targets_on_sample_data(spark, data_dir, sql):
    records = sql.sql("SELECT doc_id, source, text FROM documents").fetchall()
    assert_follows_targets(source_mix(spark, data_dir).collect(), records)
