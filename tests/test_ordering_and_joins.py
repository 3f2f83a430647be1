"""Test row indexes, running aggregates and joins across multiple range partitions, with auto-broadcast disabled."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallygraph.operators.encoding import CategoryDictionary
from tallygraph.operators.joins import find_hot_keys, lookup_join
from tallygraph.operators.ordering import (
    take_first_n,
    add_row_index_and_count,
    add_group_row_index,
    positional_join,
    add_preceding_aggregates,
    top_n_per_group,
)
from tallygraph.session import settings, create_small_df
from tests.helpers import assert_rows_equal, get_physical_plan, rows

_RNG = random.Random(3)
# Skew the data so that one group spans several range partitions.
EVENTS = [
    (_RNG.choice([None, 1, 2, 2, 2, 2, 3]), 3 * n - 90, _RNG.choice([None, *range(50)]))
    for n in range(300)
]


@pytest.fixture(autouse=True)
def _as_if_large(spark):
    large_data_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture
def events(spark):
    return create_small_df(
        spark,
        random.Random(1).sample(EVENTS, len(EVENTS)),
        "grp int, at bigint, amount int",
    )


def test_row_index_is_contiguous(events):
    indexed_df, n_rows = add_row_index_and_count(events, [F.desc("at")])
    assert n_rows == 300
    assert_rows_equal(
        rows(indexed_df, "at", "ordinal"),
        [(ts, 299 - n) for n, (_, ts, _) in enumerate(EVENTS)],
    )


def test_row_indexing_handles_empty_input(events):
    indexed_df, n_rows = add_row_index_and_count(events.limit(0), ["at"])
    assert (
        indexed_df.count(),
        n_rows,
        take_first_n(events.limit(0), 3, ["at"]).count(),
    ) == (0, 0, 0)


def test_preceding_aggregates_span_partitions_within_group(events):
    aggregates_df = add_preceding_aggregates(
        events,
        ["at"],
        ["grp"],
        sums={"sum": F.col("amount")},
        maxima={"most": F.col("amount")},
    )
    expected = []
    for group, ts, _ in EVENTS:
        preceding_amounts = [
            amount
            for g, t, amount in EVENTS
            if g == group and t < ts and amount is not None
        ]
        expected.append(
            (ts, sum(preceding_amounts), max(preceding_amounts, default=None))
        )
    assert_rows_equal(rows(aggregates_df, "at", "sum", "most"), expected)


def test_row_index_resets_per_group(events):
    expected = [
        (ts, sum(g == group and t < ts for g, t, _ in EVENTS))
        for group, ts, _ in EVENTS
    ]
    assert_rows_equal(
        rows(add_group_row_index(events, ["grp"], ["at"]), "at", "position"), expected
    )


@pytest.mark.parametrize("n", [0, 7, 120, 1000])
def test_take_first_n_is_independent_of_input_order(events, n):
    expected = sorted((group or 0, ts) for group, ts, _ in EVENTS)[:n]
    assert_rows_equal(
        rows(take_first_n(events, n, ["grp", "at"]), "ordinal", "at"),
        enumerate(ts for _, ts in expected),
    )


def test_top_n_per_group_applies_limit_before_shuffle(events):
    top_df = top_n_per_group(events.repartition(3), ["grp"], [F.desc("at")], 2)
    times_by_group = {
        group: sorted((ts for g, ts, _ in EVENTS if g == group), reverse=True)
        for group in (None, 1, 2, 3)
    }
    assert_rows_equal(
        rows(top_df, "grp", "place", "at"),
        [
            (g, rank, times[rank - 1])
            for g, times in times_by_group.items()
            for rank in (1, 2)
        ],
    )
    assert "Partial" in next(
        line
        for line in reversed(get_physical_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_positional_join_is_independent_of_partitioning(spark):
    left_df = spark.range(0, 60, 2, numPartitions=7)
    right_df = spark.range(30, numPartitions=2).select((-F.col("id")).alias("other"))
    assert_rows_equal(
        rows(positional_join(left_df, right_df, ["id"], ["other"]), "id", "other"),
        zip(range(0, 60, 2), itertools.count(-29)),
    )
    with pytest.raises(ValueError, match="30 rows with 29"):
        positional_join(left_df, right_df.filter("other < 0"), ["id"], ["other"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 5).when(
        F.col("id") % 7 != 0, F.col("id") % 900
    )
    facts_df = spark.range(6000, numPartitions=6).select("id", join_key.alias("key"))
    lookup_df = spark.range(0, 800).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    assert 5 in find_hot_keys(facts_df, ["key"])["key"]
    assert rows(lookup_join(facts_df, lookup_df, "key", how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark):
    facts_df = spark.range(6000, numPartitions=8).selectExpr("IF(id > 9, 5, id) AS key")
    joined_df = lookup_join(facts_df, spark.range(10).toDF("key"), "key", "inner")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 5000
    )


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    """Key 5 has 0.15% of the rows, three times the average partition size with 2,000 partitions."""
    facts_df = spark.range(400_000, numPartitions=4).selectExpr(
        "IF(id % 2000 < 3, 5, id + 10) AS key"
    )
    assert find_hot_keys(facts_df, ["key"]) == {"key": {}}
    with settings(spark, {"spark.sql.shuffle.partitions": 2000}):
        assert find_hot_keys(facts_df, ["key"]) == {"key": {5: 16}}


def test_skewed_unseen_category_is_spread_across_partitions(spark):
    dictionary = CategoryDictionary.fit(
        spark.range(400).selectExpr("string(id) AS kind")
    )
    incoming_df = spark.range(8000, numPartitions=16).selectExpr(
        "IF(id < 400, string(id), 'unseen') AS kind"
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": "false"},
    ):
        encoded_df = dictionary.encode(incoming_df, ["kind"])
        assert rows(encoded_df.filter("kind = 400").groupBy().count()) == [(7600,)]
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows(
                encoded_df.select(F.spark_partition_id(), "kind")
            )
        )
    assert max(partition_sizes.values()) < 3000
