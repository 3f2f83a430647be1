"""Tests that task failures and the loss of cached blocks do not change job results."""

import random

from pyspark import TaskContext
from pyspark.sql import functions as F

from tallygraph.graph import traversal
from tallygraph.graph.components import strongly_connected_components
from tallygraph.operators.ordering import add_row_index_and_count
from tallygraph.sources.topics import FolderTopic, publish_messages
from tests.brute_force import AllPairsShortestPaths
from tests.helpers import assert_rows_equal, make_graph, rows


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after yielding its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_publisher_task_writes_and_counts_each_message_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert (
        publish_messages(
            fail_first_task_attempt(spark.range(50, numPartitions=3)),
            F.col("id").cast("string"),
            topic,
        )
        == 50
    )
    messages = topic.read(spark).collect()
    assert sorted(int(row.payload) for row in messages) == list(range(50))
    assert len({(row.partition_id, row.msg_offset) for row in messages}) == 50


def test_row_indexes_are_stable_across_task_retries(spark):
    indexed_df, n_rows = add_row_index_and_count(
        fail_first_task_attempt(spark.range(0, 200, 2, numPartitions=3)), ["id"]
    )
    assert n_rows == 100
    assert_rows_equal(rows(indexed_df), [(2 * n, n) for n in range(100)])


def test_traversal_recovers_from_losing_all_cached_blocks(spark, monkeypatch):
    original_checkpoint = traversal.checkpoint_observing
    unpersisted_rdds = []

    def checkpoint_then_unpersist(*args, **aggregates):
        result = original_checkpoint(*args, **aggregates)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            unpersisted_rdds.append(rdd.unpersist(True))
        return result

    monkeypatch.setattr(traversal, "checkpoint_observing", checkpoint_then_unpersist)
    rng = random.Random(2)
    edges = [(n, (n + 1) % 12) for n in range(12)] + [
        (rng.randrange(40), rng.randrange(40)) for _ in range(30)
    ]
    components_df = strongly_connected_components(make_graph(spark, range(40), edges))
    assert_rows_equal(
        rows(components_df), AllPairsShortestPaths(range(40), edges).components()
    )
    assert unpersisted_rdds
