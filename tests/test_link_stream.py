"""Tests for streaming degree counts when the pages table is too large to broadcast. The links are synthetic."""

import datetime

import pytest

from tallygraph.schemas import TIMESTAMPED_LINKS_SCHEMA
from tallygraph.session import settings, create_small_df
from tallygraph.sources.tables import read_table_stream
from tallygraph.streaming import links
from tallygraph.streaming.runner import Schedule, run_stream
from tests.helpers import (
    START_TIME,
    assert_rows_equal,
    write_stream_file,
    rows,
    collect_task_metrics,
)


@pytest.fixture(autouse=True)
def _no_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def make_link_stream(spark, folder, *batches):
    for batch in batches:
        write_stream_file(folder, batch, TIMESTAMPED_LINKS_SCHEMA)
    return read_table_stream(
        spark, str(folder), TIMESTAMPED_LINKS_SCHEMA, files_per_trigger=1
    )


def test_non_hub_pages_are_not_replicated(spark, tmp_path):
    stream_df = make_link_stream(
        spark, tmp_path / "links", [(x, 0, START_TIME) for x in range(1000)]
    )
    output = str(tmp_path / "out")
    pages_df = spark.range(20_000)
    [n_shuffled] = collect_task_metrics(
        spark,
        lambda: links.compute_link_degrees(stream_df, pages_df, output),
        "shuffleReadRecords",
    )
    assert 20_000 <= n_shuffled < 3 * 20_000
    assert_rows_equal(
        rows(links.degree_table(spark, output).read()),
        [(x, 0 if x else 1000, 1, START_TIME) for x in range(1000)],
    )


def test_hot_key_later_in_backlog_is_spread_across_partitions_after_restart(
    spark, tmp_path
):
    batches = [(x, x + 1, START_TIME) for x in range(4000)], [
        (x, 7, START_TIME) for x in range(4000)
    ]
    stream_df = make_link_stream(spark, tmp_path / "links", *batches)
    output = str(tmp_path / "out")
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.append(
            batch_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .toPandas()["count"]
        )

    # Spark disables adaptive query execution for stateful streams, which include the degree stream.
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        for schedule in (Schedule(single_trigger=True), Schedule()):
            run_stream(
                links._filter_links_by_vertices(
                    stream_df, spark.range(5000), output, schedule
                ),
                output,
                record_partition_sizes,
                schedule,
            )
    assert [sizes.sum() for sizes in partition_sizes] == [
        4000,
        4000,
    ] and partition_sizes[1].max() < 4000 / 3


def test_nulls_duplicates_and_empty_files_do_not_affect_degrees_across_restart(
    spark, tmp_path
):
    vertices_df = create_small_df(spark, zip([1, 2, 2, 3, None]), "id bigint")
    next_day = START_TIME + datetime.timedelta(days=1)
    duplicate_links = [
        (1, 2, START_TIME),
        (9, 2, next_day),
        (None, 2, next_day),
        (1, None, next_day),
    ] * 500
    stream_df = make_link_stream(
        spark,
        tmp_path / "links",
        duplicate_links,
        [],
        [(1, 2, None), (3, 3, None), (None, None, None)],
    )
    initial_degrees = rows(
        links.compute_link_degrees(
            stream_df, vertices_df, str(tmp_path / "out"), Schedule(single_trigger=True)
        )
    )
    assert initial_degrees == [(1, 0, 1, START_TIME), (2, 1, 0, START_TIME)]
    assert rows(
        links.compute_link_degrees(stream_df, vertices_df, str(tmp_path / "out"))
    ) == [*initial_degrees, (3, 1, 1, None)]
