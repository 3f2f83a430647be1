"""Tests for bucketed running totals and consumer groups. Failures are simulated and the credentials are fake."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph import cli
from tallygraph.schemas import MESSAGE_KEY
from tallygraph.session import create_small_df
from tallygraph.sources.topics import (
    FolderTopic,
    KafkaTopic,
    parse_client_settings,
    open_topic,
)
from tallygraph.streaming import totals
from tallygraph.streaming.groups import ConsumerGroup
from tallygraph.streaming.ingest import ingest_stream
from tallygraph.streaming.totals import RunningTotals
from tests.helpers import (
    assert_rows_equal,
    write_stream_file,
    measure_io_bytes,
    make_message,
    rows,
)

COUNTS_SCHEMA = StructType().add("name", "long").add("n", "long")
JAAS_CONFIG = 'org.apache.kafka.common.security.plain.PlainLoginModule required username="made-up" password="made=up";'


def make_counts_table(spark, path) -> RunningTotals:
    return RunningTotals(
        spark,
        str(path),
        COUNTS_SCHEMA,
        ["name"],
        lambda df: df.groupBy("name").agg(F.sum("n").alias("n")),
    )


def between(spark, low: int, high: int):
    return spark.sql(
        f"SELECT named_struct('name', {low}L) AS low, named_struct('name', {high}L) AS high"
    )


def test_totals_are_correct_across_snapshots_restarts_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(totals, "BUCKET_ROWS", 20)
    rng = random.Random(1)
    expected = Counter()
    table = make_counts_table(spark, tmp_path)
    for epoch, names in enumerate(
        [
            range(0, 200, 2),
            [None, 7, 198, 500],
            [],
            rng.sample(range(200), 30),
            [None, 0],
        ]
    ):
        table = make_counts_table(spark, tmp_path) if epoch == 1 else table
        before_df = table.read()
        expected_before = list(expected.items())
        for _ in range(2 if epoch == 3 else 1):
            table.update(
                create_small_df(spark, [(name, 1) for name in names], COUNTS_SCHEMA),
                epoch,
            )
        expected.update(names)
        assert_rows_equal(rows(before_df), expected_before)
    assert_rows_equal(rows(make_counts_table(spark, tmp_path).read()), expected.items())
    pruned_df = table.read(ranges=between(spark, 90, 110))
    assert_rows_equal(
        rows(pruned_df.filter("name BETWEEN 90 AND 110")),
        [(n, expected[n]) for n in range(90, 111) if n in expected],
    )
    assert pruned_df.count() < len(expected) / 2
    assert table.snapshots.epochs() == [0, 3, 4]


def test_epoch_io_does_not_grow_with_state_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(totals, "BUCKET_ROWS", 10_000)

    def measure_epoch_io(n_keys: int) -> tuple[int, int]:
        table = make_counts_table(spark, tmp_path / str(n_keys))
        table.update(
            spark.range(-n_keys, 0).selectExpr(
                "id AS name", "shiftright(xxhash64(id), 8) AS n"
            ),
            0,
        )

        def run_epoch():
            assert (
                table.read(1, between(spark, -5, 100)).filter("name >= -5").count() == 5
            )
            table.update(
                create_small_df(
                    spark,
                    [(name, 1) for name in (-25_000, *range(-5, 100))],
                    COUNTS_SCHEMA,
                ),
                1,
            )

        return measure_io_bytes(spark, run_epoch)

    small_io = measure_epoch_io(30_000)
    large_io = measure_epoch_io(600_000)
    state_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "600000" / "buckets").rglob("*.parquet")
    )
    assert (
        large_io[0] < 1.3 * small_io[0]
        and large_io[1] < 1.3 * small_io[1]
        and max(large_io) < state_bytes / 4
    )


def test_redelivered_messages_are_deduplicated_across_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(totals, "BUCKET_ROWS", 8)
    first_keys = [
        (partition, 100 * step) for partition in range(3) for step in range(20)
    ]
    second_keys = [
        (0, 0),
        (0, 1),
        (1, 900),
        (1, 1000),
        (1, 1001),
        (2, 1900),
        (2, 2000),
        (3, 0),
    ]
    for keys in (first_keys, second_keys):
        write_stream_file(
            tmp_path / "topic", [make_message(*key, "text") for key in keys]
        )
    ingested_df = ingest_stream(
        FolderTopic(str(tmp_path / "topic"), files_per_trigger=1).stream(spark),
        str(tmp_path / "out"),
    )
    assert_rows_equal(rows(ingested_df, *MESSAGE_KEY), {*first_keys, *second_keys})


def test_consumer_groups_keep_independent_offsets_across_a_crash(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(batch_df, epoch):
        original_write(batch_df, epoch)
        if epoch == 1:
            raise OSError("made-up failure")

    topic = FolderTopic(str(tmp_path / "topic"), files_per_trigger=1)
    output = str(tmp_path / "out")
    write_stream_file(
        tmp_path / "topic",
        [make_message(0, 1, "ab"), make_message(0, 1, "ab"), make_message(1, 7, None)],
    )
    write_stream_file(
        tmp_path / "topic", [make_message(0, 1, "ab"), make_message(0, 4, "c")]
    )
    failing_group = ConsumerGroup(spark, output, "first")
    original_write = failing_group.messages.write
    monkeypatch.setattr(failing_group.messages, "write", write_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        failing_group.consume(topic)
    resumed = ConsumerGroup(spark, output, "first").consume(topic)
    assert rows(ConsumerGroup(spark, output, "first").consume(topic).taken) == []

    write_stream_file(
        tmp_path / "topic", [make_message(0, 2, "late"), make_message(2, 0, "new")]
    )
    cli.main(
        ["consume", "--topic", topic.path, "--group", "second", "--output", output]
    )
    assert rows(resumed.report(topic.read(spark))) == [
        (0, "first", 2, 5, 1, 4, 1),
        (1, "first", 1, 0, 7, 7, 0),
        (2, "first", 0, 0, None, None, 1),
    ]
    assert [
        ConsumerGroup(spark, output, name).messages.read().count()
        for name in ("first", "second")
    ] == [3, 5]
    with pytest.raises(ValueError, match="name consists of"):
        ConsumerGroup(spark, output, "../first")


def test_group_id_and_client_settings_are_passed_to_kafka_source(
    spark, tmp_path, monkeypatch
):
    def raise_with_options(topic, _):
        raise ConnectionError(topic.source_options())

    monkeypatch.setattr(KafkaTopic, "stream", raise_with_options)
    (tmp_path / "client.properties").write_text(
        f"# login\n\nsasl.jaas.config = {JAAS_CONFIG}\nsecurity.protocol=SSL\n"
    )
    client_args = [
        "--client-file",
        str(tmp_path / "client.properties"),
        "--client",
        "security.protocol=SASL_SSL",
    ]
    io_args = [
        "--topic",
        "kafka://one:9093/census",
        "--per-trigger",
        "900",
        "--output",
        str(tmp_path),
    ]
    with pytest.raises(ConnectionError) as exc_info:
        cli.main(["consume", "--group", "audit", *io_args, *client_args])
    assert exc_info.value.args[0] == {
        "kafka.bootstrap.servers": "one:9093",
        "kafka.group.id": "audit",
        "kafka.sasl.jaas.config": JAAS_CONFIG,
        "kafka.security.protocol": "SASL_SSL",
        "maxOffsetsPerTrigger": "900",
        "startingOffsets": "earliest",
        "subscribe": "census",
    }


def test_credentials_are_passed_to_kafka_sink_and_hidden_from_repr():
    topic = open_topic(
        "kafka://one:9093",
        client={"sasl.jaas.config": JAAS_CONFIG, "auto.offset.reset": "latest"},
    )
    connection_options = {
        "kafka.bootstrap.servers": "one:9093",
        "kafka.sasl.jaas.config": JAAS_CONFIG,
    }
    assert topic.sink_options() == {
        **connection_options,
        "kafka.acks": "all",
        "topic": "test",
    }
    assert topic.source_options()[
        "startingOffsets"
    ] == "latest" and "password" not in repr(topic)
    with pytest.raises(ValueError, match="name=value"):
        parse_client_settings(["no sign"])
