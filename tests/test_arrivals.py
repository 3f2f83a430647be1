"""Tests for arrival ordering with bounded triggers and its downstream jobs. Failures and bad payloads are simulated."""

import datetime
import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from tallygraph.schemas import MESSAGE_KEY
from tallygraph.sources.topics import FolderTopic
from tallygraph.streaming import live
from tallygraph.streaming.arrivals import ArrivalQueue
from tallygraph.streaming.epochs import EpochTable
from tallygraph.streaming.runner import Schedule
from tests.helpers import (
    assert_rows_equal,
    census_line,
    write_stream_file,
    make_message,
    rows,
    collect_task_metrics,
)


def sort_by_arrival(messages: list[tuple]) -> list[tuple]:
    max_timestamps, timestamped = {}, []
    for record in sorted(set(messages), key=lambda record: record[:2]):
        max_timestamps[record[0]] = max(
            max_timestamps.get(record[0], datetime.datetime.min), record[3]
        )
        timestamped.append((max_timestamps[record[0]], record))
    return [
        record
        for _, record in sorted(timestamped, key=lambda pair: (pair[0], *pair[1][:2]))
    ]


def generate_messages(n: int) -> list[tuple]:
    """Generate messages in arrival order, with skewed partitions, offset gaps, timestamp ties and late events."""
    rng = random.Random(n)
    minutes = [x // 3 - rng.choice([0, 0, 0, 30]) for x in range(n)]
    partitions = rng.choices([0, 1, 7], [6, 3, 1], k=n)
    return sort_by_arrival(
        [
            make_message(partitions[x], 5 * x - 20, census_line(x), minutes[x])
            for x in range(n)
        ]
    )


def read_topic_stream(spark, topic_dir, files_per_trigger=1):
    return FolderTopic(str(topic_dir), files_per_trigger=files_per_trigger).stream(
        spark
    )


def get_keys_in_arrival_order(queue: ArrivalQueue) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(
            rows(queue.messages(range(queue.n_numbered)), "arrival_no", *MESSAGE_KEY)
        )
    ]


MESSAGES = generate_messages(60)
FILE_LAYOUTS = {
    "backwards": [MESSAGES[40:], MESSAGES[18:45], MESSAGES[:20]],
    "interleaved": [MESSAGES[0::2], MESSAGES[1::2]],
    "by partition": [
        [record for record in MESSAGES if record[0] == partition]
        for partition in (0, 7, 1)
    ],
}


@pytest.mark.parametrize("layout", FILE_LAYOUTS)
def test_arrival_order_is_independent_of_file_order(spark, tmp_path, layout):
    for file_messages in FILE_LAYOUTS[layout]:
        write_stream_file(tmp_path / "topic", file_messages[::-1])
    queue = ArrivalQueue(
        read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 7
    )
    queue.consume()
    assert get_keys_in_arrival_order(queue) == [record[:2] for record in MESSAGES]
    assert_rows_equal(
        rows(queue.batches(range(3, 5)), *MESSAGE_KEY),
        [record[:2] for record in MESSAGES[14:28]],
    )


def test_assigns_sequence_number_once_no_unread_message_can_precede(spark, tmp_path):
    for file_messages in (
        MESSAGES[:20],
        MESSAGES[20:30] + MESSAGES[31:45],
        MESSAGES[30:31],
        MESSAGES[45:],
    ):
        write_stream_file(tmp_path / "topic", file_messages)
    progress = []
    for _ in range(4):
        queue = ArrivalQueue(
            read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 7
        )
        queue.consume(Schedule(single_trigger=True))
        progress.append(queue.n_numbered)
    assert progress == [20, 30, 45, 60]
    assert get_keys_in_arrival_order(queue) == [record[:2] for record in MESSAGES]
    assert "payload" not in spark.read.parquet(f"{tmp_path}/out/held_back").columns
    with pytest.raises(ValueError, match="begun with 7"):
        ArrivalQueue(
            read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 8
        )


def test_replayed_epoch_keeps_sequence_numbers_despite_late_messages(spark, tmp_path):
    def fail(_):
        raise OSError("made-up failure")

    write_stream_file(tmp_path / "topic", [make_message(0, 5, "a", 50)])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        ArrivalQueue(
            read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 1
        ).consume(then=fail)
    write_stream_file(
        tmp_path / "topic", [make_message(0, 6, "b", 0), make_message(1, 0, "c", 10)]
    )
    queue = ArrivalQueue(
        read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 1
    )
    completed_batches = []
    queue.consume(
        then=lambda epoch: completed_batches.append(list(queue.filled_in(epoch)))
    )
    assert (completed_batches, get_keys_in_arrival_order(queue)) == (
        [[1], [2, 3]],
        [(0, 5), (1, 0), (0, 6)],
    )


def test_missing_unread_file_raises_once_then_is_skipped(spark, tmp_path):
    write_stream_file(tmp_path / "topic", [make_message(0, 2, "b")])
    write_stream_file(tmp_path / "topic", [make_message(0, 1, "a")])
    queue = ArrivalQueue(
        read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 5
    )
    queue.consume(Schedule(single_trigger=True))
    (tmp_path / "topic" / "00001.parquet").rename(tmp_path / "topic" / "_expired")
    with pytest.raises(RuntimeError, match="removed from the topic"):
        queue.consume()
    write_stream_file(tmp_path / "topic", [make_message(0, 3, "c")])
    queue.consume()
    assert get_keys_in_arrival_order(queue) == [(0, 2), (0, 3)]


def test_processing_time_trigger_consumes_messages_published_while_running(
    spark, tmp_path
):
    offsets = itertools.count()

    def publish():
        write_stream_file(tmp_path / "topic", [make_message(0, next(offsets), "text")])

    (tmp_path / "topic").mkdir()
    queue = ArrivalQueue(
        read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 5
    )
    queue.consume(
        Schedule(every="100 milliseconds"),
        caught_up=publish,
        until=lambda: queue.n_numbered == 1,
    )
    assert get_keys_in_arrival_order(queue) == [(0, 0)]


def test_bounded_triggers_produce_same_batches_as_single_trigger(spark, tmp_path):
    for file_messages in (MESSAGES[:25] + MESSAGES[25::2], MESSAGES[26::2]):
        write_stream_file(tmp_path / "topic", file_messages)
    stream = read_topic_stream(spark, tmp_path / "topic")
    output = str(tmp_path / "bounded")
    first_trigger_rows = rows(
        live.prepare_stream_batches(stream, output, 11, Schedule(single_trigger=True))
    )
    all_rows = rows(
        live.prepare_stream_batches(
            read_topic_stream(spark, tmp_path / "topic", None),
            str(tmp_path / "single"),
            11,
        )
    )
    assert first_trigger_rows == [row for row in all_rows if row[2] <= 2]
    assert rows(live.prepare_stream_batches(stream, output, 11)) == all_rows
    assert_rows_equal(
        [row[:3] for row in all_rows],
        [(*record[:2], i // 11 + 1) for i, record in enumerate(MESSAGES)],
    )


def test_partial_batch_stays_readable_and_is_not_duplicated_when_completed(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    write_stream_file(tmp_path / "topic", MESSAGES[:6])
    partial_df = live.prepare_stream_batches(
        read_topic_stream(spark, tmp_path / "topic"), output, 10
    )
    write_stream_file(tmp_path / "topic", MESSAGES[6:13])
    single_trigger_df = live.prepare_stream_batches(
        read_topic_stream(spark, tmp_path / "topic"),
        output,
        10,
        Schedule(single_trigger=True),
    )
    final_df = live.prepare_stream_batches(
        read_topic_stream(spark, tmp_path / "topic"), output, 10
    )
    assert [df.count() for df in (partial_df, single_trigger_df, final_df)] == [
        6,
        10,
        13,
    ]


def test_max_timestamp_carries_across_blocks_and_runs_with_nulls_and_duplicates(
    spark, tmp_path
):
    no_timestamp = (1, 7, "test", None, None, None)
    initial = [
        make_message(0, -5000, "a", 30),
        make_message(0, 4095, "b", 0),
        make_message(0, 4096, "c", 50),
        make_message(0, 2**40, "d", 0),
    ]
    initial += [
        no_timestamp,
        make_message(1, 9000, "e", 40),
        make_message(None, 1, "f", 35),
        make_message(None, 9000, "g", 0),
    ]
    initial += [make_message(2, None, "h", 45), make_message(2, 3, "i", 0)]
    for file_messages in (
        initial * 2,
        [
            make_message(0, 5, "j", 0),
            make_message(1, 9001, "k", 0),
            make_message(1, 7, "l", 99),
        ],
    ):
        write_stream_file(tmp_path / "topic", file_messages)
        ArrivalQueue(
            read_topic_stream(spark, tmp_path / "topic"), str(tmp_path / "out"), 5
        ).consume()
    ordered_keys = (
        spark.read.parquet(f"{tmp_path}/out/places")
        .orderBy("arrival_no")
        .select(*MESSAGE_KEY)
        .collect()
    )
    assert ordered_keys[:6] == [
        (1, 7),
        (0, -5000),
        (0, 4095),
        (None, 1),
        (None, 9000),
        (1, 9000),
    ]
    assert ordered_keys[6:] == [
        (2, None),
        (2, 3),
        (0, 4096),
        (0, 2**40),
        (1, 9001),
        (0, 5),
    ]


def test_batch_preparation_scans_are_bounded_and_result_loads_lazily(spark, tmp_path):
    write_stream_file(
        tmp_path / "topic",
        [make_message(x % 2, x, census_line(x), x) for x in range(2010)],
    )
    stream = read_topic_stream(spark, tmp_path / "topic")
    output = str(tmp_path / "out")
    [n_read] = collect_task_metrics(
        spark, lambda: live.prepare_stream_batches(stream, output, 500), "inputRecords"
    )
    assert 2010 <= n_read < 13 * 2010
    assert collect_task_metrics(
        spark, lambda: live.read_prepared_batches(spark, output), "inputRecords"
    ) == [0]
    assert live.read_prepared_batches(spark, output).count() == 2010


def test_no_data_loss_on_crash_before_leftovers_are_written(
    spark, tmp_path, monkeypatch
):
    def failing_write(table, records, epoch, original_write=EpochTable.write):
        if table.path.endswith("leftovers") and epoch == 1:
            raise OSError("made-up failure")
        return original_write(table, records, epoch)

    # The third batch has no valid messages.
    messages = [
        make_message(0, x, None if 8 <= x < 12 else census_line(x)) for x in range(15)
    ]
    for file_messages in (messages[:9], messages[9:14], messages[13:]):
        write_stream_file(tmp_path / "topic", file_messages)
    stream = read_topic_stream(spark, tmp_path / "topic")
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(EpochTable, "write", failing_write)
        live.prepare_stream_batches(stream, output, 4)
    expected = [(x, x // 4 + 1) for x in range(15) if not 8 <= x < 12]
    assert_rows_equal(
        rows(live.prepare_stream_batches(stream, output, 4), "msg_offset", "batch_id"),
        expected,
    )
