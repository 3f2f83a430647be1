"""Tests for streaming consumers across triggers, restarts and crashes. Malformed payloads are synthetic."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from tallygraph.plans import streams
from tallygraph.plans.inputs_sql import MESSAGES
from tallygraph.schemas import MESSAGE_KEY, TIMESTAMPED_LINKS_SCHEMA
from tallygraph.schemas import MESSAGES_SCHEMA as ENVELOPES
from tallygraph.session import settings, create_small_df
from tallygraph.sources.records import to_csv_line
from tallygraph.sources.tables import read_table_stream
from tallygraph.sources.topics import FolderTopic, publish_messages
from tallygraph.streaming import links, live, monitors, totals
from tallygraph.streaming.ingest import MessageTable, ingest_stream, land_census
from tallygraph.streaming.runner import Schedule
from tests.helpers import (
    START_TIME,
    assert_rows_equal,
    census_line,
    make_census_df,
    write_stream_file,
    make_message,
    person,
    rows,
)

# Three batches covering duplicates within and across batches, a late message in an offset gap, and a resent payload.
MESSAGE_BATCHES = [
    [
        make_message(1, 5, census_line(1), 70),
        make_message(0, 9, census_line(2), 20),
        make_message(1, 5, census_line(1), 70),
    ],
    [
        make_message(0, 9, census_line(2), 20),
        make_message(0, 12, None, 30),
        make_message(0, 3, census_line(1, age=99), 5),
    ],
    [
        make_message(1, 5, census_line(1), 70),
        make_message(0, 10, census_line(2), 0),
        make_message(2, 0, census_line(3, occupation="?"), 61),
    ],
]
EXPECTED_KEYS = [(0, 3), (0, 9), (0, 10), (0, 12), (1, 5), (2, 0)]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "topic"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def consume(spark, folder, output):
    """Provide a helper that restarts a consumer after each input batch and returns the last run's result."""

    def run_consumer(consumer, *args, batches=MESSAGE_BATCHES):
        for batch in batches:
            write_stream_file(folder, batch)
            result = consumer(FolderTopic(str(folder)).stream(spark), output, *args)
        return result

    return run_consumer


def make_census_messages(n: int) -> list[tuple]:
    return [
        make_message(offset % 2, offset, census_line(offset), offset)
        for offset in range(n)
    ]


def test_ingests_each_message_exactly_once_across_restarts(consume):
    landing = consume(land_census, batches=[*MESSAGE_BATCHES, MESSAGE_BATCHES[1], []])
    assert_rows_equal(rows(landing.messages, *MESSAGE_KEY), EXPECTED_KEYS)
    assert (rows(landing.clean, "x"), landing.records.count()) == (
        [(1,), (1,), (2,), (2,)],
        5,
    )
    assert rows(landing.quarantine, "msg_offset", "reason", "payload") == [
        (12, "no_payload", None)
    ]


def test_deduplicates_messages_redelivered_many_epochs_later(
    spark, folder, output, monkeypatch
):
    monkeypatch.setattr(totals, "SNAPSHOT_EVERY", 2)
    for offsets in ([0, 2], [10, 11], [20], [30], [1, 2, 20, 40]):
        write_stream_file(
            folder, [make_message(0, offset, "text") for offset in offsets]
        )
    ingested_df = ingest_stream(
        FolderTopic(str(folder), files_per_trigger=1).stream(spark), output
    )
    assert sorted(row.msg_offset for row in ingested_df.collect()) == [
        0,
        1,
        2,
        10,
        11,
        20,
        30,
        40,
    ]


def test_ingestion_resumes_after_partial_run(spark, folder, output):
    for batch in MESSAGE_BATCHES:
        write_stream_file(folder, batch)
    topic = FolderTopic(str(folder), files_per_trigger=1)
    assert ingest_stream(
        topic.stream(spark), output, Schedule(single_trigger=True)
    ).count() < len(EXPECTED_KEYS)
    assert_rows_equal(
        rows(ingest_stream(topic.stream(spark), output), *MESSAGE_KEY), EXPECTED_KEYS
    )


def test_crash_between_write_and_commit_creates_no_duplicates(spark, folder, output):
    def crash_in_second_epoch(_, epoch):
        if epoch == 1:
            raise OSError("made-up failure")

    for batch in MESSAGE_BATCHES:
        write_stream_file(folder, batch)
    topic = FolderTopic(str(folder), files_per_trigger=1)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        ingest_stream(topic.stream(spark), output, then=crash_in_second_epoch)
    assert_rows_equal(
        rows(ingest_stream(topic.stream(spark), output), *MESSAGE_KEY), EXPECTED_KEYS
    )


def test_offset_index_stays_bounded_across_epochs(spark, folder, output, monkeypatch):
    monkeypatch.setattr(totals, "SNAPSHOT_EVERY", 2)
    for epoch in range(7):
        write_stream_file(
            folder,
            [make_message(0, offset, "text") for offset in [-1, *range(epoch, 128, 7)]],
        )
    assert (
        ingest_stream(
            FolderTopic(str(folder), files_per_trigger=1).stream(spark), output
        ).count()
        == 129
    )
    index = MessageTable(spark, output, ENVELOPES).offsets
    assert (index.read().count(), index.snapshots.epochs(), index.changes.epochs()) == (
        3,
        [3, 5],
        [4, 5],
    )


def test_quoted_csv_messages_round_trip(spark, folder, output):
    edge_cases = [
        person(1, race='a,"b"\\', gender=""),
        person(2, age=None, race=None),
        person(3, race=" two\r\nlines "),
    ]
    census_df = make_census_df(spark, edge_cases)
    topic = FolderTopic(str(folder))
    publish_messages(census_df, to_csv_line(census_df), topic)
    write_stream_file(
        folder,
        [
            make_message(9, 0, census_line(4, race="bare\nbreak")),
            make_message(9, 1, census_line(5, race='a"b')),
        ],
    )
    landing = land_census(topic.stream(spark), output, quoted=True)
    assert rows(landing.records, *census_df.columns) == rows(census_df)
    assert (rows(landing.clean, "x"), rows(landing.quarantine, "reason")) == (
        [(1,), (3,)],
        [("bad_quoting",)] * 2,
    )


def test_prepared_batches_are_written_when_full_and_immutable(spark, folder, output):
    messages, snapshots = make_census_messages(25), []
    for batch in (messages[:12], messages[8:]):
        write_stream_file(folder, batch)
        prepared_df = live.prepare_stream_batches(
            FolderTopic(str(folder)).stream(spark), output, 10
        )
        snapshots.append(
            rows(
                spark.read.parquet(f"{output}/prepared"),
                "batch_id",
                "msg_offset",
                "features",
            )
        )
    assert [len(snapshot) for snapshot in snapshots] == [10, 20] and snapshots[1][
        :10
    ] == snapshots[0]
    assert_rows_equal(
        rows(prepared_df, "msg_offset", "batch_id"),
        [(offset, offset // 10 + 1) for offset in range(25)],
    )


def test_late_messages_are_counted_in_their_event_time_hour(consume, monkeypatch):
    monkeypatch.setattr(totals, "SNAPSHOT_EVERY", 2)
    health = rows(consume(monitors.hourly_health).drop("n_high"))
    assert health == [
        (START_TIME, 4, 1, 0, 3),
        (START_TIME + datetime.timedelta(hours=1), 2, 0, 1, 1),
    ]


def test_late_message_does_not_overwrite_newer_record(consume):
    latest = {
        row.x: (row.age == 99, row.sent_at.minute, row.n_versions)
        for row in consume(monitors.latest_records).collect()
    }
    assert latest == {1: (False, 10, 2), 2: (False, 20, 2), 3: (False, 1, 1)}


def test_running_dictionary_counts_clean_messages_once(consume):
    races_df = consume(monitors.running_dictionary).filter("column_name = 'race'")
    assert rows(races_df) == [("race", "same", 4, START_TIME, 0)]


def test_offset_audit_detects_duplicates_gaps_and_late_messages(spark, folder):
    write_stream_file(folder, sum(MESSAGE_BATCHES, []))
    audit = rows(monitors.audit_offsets(FolderTopic(str(folder)).read(spark)))
    assert audit == [
        (0, 5, 4, 3, 12, 2, 6, 1),
        (1, 3, 1, 5, 5, 0, 0, 0),
        (2, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_arrival_batches_are_released_when_full_and_never_renumbered(consume):
    assignments = rows(
        consume(live.arrival_batches, 4),
        "arrival_no",
        *MESSAGE_KEY,
        "batch_id",
        "is_released",
    )
    expected_order = [(0, 9), (1, 5), (0, 3), (0, 12), (0, 10), (2, 0)]
    assert assignments == [
        (n, *key, n // 4 + 1, n < 4) for n, key in enumerate(expected_order)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_links_do_not_change_degrees(spark, folder, output, broadcast_limit):
    vertices_df = create_small_df(spark, zip([1, 2, 3, 4]), "id bigint")
    day = datetime.timedelta(days=1)
    for batch in (
        [
            (1, 2, START_TIME),
            (1, 2, START_TIME),
            (3, 3, None),
            (1, 9, START_TIME + 9 * day),
            (None, 2, START_TIME),
        ],
        [(1, 2, START_TIME + day), (2, 1, START_TIME - 90 * day), (3, 3, None)],
    ):
        write_stream_file(folder, batch, TIMESTAMPED_LINKS_SCHEMA)
        stream_df = read_table_stream(spark, str(folder), TIMESTAMPED_LINKS_SCHEMA)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            links.compute_link_degrees(stream_df, vertices_df, output)
        exact_df = links.degree_table(spark, output).read()
        estimated_df = links.estimate_in_degrees(stream_df, f"{output}-2")
    assert rows(exact_df) == [
        (1, 1, 1, START_TIME + day),
        (2, 1, 1, START_TIME + day),
        (3, 1, 1, None),
    ]
    assert spark.read.format("statestore").load(f"{output}/checkpoint").count() == 3
    assert rows(estimated_df) == [(1, 1, 1), (2, 3, 1), (3, 2, 1), (9, 1, 1)]


def test_sample_in_degree_estimates_are_within_tolerance(spark, data_dir, sql):
    non_null_links_sql = "page_links WHERE src IS NOT NULL AND dst IS NOT NULL"
    exact = sorted(
        sql.sql(
            f"SELECT dst, count(*), count(DISTINCT src) FROM {non_null_links_sql} GROUP BY dst"
        ).fetchall()
    )
    estimated = sorted(streams.stream_in_degree_estimate(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(actual[2] - expected[2]) <= max(1, 0.05 * expected[2])
        for actual, expected in zip(estimated, exact)
    )


@pytest.fixture(scope="module")
def sample_batches(sql):
    """Return the total, clean and clean low-income message counts for each batch of the sample topic."""
    counts_sql = "count(*), count(*) FILTER (is_clean), count(*) FILTER (is_clean AND income = 'low')"
    return sql.sql(
        f"SELECT {counts_sql} FROM {MESSAGES} GROUP BY batch_id ORDER BY batch_id"
    ).fetchall()


def test_batch_models_beat_majority_baseline_on_sample_holdout(
    spark, data_dir, sample_batches
):
    *model_metrics, holdout = metrics = sorted(
        streams.stream_batch_models_job(spark, data_dir).collect()
    )
    assert [(row.n_messages, row.n_clean) for row in metrics] == [
        batch[:2] for batch in sample_batches
    ]
    assert (holdout.role, holdout.accuracy) == ("holdout", None)
    _, n_clean, n_low = sample_batches[-1]
    assert all(
        sum(row[4:8]) == n_clean and row.tp + row.fn == n_low for row in model_metrics
    )
    assert all(row.accuracy >= n_low / n_clean + 0.03 for row in model_metrics)


def test_each_sample_batch_model_is_validated_on_next_batch(
    spark, data_dir, sample_batches
):
    first, *rest = metrics = sorted(
        streams.stream_next_batch_validation(spark, data_dir).collect()
    )
    assert [(row.n_test, row.n_class0) for row in metrics] == [
        batch[1:] for batch in sample_batches
    ]
    assert [row.n_train for row in metrics] == [
        0,
        *[batch[1] for batch in sample_batches[:-1]],
    ]
    assert first.accuracy is None
    assert all(row.accuracy >= row.n_class0 / row.n_test + 0.03 for row in rest)


def test_learning_curve_trains_on_expanding_window(spark, data_dir, sql):
    slices_sql = (
        f"(SELECT 7 * ordinal // count(*) OVER () AS slice, is_clean FROM {MESSAGES})"
    )
    slice_sizes = [
        n
        for (n,) in sql.sql(
            f"SELECT count(*) FILTER (is_clean) FROM {slices_sql} GROUP BY slice ORDER BY slice"
        ).fetchall()
    ]
    curve = sorted(streams.stream_learning_curve(spark, data_dir).collect())
    assert [row[:3] for row in curve] == [
        (k, sum(slice_sizes[:k]), slice_sizes[-1]) for k in range(1, 7)
    ]
    assert all(row.accuracy >= row.n_class0 / row.n_test + 0.03 for row in curve)


@pytest.mark.parametrize(
    "query", [streams.stream_income_scoring, streams.stream_live_model_refresh]
)
def test_every_clean_sample_message_is_scored_once(spark, data_dir, sql, query):
    scored = query(spark, data_dir).collect()
    expected = sql.sql(
        f"SELECT partition_id, msg_offset, CAST(income <> 'low' AS INT) FROM {MESSAGES} WHERE is_clean"
    )
    assert_rows_equal(
        [(row.partition_id, row.msg_offset, row.label) for row in scored],
        expected.fetchall(),
    )
    predictions = [row for row in scored if row.prediction is not None]
    assert (
        sum((row.label == row.prediction) - (row.label == 0) for row in predictions)
        >= 0.03 * len(predictions)
        > 0
    )


def test_sample_arrivals_preserve_offset_order_within_partitions(
    spark, data_dir, sample_batches
):
    assignments = sorted(
        streams.stream_arrival_batches(spark, data_dir).collect(),
        key=lambda row: row.arrival_no,
    )
    assert [row.arrival_no for row in assignments] == list(
        range(sum(batch[0] for batch in sample_batches))
    )
    keys = [(row.partition_id, row.msg_offset) for row in assignments]
    assert sorted(keys, key=lambda key: key[0]) == sorted(set(keys))
