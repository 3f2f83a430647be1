"""Tests for reading and writing real files: text, CSV, reports and folder-backed topics."""

import datetime
import gzip
import random

import pytest
from pyspark.sql import functions as F

from tallygraph.schemas import MESSAGES_SCHEMA
from tallygraph.session import settings, create_small_df
from tallygraph.sources.delimited import (
    read_csv_inferred,
    write_csv,
    read_delimited_with_schema,
    write_sorted_csv,
)
from tallygraph.sources.lines import drop_header_lines, read_text_lines, read_lines
from tallygraph.sources.records import read_edge_list
from tallygraph.sources.reports import format_metrics_report, write_report
from tallygraph.sources.topics import (
    FolderTopic,
    KafkaTopic,
    normalize_kafka_columns,
    publish_messages,
    open_topic,
)
from tests.helpers import assert_rows_equal, measure_io_bytes, get_physical_plan, rows


def read_lines_per_file(folder) -> list[list[str]]:
    return [file.read_text().splitlines() for file in sorted(folder.rglob("part-*"))]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    files = {
        1: [f"line {line_no}" if line_no % 7 else "" for line_no in range(3000)],
        2: ["é", " last "],
    }
    (tmp_path / "a.txt").write_text("\n".join(files[1]) + "\n")
    (tmp_path / "b.txt").write_bytes("\r\n".join(files[2]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2048}):
        actual = rows(read_text_lines(spark, str(tmp_path)))
    assert_rows_equal(
        actual,
        [
            (file_id, line_no, text)
            for file_id, lines in files.items()
            for line_no, text in enumerate(lines)
        ],
    )


def test_csv_round_trips_with_inferred_schema(spark, tmp_path):
    records = [(1, 2**40, 0.5, ' a,"b"\\ '), (2, None, None, None)]
    source_df = create_small_df(
        spark, records, "n int, `big (id)` bigint, share double, text string"
    )
    write_csv(source_df, str(tmp_path))
    result_df = read_csv_inferred(spark, str(tmp_path))
    assert (result_df.dtypes, rows(result_df)) == (source_df.dtypes, records)


def test_embedded_newlines_require_multi_line_option(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,plain\n')
    assert rows(read_csv_inferred(spark, str(tmp_path), multi_line=True)) == [
        (1, "two\nlines"),
        (2, "plain"),
    ]
    with pytest.raises(Exception, match="(?i)malformed"):
        rows(read_csv_inferred(spark, str(tmp_path)), "id")


@pytest.mark.parametrize(
    "line", ['2\t"open\t6', '2\t"a"b"\t6', "2\tname\tsix", "2\tname"]
)
def test_malformed_line_raises_in_quoted_mode(spark, tmp_path, line):
    # The input line is intentionally malformed.
    (tmp_path / "pages.tsv").write_text(f"id\tname\tn\n{line}\n")
    with pytest.raises(Exception, match="(?i)malformed|unescaped quote"):
        rows(
            read_delimited_with_schema(
                spark, str(tmp_path), "id int, name string, n int", quoted=True
            )
        )


def test_quotes_in_page_export_are_read_literally(spark, tmp_path):
    (tmp_path / "pages.tsv").write_text('id\tname\tn\n2\t"open\t6\n')
    assert rows(
        read_delimited_with_schema(spark, str(tmp_path), "id int, name string, n int")
    ) == [(2, '"open', 6)]


def test_explicit_schema_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "pages.tsv").write_text(
        "Page ID\tCreation Date\n7\t2015-07-01T12:00:00\n"
    )
    result_df = read_delimited_with_schema(
        spark, str(tmp_path), "id bigint, created timestamp_ntz"
    )
    assert rows(result_df) == [(7, datetime.datetime(2015, 7, 1, 12))]


def test_edge_list_is_read_from_multiple_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("from,to\n1,2,remark\n1,2\nbroken\n")
    (tmp_path / "2.csv").write_text("src,dst\r\n3,3\r\n")
    assert rows(read_edge_list(spark, str(tmp_path))) == [(1, 2), (1, 2), (3, 3)]


def test_sorted_csv_is_globally_ordered_and_overwrites_previous_output(spark, tmp_path):
    write_csv(spark.range(5000, 6000, numPartitions=9), str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sorted_csv(
            spark.range(-5, 200).orderBy(F.xxhash64("id")), ["id"], str(tmp_path)
        )
    files = read_lines_per_file(tmp_path)
    assert len(files) > 1 and all(lines[0] == "id" for lines in files)
    assert [int(line) for lines in files for line in lines[1:]] == list(range(-5, 200))


def test_report_has_one_line_per_row(spark, tmp_path):
    metrics_df = create_small_df(
        spark, [("a", 0.5, None)], "name string, accuracy double, f1_score double"
    )
    write_report(
        format_metrics_report(metrics_df, {"accuracy": "accuracy", "f1": "f1_score"}),
        str(tmp_path),
        title="name",
    )
    assert sum(read_lines_per_file(tmp_path), []) == ["a: accuracy = 0.5, f1 = null"]


def test_folder_topic_offsets_continue_across_publishes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert (
        publish_messages(
            spark.range(10, numPartitions=2), F.col("id").cast("string"), topic
        )
        == 10
    )
    assert publish_messages(spark.range(3, numPartitions=3), F.lit("é"), topic) == 3
    messages = topic.read(spark).collect()
    assert (
        sorted(row.payload for row in messages)
        == [f"{n}\n".encode() for n in range(10)] + ["é\n".encode()] * 3
    )
    partition_offsets = {(row.partition_id, row.msg_offset) for row in messages}
    assert partition_offsets == {
        (partition, offset) for partition in (0, 1) for offset in range(6)
    } | {(2, 0)}
    assert {(row.topic, row.msg_key) for row in messages} == {("test", None)}


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://one:9092,two:9092/census", 50) == KafkaTopic(
        "one:9092,two:9092", "census", 50
    )
    assert open_topic("s3a://bucket/topic") == FolderTopic(
        "s3a://bucket/topic", files_per_trigger=200
    )


def test_kafka_rows_are_normalized_to_utc_regardless_of_session_time_zone(spark):
    kafka_df = spark.sql(
        "SELECT CAST(NULL AS BINARY) AS key, X'61' AS value, 'census' AS topic, 3 AS partition, 9L AS offset,"
        " timestamp_seconds(0) AS timestamp"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        messages_df = normalize_kafka_columns(kafka_df)
        assert messages_df.schema.simpleString() == MESSAGES_SCHEMA.simpleString()
        assert rows(messages_df) == [
            (3, 9, "census", datetime.datetime(1970, 1, 1), None, b"a")
        ]


def test_read_lines_does_not_materialize_text_and_tolerates_split_size_change(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [rng.randbytes(100).hex() for _ in range(10_000)]
    (tmp_path / "a.txt").write_text("\n".join(texts))
    line_dfs = []
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        bytes_read, bytes_written = measure_io_bytes(
            spark, lambda: line_dfs.append(read_lines(spark, str(tmp_path)))
        )
    file_size = (tmp_path / "a.txt").stat().st_size
    assert bytes_written < file_size / 20 and bytes_read < 2 * file_size
    assert_rows_equal(
        rows(line_dfs[0]),
        [(1, line_no, text, line_no == 0) for line_no, text in enumerate(texts)],
    )
    assert measure_io_bytes(spark, lambda: drop_header_lines(line_dfs[0])) == (0, 0)
    assert "Exchange hash" not in get_physical_plan(drop_header_lines(line_dfs[0]))


def test_same_headers_are_dropped_with_and_without_header_flag(spark, tmp_path):
    # The invalid UTF-8 byte is intentional.
    (tmp_path / "a.csv").write_bytes(b"a,b\n" + b"1,\xff\nc,d\na,b\n" * 400)
    (tmp_path / "b.csv").write_bytes(b"")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"c,d\na,b\nc,d"))
    (tmp_path / "d.csv").write_bytes(b"\nx\n\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        flagged_df = read_lines(spark, str(tmp_path))
    filtered_dfs = [
        drop_header_lines(df) for df in (flagged_df, flagged_df.drop("is_header"))
    ]
    with_flag, without_flag = (
        rows(df.withColumn("line_text", F.col("line_text").cast("binary")))
        for df in filtered_dfs
    )
    assert with_flag == without_flag and len(with_flag) == 802
    assert {(1, 1, b"1,\xff"), (2, 1, b"a,b"), (3, 1, b"x")} <= set(with_flag)
    assert rows(read_lines(spark, str(tmp_path / "b.csv"))) == []
