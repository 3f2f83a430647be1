"""Test line and message parsing. The malformed inputs are synthetic."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallygraph.functions.text import parse_value
from tallygraph.session import create_small_df
from tallygraph.sources.inference import infer_file_types
from tallygraph.sources.lines import drop_header_lines
from tallygraph.sources.records import (
    LINK_FILE_FORMAT,
    RecordFormat,
    to_csv_line,
    load_records,
    parse_messages,
    parse_records,
    read_records,
)
from tests.helpers import assert_rows_equal, make_lines_df, rows

PAIR_SCHEMA = StructType().add("i", IntegerType()).add("s", StringType())
QUOTED_FORMAT = RecordFormat(
    StructType(list(PAIR_SCHEMA)).add("n", IntegerType()),
    required=("i",),
    quoted=True,
    empty_is_null=True,
)

PARSE_CASES = {
    IntegerType(): {
        " +7\t": 7,
        "-0": 0,
        "0" * 30 + "5": 5,
        "\x0b-2147483648\f": -(2**31),
        **dict.fromkeys(
            [
                "2147483648",
                "7.0",
                "7.",
                "1e2",
                "",
                " ",
                "+",
                "- 1",
                "1 1",
                "٣",
                "\xa07",
                "\x017",
                "7\x7f",
            ]
        ),
    },
    LongType(): {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "7L": None,
    },
    FloatType(): {
        " .5 ": 0.5,
        "-2.": -2.0,
        "25E-2": 0.25,
        "1e-60": 0.0,
        **dict.fromkeys(
            [
                "1e39",
                "nan",
                "inf",
                "Infinity",
                "1f",
                "1d",
                "0x1p1",
                ".",
                "1e",
                "1,5",
                "",
            ]
        ),
    },
    TimestampNTZType(): {
        "2024-02-29T23:59:59Z": datetime.datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01T00:00:60Z",
                "2024-1-1T0:0:0Z",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01",
                "2024-01-01 00:00:00",
                " 2024-01-01T00:00:00Z",
                "2024-01-01T00:00:00+00:00",
            ]
        ),
    },
}


@pytest.mark.parametrize("data_type", PARSE_CASES, ids=str)
def test_parse_value_accepts_only_strict_formats(spark, data_type):
    df = create_small_df(spark, zip(PARSE_CASES[data_type]), "text string")
    assert (
        dict(df.select("text", parse_value(F.col("text"), data_type)).collect())
        == PARSE_CASES[data_type]
    )


def test_repeated_headers_are_dropped_per_file(spark):
    lines_df = make_lines_df(
        spark, {1: ["h", "1", "h", "1", "h ", "g"], 2: ["g", "h"], 3: ["only a header"]}
    )
    assert_rows_equal(
        rows(drop_header_lines(lines_df), "file_id", "line_text"),
        [(1, "1"), (1, "1"), (1, "h "), (1, "g"), (2, "h")],
    )


def test_unquoting_preserves_field_content(spark):
    lines = [
        '1,"a,""b""",2',
        '"2", ? ,""',
        '3,"",',
        "4,back\\slash, 5 ",
        '5,"""",6',
        f'6,"{"x," * 50_000}",7',
    ]
    assert rows(
        read_records(make_lines_df(spark, {1: ["header", *lines]}), QUOTED_FORMAT),
        "i",
        "s",
        "n",
    ) == [
        (1, 'a,"b"', 2),
        (2, " ? ", None),
        (3, None, None),
        (4, "back\\slash", 5),
        (5, '"', 6),
        (6, "x," * 50_000, 7),
    ]


def test_every_line_is_loaded_or_quarantined_with_a_reason(spark, tmp_path):
    errors_by_line = {
        '1,"open,2': ("bad_quoting", None),
        '1,in"side,2': ("bad_quoting", None),
        '1,"a" ,2': ("bad_quoting", None),
        "": ("field_count", None),
        "1,a,2,3": ("field_count", None),
        ",a,2": ("bad_integer", "i"),
        "one,a,two": ("bad_integer", "i"),
        "1,a, ": ("bad_integer", "n"),
    }
    result = load_records(
        make_lines_df(spark, {7: ["header", "1,a,2", *errors_by_line]}),
        QUOTED_FORMAT,
        str(tmp_path / "table"),
    )
    assert rows(result.records) == [(7, 12, 1, "a", 2)]
    assert {
        row.line_text: (row.reason, row.bad_column)
        for row in result.quarantine.collect()
    } == errors_by_line


def test_lenient_format_counts_unparseable_fields(spark, tmp_path):
    schema = StructType.fromDDL("id bigint, name string, n int, share float")
    record_format = RecordFormat(
        schema, "\t", required=("id",), lenient=True, empty_is_null=True
    )
    lines_df = make_lines_df(
        spark, {1: ["header", '1\t"a\tx\tnan', "2\t\t\t", "x\ta\t1\t1", "3\ta\t1"]}
    )
    records_df = load_records(lines_df, record_format, str(tmp_path / "table")).records
    assert rows(records_df, *schema.names, "n_unreadable") == [
        (1, '"a', None, None, 2),
        (2, None, None, None, 0),
    ]


def test_links_are_parsed_from_first_two_fields(spark):
    lines_df = make_lines_df(
        spark,
        {1: ["0,0", " 1 , 2 ,remark,more", "3,3", "0,0", '"4",5', "6", "7;8", "1.0,2"]},
    )
    assert rows(read_records(lines_df, LINK_FILE_FORMAT), "src", "dst") == [
        (1, 2),
        (3, 3),
    ]


def test_messages_are_stripped_and_split_ignoring_quotes(spark):
    expected = {
        b" 7 , a\r\n": (7, " a", None, 2),
        b"8,\n": (8, "", None, 2),
        b"7.5,a": (None, "a", "bad_integer", 2),
        b"7": (7, None, "field_count", 1),
        b"\n": (None, None, "field_count", 1),
        b'7,"a,b"': (7, '"a', "field_count", 3),
        b"7,\xff": (None, None, "bad_utf8", None),
        b"7,\xed\xa0\x80": (None, None, "bad_utf8", None),
        None: (None, None, "no_payload", None),
    }
    parsed_df = parse_messages(
        create_small_df(spark, zip(expected), "payload binary"),
        RecordFormat(PAIR_SCHEMA),
    )
    assert {
        row.payload: (row.i, row.s, row.reason, row.n_fields)
        for row in parsed_df.collect()
    } == expected


def test_malformed_message_raises_by_default(spark):
    messages_df = create_small_df(spark, [(b"1,a",), (b"x,b",)], "payload binary")
    assert rows(
        parse_records(messages_df, RecordFormat(PAIR_SCHEMA), on_error="drop")
    ) == [(1, "a")]
    with pytest.raises(SparkRuntimeException, match="bad_integer"):
        parse_records(messages_df, RecordFormat(PAIR_SCHEMA)).collect()
    with pytest.raises(ValueError):
        parse_records(messages_df, on_error="ignore")


def test_csv_output_distinguishes_null_from_empty_string(spark):
    lines_by_record = {
        (1, None): "1,",
        (None, ""): ',""',
        (-3, " a\\ "): "-3, a\\ ",
        (4, 'a,"b'): '4,"a,""b"',
        (5, "a\n"): '5,"a\n"',
    }
    df = create_small_df(spark, lines_by_record, PAIR_SCHEMA)
    assert {
        (i, s): line for i, s, line in df.select("i", "s", to_csv_line(df)).collect()
    } == lines_by_record


def test_types_are_inferred_for_each_file(spark):
    files = {
        1: ["a,b,c,d", "1,3000000000,1,", ' 2 ,1,1e3,""', "too,short"],
        2: ["a,b", "x,1,99999999999999999999,1"],
        3: ["a"],
    }
    assert rows(infer_file_types(make_lines_df(spark, files), 4)) == [
        (1, 1, "a", "int", 2, 0),
        (1, 2, "b", "bigint", 2, 0),
        (1, 3, "c", "double", 2, 0),
        (1, 4, "d", "string", 0, 2),
        (2, 1, "a", "string", 1, 0),
        (2, 2, "b", "int", 1, 0),
        (2, 3, None, "double", 1, 0),
        (2, 4, None, "int", 1, 0),
    ]
