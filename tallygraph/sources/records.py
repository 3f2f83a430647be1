"""Parse delimited lines and messages into typed records, with a rejection reason for each malformed one.

Spark's CSV reader is more permissive than these formats allow (for example, it accepts unescaped quotes) and
cannot report the location or cause of a rejected line, so fields are split and cast with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tallygraph.functions.columns import column, project_without_pushdown
from tallygraph.functions.text import (
    decode_utf8,
    quote,
    parse_value,
    extract_single_record,
    split_plain,
    split_quoted,
    strip,
    unquote,
)
from tallygraph.schemas import CENSUS_SCHEMA, LINE_KEY, LINKS_SCHEMA, PAGES_SCHEMA
from tallygraph.sources.lines import drop_header_lines, read_lines
from tallygraph.storage import write_table


@dataclass(frozen=True)
class RecordFormat:
    """Parsing options for mapping a delimited line to a schema by position.

    required: the columns that must contain a parseable value; None means all non-string columns.
    quoted: fields use RFC 4180 quoting. Otherwise quotes are literal characters.
    lenient: an unparseable field outside `required` becomes null instead of invalidating the line.
    extra_fields: fields beyond the schema are ignored.
    empty_is_null: empty strings become null.
    keeps_quoted_empty: a quoted empty string is preserved even with `empty_is_null`.
    """

    schema: StructType
    separator: str = ","
    required: tuple[str, ...] | None = None
    quoted: bool = False
    lenient: bool = False
    extra_fields: bool = False
    empty_is_null: bool = False
    keeps_quoted_empty: bool = False

    def split(self, line: Column) -> Column:
        return (split_quoted if self.quoted else split_plain)(line, self.separator)

    def is_required(self, name: str) -> bool:
        return self.required is None or name in self.required


CENSUS_FILE_FORMAT = RecordFormat(
    CENSUS_SCHEMA, required=("x",), quoted=True, empty_is_null=True
)
CENSUS_MESSAGE_FORMAT = RecordFormat(CENSUS_SCHEMA)
QUOTED_CENSUS_MESSAGE_FORMAT = replace(CENSUS_FILE_FORMAT, keeps_quoted_empty=True)
PAGE_FILE_FORMAT = RecordFormat(
    PAGES_SCHEMA,
    separator="\t",
    required=("page_id",),
    lenient=True,
    empty_is_null=True,
)
LINK_FILE_FORMAT = RecordFormat(LINKS_SCHEMA, extra_fields=True)


@dataclass(frozen=True)
class LoadResult:
    """The valid records and quarantined lines produced by loading files."""

    records: DataFrame
    quarantine: DataFrame


def parse_text(
    df: DataFrame,
    text: Column,
    record_format: RecordFormat,
    no_fields_reason: Column | None = None,
) -> DataFrame:
    """Parse `text` into the schema's columns and add validation columns to every row.

    `reason` is null for a well-formed row, and otherwise the first of: `no_fields_reason` (by default
    'bad_quoting') if there are no fields, 'field_count', and 'bad_integer' or 'bad_value' for the
    leftmost invalid column, which is named in `bad_column`. `n_fields` is the number of fields. A lenient
    format adds `n_unreadable`, the number of non-empty fields that became null.
    """
    fields = F.col("_fields")
    field_texts = raw_texts = {
        field.name: F.get(fields, position)
        for position, field in enumerate(record_format.schema)
    }
    if record_format.quoted:
        field_texts = {name: unquote(text) for name, text in field_texts.items()}
    if record_format.empty_is_null:
        texts_to_check = raw_texts if record_format.keeps_quoted_empty else field_texts
        field_texts = {
            name: F.when(texts_to_check[name] != "", text)
            for name, text in field_texts.items()
        }
    values = {
        field.name: parse_value(field_texts[field.name], field.dataType)
        for field in record_format.schema
    }
    non_string_fields = [
        field
        for field in record_format.schema
        if not isinstance(field.dataType, StringType)
    ]
    strict_fields = [
        field
        for field in non_string_fields
        if record_format.is_required(field.name) or not record_format.lenient
    ]

    parsed = df.select(
        "*", project_without_pushdown(record_format.split(text).alias("_fields"))
    )
    if strict_fields:
        parsed = parsed.select(
            "*",
            project_without_pushdown(
                *[values.pop(field.name).alias(field.name) for field in strict_fields]
            ),
        )
    parsed = parsed.withColumns(values)

    def is_unparseable(name: str) -> Column:
        return column(name).isNull() & (field_texts[name] != "")

    def is_invalid(name: str) -> Column:
        return (
            column(name).isNull()
            if record_format.is_required(name)
            else is_unparseable(name)
        )

    n_fields = F.array_size(fields)
    count_mismatch = (
        n_fields < len(record_format.schema)
        if record_format.extra_fields
        else n_fields != len(record_format.schema)
    )
    reason = F.when(
        fields.isNull(), "bad_quoting" if no_fields_reason is None else no_fields_reason
    ).when(count_mismatch, "field_count")
    bad_column = F.when(fields.isNull() | count_mismatch, F.lit(None).cast("string"))
    for field in strict_fields:
        invalid = is_invalid(field.name)
        reason = reason.when(
            invalid,
            "bad_integer" if isinstance(field.dataType, IntegralType) else "bad_value",
        )
        bad_column = bad_column.when(invalid, field.name)
    validation_columns = {
        "reason": reason,
        "n_fields": n_fields,
        "bad_column": bad_column,
    }
    if record_format.lenient:
        validation_columns["n_unreadable"] = sum(
            (
                F.when(is_unparseable(field.name), 1).otherwise(0)
                for field in non_string_fields
            ),
            F.lit(0),
        )
    return parsed.withColumns(validation_columns).select(
        *map(column, [*df.columns, *record_format.schema.names, *validation_columns])
    )


def parse_lines(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse file lines, skipping headers."""
    return parse_text(drop_header_lines(lines), F.col("line_text"), record_format)


def parse_messages(
    messages: DataFrame, record_format: RecordFormat = CENSUS_MESSAGE_FORMAT
) -> DataFrame:
    """Parse each payload as one UTF-8 line, stripped of surrounding whitespace. Supports streaming DataFrames.

    Quoted formats strip only the line terminator and allow other line breaks only inside quotes.
    Null and undecodable payloads get the reasons 'no_payload' and 'bad_utf8' respectively.
    """
    payload = F.col("payload")
    text = decode_utf8(payload)
    no_fields_reason = (
        F.when(payload.isNull(), "no_payload")
        .when(text.isNull(), "bad_utf8")
        .otherwise("bad_quoting")
    )
    return parse_text(
        messages,
        extract_single_record(text) if record_format.quoted else strip(text),
        record_format,
        no_fields_reason,
    )


def is_well_formed() -> Column:
    return F.col("reason").isNull()


def parse_records(
    messages: DataFrame,
    record_format: RecordFormat = CENSUS_MESSAGE_FORMAT,
    on_error: str = "fail",
) -> DataFrame:
    """Parse messages into typed records. A malformed message fails the job, or is skipped with `on_error="drop"`."""
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'.")
    is_valid = is_well_formed()
    if on_error == "fail":
        is_valid = F.when(is_valid, True).otherwise(
            F.raise_error(F.concat(F.lit("Malformed message: "), "reason"))
        )
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    return (
        parse_messages(messages, record_format)
        .filter(is_valid)
        .select(*map(column, [*passthrough_columns, *record_format.schema.names]))
    )


def read_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return well-formed lines as typed records, with their source `file_id` and `line_no`."""
    return (
        parse_lines(lines, record_format)
        .filter(is_well_formed())
        .select(*LINE_KEY, *map(column, record_format.schema.names))
    )


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read `src` and `dst` from link files, skipping headers, malformed lines and extra fields."""
    return read_records(read_lines(spark, path), LINK_FILE_FORMAT).select(
        *LINKS_SCHEMA.names
    )


def load_records(
    lines: DataFrame, record_format: RecordFormat, path: str
) -> LoadResult:
    """Parse lines once and write them to the `part=records` and `part=quarantine` partitions of the table at `path`."""
    parsed = parse_lines(lines, record_format).withColumns(
        {
            "part": F.when(is_well_formed(), "records").otherwise("quarantine"),
            "line_text": F.when(~is_well_formed(), F.col("line_text")),
        }
    )
    stored = write_table(parsed.drop("n_fields"), path, partition_by=["part"])
    return LoadResult(
        records=stored.filter(F.col("part") == "records").drop(
            "part", "line_text", "reason", "bad_column"
        ),
        quarantine=stored.filter(F.col("part") == "quarantine").select(
            *LINE_KEY, "reason", "bad_column", "line_text"
        ),
    )


def to_csv_line(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Serialise a row as one CSV record, distinguishing null (an empty field) from an empty string (`""`)."""
    fields = []
    for name in columns or df.columns:
        is_string = isinstance(df.schema[name].dataType, StringType)
        fields.append(quote(column(name)) if is_string else column(name).cast("string"))
    return F.array_join(F.array(*fields), ",", "")
