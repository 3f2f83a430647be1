"""Expressions for parsing and formatting delimited text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tallygraph.functions.numbers import finite_or_null

WHITESPACE = " \t\n\x0b\f\r"

# Spark's casts accept more than these formats (control characters, "nan", "1d", partial dates), so text is
# validated first. Possessive quantifiers keep matching time and stack usage linear on long fields.
INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace; `trim` would leave tabs and line endings."""
    return F.btrim(text, F.lit(WHITESPACE))


def extract_single_record(text: Column) -> Column:
    """Strip the trailing CRLF or LF from CSV text, or return null if it has another unquoted line break."""
    record = F.regexp_replace(text, r"\r?\n\z", "")
    return F.when(record.rlike(r'\A(?:[^"\r\n]++|"[^"]*+")*+\z'), record)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null for invalid values.

    Numbers may have surrounding whitespace and must fit the type. Timestamps must be formatted as
    `YYYY-MM-DDTHH:MM:SSZ` and are returned in UTC.
    """
    if isinstance(data_type, StringType):
        return text
    type_name = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    if isinstance(data_type, FractionalType):
        return F.when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(type_name))
        )
    if isinstance(data_type, TimestampNTZType):
        return F.when(
            text.rlike(TIMESTAMP_PATTERN), text.substr(1, 19).try_cast(type_name)
        )
    raise TypeError(f"Text fields cannot be read as {type_name}.")


def split_plain(line: Column, separator: str) -> Column:
    """Split on every separator, treating quotes as literal characters and keeping empty fields."""
    return F.split(line, separator if separator in ",;\t" else re.escape(separator), -1)


def split_quoted(line: Column, separator: str) -> Column:
    """Split a record with RFC 4180 quoting into fields, preserving their quotes.

    Return null for malformed quoting. Lines without quotes skip the regex match.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f'"(?:[^"]++|"")*+"|[^"{escaped_sep}]*+'
    record_pattern = rf"\A(?:{field_pattern})(?:{escaped_sep}(?:{field_pattern}))*+\z"
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(rf"\G({field_pattern}){escaped_sep}"), 1
    )
    return F.when(~line.contains('"'), split_plain(line, separator)).when(
        line.rlike(record_pattern), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_quoted`."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def quote(text: Column) -> Column:
    """Format text as a CSV field, quoting it only if it is empty or contains a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(text)
