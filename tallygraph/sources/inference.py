"""Per-file column type inference for detecting schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import project_without_pushdown
from tallygraph.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    split_plain,
    split_quoted,
    unquote,
)
from tallygraph.sources.lines import drop_header_lines, get_file_headers

# Type widening order, from narrowest to widest.
TYPES = ("int", "bigint", "double", "string")


def infer_file_types(
    lines: DataFrame, n_fields: int, separator: str = ","
) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values of each field in each file.

    Only CSV records with exactly `n_fields` fields are considered. A field with no values defaults to string.
    """
    headers = get_file_headers(lines)
    field_values = (
        drop_header_lines(lines, headers)
        .select(
            "file_id",
            project_without_pushdown(
                split_quoted(F.col("line_text"), separator).alias("fields")
            ),
        )
        .filter(F.array_size("fields") == n_fields)
        .select("file_id", F.posexplode("fields").alias("position", "field"))
        .select("file_id", "position", unquote(F.col("field")).alias("text"))
    )
    text = F.col("text")
    fits_int, fits_bigint = (
        text.try_cast(type_name).isNotNull() for type_name in TYPES[:2]
    )
    integer_rank = F.when(fits_int, 0).when(fits_bigint, 1).otherwise(2)
    type_rank = (
        F.when(text.rlike(INTEGER_PATTERN), integer_rank)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .when(text != "", 3)
    )
    field_stats = field_values.groupBy("file_id", "position").agg(
        F.max(type_rank).alias("width"),
        F.count_if(text != "").alias("n_values"),
        F.count_if(text == "").alias("n_empty"),
    )
    return field_stats.join(headers, "file_id").select(
        "file_id",
        (F.col("position") + 1).alias("field_no"),
        F.get(split_plain(F.col("line_text"), separator), F.col("position")).alias(
            "column_name"
        ),
        F.coalesce(F.get(F.lit(list(TYPES)), F.col("width")), F.lit("string")).alias(
            "inferred_type"
        ),
        "n_values",
        "n_empty",
    )
