"""Read and write well-formed delimited files with Spark's built-in CSV data source.

A line with the wrong number of fields, an unescaped quote or a value of the wrong type fails the query. Use
`tallygraph.sources.records` to detect and quarantine malformed lines instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.functions.columns import column
from tallygraph.sources.lines import read_text_lines

# RFC 4180 quoting, with whitespace preserved.
_CSV_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Disable column pruning so the field count is validated regardless of which columns a query selects.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}

# Part file numbers are padded to five digits, so beyond this limit the files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header and infer the schema, at the cost of an extra pass.

    Line breaks in quoted values require `multi_line`, which makes files unsplittable (one task per file).
    """
    return spark.read.options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS).csv(
        path, sep=sep, inferSchema=True, multiLine=multi_line
    )


def read_delimited_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = "\t",
    quoted: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files with a header, applying an explicit schema by position rather than by name.

    Unless `quoted` is set, quotes are treated as literal characters, as in page exports.
    """
    reader = spark.read.options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS)
    return reader.csv(
        path, schema=schema, sep=sep, quote='"' if quoted else "", multiLine=multi_line
    )


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files, each with a header, overwriting any existing export at `path`."""
    df.write.mode("overwrite").options(**_CSV_DIALECT_OPTIONS, maxRecordsPerFile=0).csv(
        path, sep=sep
    )


def write_sorted_csv(
    df: DataFrame,
    order_by: Sequence[str],
    path: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Write CSV files that are globally sorted by `order_by`, ascending, when read in filename order.

    `columns` may omit the sort columns. Each range partition is written by its own task.
    """
    sort_keys = [column(name) for name in order_by]
    exceeds_file_limit = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    )
    partitioned = (
        df.repartitionByRange(MAX_ORDERED_FILES, *sort_keys)
        if exceeds_file_limit
        else df.repartitionByRange(*sort_keys)
    )
    write_csv(
        partitioned.sortWithinPartitions(*sort_keys).select(
            *map(column, columns or df.columns)
        ),
        path,
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-header lines of an export, with `file_id` and `line_no` for ordering."""
    return read_text_lines(spark, path).filter(F.col("line_no") > 0)
