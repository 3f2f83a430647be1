"""Format and write metrics as human-readable text reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_metrics_report(
    metrics: DataFrame, columns: Mapping[str, Column | str]
) -> DataFrame:
    """Add a `report_line` column of the form 'name = value, name = value', rendering nulls as 'null'."""
    items = []
    for name, value in columns.items():
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        items.append(F.concat(F.lit(f"{name} = "), F.coalesce(text, F.lit("null"))))
    return metrics.withColumn("report_line", F.concat_ws(", ", *items))


def write_report(
    report: DataFrame,
    path: str,
    title: str | None = None,
    per: str | None = None,
    parent_partition: str | None = None,
) -> None:
    """Write the report lines as text, overwriting any existing report at `path`.

    `title` names a column whose value prefixes each line, and `per` a column to partition the output by.
    `parent_partition` adds an outer partition column and enables dynamic partition overwrite, so only the
    partitions being written are replaced.
    """
    line = F.col("report_line")
    if title is not None:
        line = F.concat(
            F.coalesce(F.col(title).cast("string"), F.lit("null")), F.lit(": "), line
        )
    partition_columns = [name for name in (parent_partition, per) if name is not None]
    writer = report.select(*partition_columns, line.alias("line")).write.mode(
        "overwrite"
    )
    writer.option(
        "partitionOverwriteMode", "static" if parent_partition is None else "dynamic"
    ).partitionBy(*partition_columns).text(path)
