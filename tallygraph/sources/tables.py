"""Read tables from a data directory with one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygraph.storage import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a directory, as a stream."""
    reader = spark.readStream.schema(schema).options(**(options or {}))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file stream source accepts a single file only as a glob, so wrap the last path segment in braces.
    return reader.parquet(re.sub(r"([^/,{}]+)/*$", r"{\1}", str(path)))
