"""Read text files into DataFrames with `file_id`, `line_no` and `line_text` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.operators.joins import broadcast_if_small, within_broadcast_limit
from tallygraph.operators.ordering import add_cumulative_sum
from tallygraph.schemas import LINE_KEY, LINES_SCHEMA
from tallygraph.storage import checkpoint, checkpoint_observing


def read_text_lines(
    spark: SparkSession, path: str, mark_headers: bool = False
) -> DataFrame:
    """Read text files as raw lines, without line terminators.

    Files are numbered from 1 in filename order and lines from 0. Large files are split across tasks. An initial pass
    builds an index with one row per split, which later reads use to number the lines. The text is not copied, so the
    source files must not change. `mark_headers` adds `is_header`, using the first lines collected in that same pass.
    """
    lines = _read_lines_with_fixed_splits(spark, path)
    split_index = _build_split_index(lines)
    numbered = lines.join(
        broadcast_if_small(split_index.select("split", "file_id", "shift")), "split"
    )
    numbered = numbered.select(
        "file_id", (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
    )
    if not mark_headers:
        return numbered
    headers = split_index.dropna(subset="header").selectExpr(
        "file_id", "header AS line_text", "true AS is_header"
    )
    flagged = numbered.join(
        broadcast_if_small(headers), ["file_id", "line_text"], "left"
    )
    return flagged.select(
        *numbered.columns, F.isnotnull("is_header").alias("is_header")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with their headers flagged, or a Parquet table of lines if `path` ends in `.parquet`."""
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*LINES_SCHEMA.names)
    return read_text_lines(spark, path, mark_headers=True)


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as `file_id` and `line_text`, with a broadcast hint if small enough."""
    # Aggregate only the line numbers: including the text would force a sort-based aggregation over all lines.
    header_keys = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    header_keys, metrics = checkpoint_observing(
        header_keys, n_files=F.count("*"), latest=F.max("line_no")
    )
    if within_broadcast_limit(lines.sparkSession, 16 * metrics["n_files"]):
        header_keys = F.broadcast(header_keys)
    # This predicate is pushed down to the scan, which then reads only the start of each file.
    candidates = lines.filter(F.col("line_no") <= (metrics["latest"] or 0))
    return broadcast_if_small(
        candidates.join(header_keys, list(LINE_KEY), "left_semi").select(
            "file_id", "line_text"
        )
    )


def drop_header_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Remove each file's header line, including any repeats later in the same file.

    Filters on `is_header` if present. Otherwise uses an anti join with the text in the join key, which avoids skew even
    for a single very large file.
    """
    if "is_header" in lines.columns:
        return lines.filter(~F.col("is_header")).drop("is_header")
    headers = get_file_headers(lines) if headers is None else headers
    return lines.join(headers, ["file_id", "line_text"], "left_anti").select(
        *lines.columns
    )


def _read_lines_with_fixed_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a `split` ID, the split's location (`place`) and a `row` number consecutive within the split.

    Spark recomputes file splits for each query from the current settings and executors. Going through a JVM RDD
    pins the splits, so row numbers are stable across reads. The text passes through the RDD as binary.
    """
    split_location = F.struct("_metadata.file_path", "_metadata.file_block_start")
    columns = [
        F.xxhash64(split_location),
        split_location,
        F.monotonically_increasing_id(),
        F.col("value").cast("binary"),
    ]
    scan = (
        spark.read.text(path)
        .select(*columns)
        .toDF("split", "place", "row", "line_text")
        ._jdf
    )
    lines = DataFrame(
        spark._jsparkSession.createDataFrame(scan.rdd(), scan.schema()), spark
    )
    return lines.withColumn("line_text", F.col("line_text").cast("string"))


def _build_split_index(lines: DataFrame) -> DataFrame:
    """Map each `split` to its `file_id`, row-to-line-number offset (`shift`) and, for a file's first split, `header`."""
    # Including collect_set makes Spark use hash-based aggregation instead of sorting the lines.
    splits = lines.groupBy("split").agg(
        F.collect_set("place")[0].alias("place"),
        F.min("row").alias("first_row"),
        F.count("*").alias("n_lines"),
        F.min_by("line_text", "row").alias("first_line"),
    )
    # The window processes one row per split rather than one per line.
    file_window = Window.partitionBy("place.file_path").orderBy(
        "place.file_block_start"
    )
    n_preceding_lines = F.sum("n_lines").over(file_window) - F.col("n_lines")
    line_offset = n_preceding_lines - F.col("first_row")
    header = F.when(n_preceding_lines == 0, F.col("first_line"))
    splits = splits.select(
        "split", "place", line_offset.alias("shift"), header.alias("header")
    )
    is_first_split = F.isnotnull("header").cast("int")
    with_file_counts, _ = add_cumulative_sum(
        splits, ["place"], is_first_split, "n_opened"
    )
    return checkpoint(
        with_file_counts.select(
            "split",
            (F.col("n_opened") + is_first_split).alias("file_id"),
            "shift",
            "header",
        )
    )
