"""Scalable row indexing and cumulative aggregates.

An unpartitioned window, or one with a single huge partition, runs in one task. These operators
range-partition and sort the rows instead, so each partition only needs aggregates of the preceding ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallygraph.functions.columns import column, long_array
from tallygraph.storage import checkpoint, stage

Order = Sequence[str | Column]

MAX_BOUNDING_ROWS = 1_000_000

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def add_row_index_and_count(
    df: DataFrame, order_by: Order, output_col: str = "ordinal"
) -> tuple[DataFrame, int]:
    """Add a consecutive zero-based index ordered by `order_by`, and return the result with its row count."""
    partitioned_df = _materialize_range_partitions(df, order_by)
    offset, n_rows = _compute_partition_offsets(partitioned_df, F.count("*"))
    return (
        partitioned_df.withColumn(output_col, offset + F.col("_row")).drop(
            "_range", "_row"
        ),
        n_rows,
    )


def add_row_index(
    df: DataFrame, order_by: Order, output_col: str = "ordinal"
) -> DataFrame:
    """Add a consecutive zero-based index ordered by `order_by`."""
    return add_row_index_and_count(df, order_by, output_col)[0]


def add_cumulative_sum(
    df: DataFrame, order_by: Order, weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive cumulative sum of an integer `weight`, and return the result with the grand total."""
    partitioned_df = _materialize_range_partitions(
        df.withColumn(output_col, weight), order_by
    )
    offset, total = _compute_partition_offsets(partitioned_df, F.sum(output_col))
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(
            output_col, offset + F.sum(output_col).over(window) - F.col(output_col)
        ).drop("_range", "_row"),
        total,
    )


def add_preceding_aggregates(
    df: DataFrame,
    order_by: Order,
    group_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    The first row of a group gets 0 for a sum and null for a maximum.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned_df = _materialize_range_partitions(
        df.withColumns({**sums, **maxima}), [*group_by, *order_by]
    )

    # Only a group that spans a partition boundary needs a carryover, so there is at most one row per partition.
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs_df = partitioned_df.groupBy("_range", *group_by).agg(
        *[agg(name).alias(name) for name, agg in agg_funcs.items()]
    )
    carryover_df = partial_aggs_df.select(
        F.struct("_range", *group_by).alias("_piece"),
        F.count("*").over(preceding_partitions).alias("_n_earlier"),
        *[
            agg(name).over(preceding_partitions).alias(f"_carried_{name}")
            for name, agg in agg_funcs.items()
        ],
    )
    carryover_df = checkpoint(carryover_df.filter("_n_earlier > 0").drop("_n_earlier"))

    preceding_rows = (
        Window.partitionBy("_range", *group_by)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs_df = partitioned_df.withColumns(
        {name: agg(name).over(preceding_rows) for name, agg in agg_funcs.items()}
    )
    combined_cols = {
        name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_carried_{name}", F.lit(0))
        for name in sums
    }
    combined_cols |= {name: F.greatest(name, f"_carried_{name}") for name in maxima}
    # With at most one row per partition, `carryover_df` is small enough to broadcast.
    return (
        local_aggs_df.withColumn("_piece", F.struct("_range", *group_by))
        .join(F.broadcast(carryover_df), "_piece", "left")
        .withColumns(combined_cols)
        .drop("_range", "_row", *carryover_df.columns)
    )


def add_group_row_index(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Add a zero-based row index within each group. Scales to arbitrarily large groups."""
    return add_preceding_aggregates(df, order_by, group_by, sums={output_col: F.lit(1)})


def take_first_n(
    df: DataFrame, n: int, order_by: Sequence[str], output_col: str = "ordinal"
) -> DataFrame:
    """Return the first `n` rows in ascending `order_by` order, with a row index.

    The maximum key of any `n` rows is an upper bound for the first `n`. The bound is pushed down to the scan,
    which skips most of a roughly sorted input. Computing it runs in a single task, so it is omitted for large `n`.
    """
    if n <= MAX_BOUNDING_ROWS:
        upper_bound = get_max_key(df.select(*map(column, order_by)).limit(n), order_by)
        df = df.filter(build_upper_bound_filter(upper_bound))
    return add_row_index(stage(df, "candidates"), order_by, output_col).filter(
        F.col(output_col) < n
    )


def get_max_key(df: DataFrame, order_by: Sequence[str]) -> Row | None:
    """Return the maximum `order_by` key, or None if the DataFrame is empty."""
    return df.select(F.max(F.struct(*map(column, order_by)))).first()[0]


def build_upper_bound_filter(key: Row | None) -> Column:
    """Build a pushdown predicate matching rows up to and including `key`, or with a null in a compared key column."""
    condition = F.lit(key is not None)
    for name, value in reversed(key.asDict().items() if key is not None else []):
        condition = (
            column(name).isNull()
            | (column(name) < value)
            | ((column(name) == value) & condition)
        )
    return condition


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def positional_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_order: Order,
    right_order: Order,
    index_col: str = "ordinal",
) -> DataFrame:
    """Join two DataFrames by row index, for inputs that have no common join key."""
    left_df, n_left = add_row_index_and_count(left_df, left_order, index_col)
    right_df, n_right = add_row_index_and_count(right_df, right_order, index_col)
    if n_left != n_right:
        raise ValueError(f"Cannot pair {n_left} rows with {n_right} rows by position.")
    return left_df.join(right_df, index_col)


def _materialize_range_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort `df`, then materialize it so the sampled boundaries stay fixed across actions."""
    sort_keys = [column(key) if isinstance(key, str) else key for key in order_by]
    partitioned_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return stage(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_row": row_index_in_partition()}
        ),
        "ranges",
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, size_agg: Column
) -> tuple[Column, int]:
    """Return each row's partition offset (the sum of `size_agg` over preceding partitions) and the grand total."""
    sizes = dict(partitioned_df.groupBy("_range").agg(size_agg).collect())
    offsets = [
        0,
        *itertools.accumulate(
            sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)
        ),
    ]
    return F.get(long_array(offsets), F.col("_range")), offsets[-1]
