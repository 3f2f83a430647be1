"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tallygraph.functions.columns import column, isin_integers
from tallygraph.session import partitions_for
from tallygraph.storage import checkpoint_observing

# Approximate number of rows to sample per shuffle partition when detecting hot keys.
_SAMPLED_ROWS = 400
# AQE sizes tasks by compressed bytes, but sorting and grouping rows of IDs takes many times that much memory.
MAX_JOIN_ROWS = 500_000


def within_broadcast_limit(spark: SparkSession, n_bytes: int) -> bool:
    return (
        n_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table of scalar columns against `spark.sql.autoBroadcastJoinThreshold`."""
    return within_broadcast_limit(
        df.sparkSession, df.select(_size_in_bytes(df)).first()[0]
    )


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a DataFrame of scalar columns and also return whether it is small enough to broadcast."""
    checkpointed, observed = checkpoint_observing(df, size=_size_in_bytes(df))
    return checkpointed, within_broadcast_limit(df.sparkSession, observed["size"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its measured size is within the threshold."""
    checkpointed, can_broadcast = checkpoint_and_check_size(df)
    return F.broadcast(checkpointed) if can_broadcast else checkpointed


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` as needed to bound per-task memory in a join or aggregation of `n_rows` rows."""
    if n_rows <= MAX_JOIN_ROWS:
        return rows
    return rows.repartition(
        partitions_for(rows.sparkSession, n_rows, least=1, most=MAX_JOIN_ROWS), *keys
    )


def find_hot_keys(
    facts: DataFrame, columns: Sequence[str], n_rows: int | None = None
) -> dict[str, dict[int, int]]:
    """Find the hot keys of each integer column and the number of salts each key needs.

    A key is hot if it has over half an average partition's rows, so a column has at most two hot keys per partition.
    """
    n_rows = facts.count() if n_rows is None else n_rows
    n_partitions = _get_partition_count(facts, n_rows)
    n_sampled = min(n_rows, _SAMPLED_ROWS * n_partitions)
    sample = facts.select(*[column(name).cast("bigint") for name in columns]).sample(
        n_sampled / max(n_rows, 1), seed=1
    )
    counts = (
        sample.unpivot([], list(map(column, columns)), "name", "key")
        .dropna()
        .groupBy("name", "key")
        .count()
    )
    hot_threshold = max(1, n_sampled / n_partitions / 2)
    hot_keys = {name: {} for name in columns}
    for name, key, count in counts.filter(F.col("count") > hot_threshold).collect():
        hot_keys[name][key] = min(
            n_partitions, 4 ** math.ceil(math.log(2 * count / hot_threshold, 4))
        )
    return hot_keys


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot_keys: Mapping[int, int],
    also: Sequence[str] = (),
    spread_by: Column | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join `facts` to `lookup`, salting `hot_keys` and null keys and replicating the matching lookup rows.

    The result keeps the `_salt` column, derived from `spread_by` or, by default, the input partition ID. AQE
    cannot be relied on for this: it skips skew join optimization when the next step reuses the join's partitioning.
    Pass the row count of `facts` as `n_rows` to scale the number of partitions with the data.
    """
    salt_count = F.when(F.col(key).isNull(), _get_partition_count(facts, n_rows))
    for n in sorted(set(hot_keys.values())):
        salt_count = salt_count.when(
            isin_integers(key, [value for value in hot_keys if hot_keys[value] == n]), n
        )
    salt_count = salt_count.otherwise(1)
    salt = F.pmod(
        F.spark_partition_id() if spread_by is None else F.hash(spread_by), salt_count
    )
    replicas = lookup.filter(F.col(key).isNotNull()).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    join_keys = [key, *also, "_salt"]
    salted = repartition_by_row_count(
        facts.withColumn("_salt", salt), n_rows, *join_keys
    )
    return salted.join(
        repartition_by_row_count(replicas, n_rows, *join_keys), join_keys, how
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    small: bool | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join `facts` to a lookup table that is unique on the integer column `key` plus the extra join keys in `also`.

    Uses a broadcast join if the lookup table is small and a salted join otherwise. Pass `small` to skip the size check.
    """
    if fits_broadcast(lookup) if small is None else small:
        return facts.join(F.broadcast(lookup), [key, *also], how)
    return salted_join(
        facts, lookup, key, how, find_hot_keys(facts, [key])[key], also
    ).drop("_salt")


def _get_partition_count(df: DataFrame, n_rows: int) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / MAX_JOIN_ROWS),
    )


def _size_in_bytes(df: DataFrame) -> Column:
    size = F.count("*") * (8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.sum(F.octet_length(column(field.name))), F.lit(0))
    return size
