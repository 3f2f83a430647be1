"""Deduplication and upserts for merging incoming batches into existing tables."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return functools.reduce(lambda acc, df: acc.unionByName(df), frames)


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, with optional aggregates over all of the key's rows.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key and name not in aggregates]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest.select(key, "_latest.*", *aggregates)


def upsert_records(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert `updates` into `target`, inserting new keys and overwriting matched records in full, including with nulls.

    Both inputs must have one row per key. `action` is 'inserted', 'updated' or 'unchanged'.
    """
    joined, old, new = _join_on_key(target, updates, key)
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull() & (old != new), "updated")
        .otherwise("unchanged")
    )
    merged = joined.select(
        key, F.coalesce(new, old).alias("_merged"), action.alias("action")
    )
    return merged.select(key, "_merged.*", "action")


def upsert_non_null_values(
    target: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Upsert `updates` into `target` column by column, keeping the existing value where the update is null.

    Both inputs must have one row per key. `action` is 'inserted', 'merged' or 'kept'.
    """
    joined, old, new = _join_on_key(target, updates, key)
    action = (
        F.when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("merged")
    )
    merged_cols = [
        F.coalesce(new[name], old[name]).alias(name)
        for name in target.columns
        if name != key
    ]
    return joined.select(key, *merged_cols, action.alias("action"))


def _join_on_key(target: DataFrame, updates: DataFrame, key: str):
    record = F.struct(*[name for name in target.columns if name != key])
    joined = target.select(key, record.alias("_old")).join(
        updates.select(key, record.alias("_new")), key, "full"
    )
    return joined, F.col("_old"), F.col("_new")
