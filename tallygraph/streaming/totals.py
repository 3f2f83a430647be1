"""Incrementally maintained keyed tables, whose update cost scales with the new data rather than the full history.

Each micro-batch appends its partial aggregates to `changes`. These are periodically compacted into a snapshot: a
manifest of `buckets`, each holding a key range. Compaction rewrites only the buckets whose range contains a changed
key and references the others in place. A lookup reads only the buckets that cover its keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.operators.ordering import add_preceding_aggregates
from tallygraph.session import create_small_df
from tallygraph.storage import join_path, delete_owned_dir, stage_and_count, write_table
from tallygraph.streaming.epochs import EpochTable

# Changes are compacted into a snapshot after this many micro-batches.
SNAPSHOT_EVERY = 32
# Approximate maximum number of keys per bucket. Buckets under a quarter of this size are merged at the next compaction.
BUCKET_ROWS = 2_000_000

_SNAPSHOT_BUCKET_COLUMNS = ("snapshot", "bucket")


class RunningTotals:
    """A merge-on-read table with one row per `key`. `combine` reduces any set of partial aggregates to that form.

    Reads merge the latest snapshot with the epochs committed after it, and do not require a running consumer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.combine = combine
        key_schema = StructType([schema[name] for name in key])
        manifest_schema = (
            StructType.fromDDL("snapshot bigint, bucket int, n_rows bigint")
            .add("low", key_schema)
            .add("high", key_schema)
        )
        self.changes = EpochTable(spark, join_path(path, "changes"), schema)
        self.snapshots = EpochTable(
            spark, join_path(path, "snapshots"), manifest_schema
        )
        self._buckets = join_path(path, "buckets")
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def update(self, partial_rows: DataFrame, epoch: int) -> DataFrame:
        """Write an epoch's partial aggregates, compact if due, and return the stored rows."""
        stored = self.changes.write(partial_rows, epoch)
        if (epoch + 1) % SNAPSHOT_EVERY == 0 and (
            previous_snapshot := self._newest_snapshot()
        ) < epoch:
            self._fold(previous_snapshot, epoch)
        return stored

    def read(
        self, before: int | None = None, ranges: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to epoch `before`.

        `ranges` prunes buckets by key, with struct bounds `low` and `high`. Only rows within the ranges are reliable.
        """
        snapshot = self._newest_snapshot(before)
        return self._combined(
            self._buckets_of(snapshot, ranges), self._changes(snapshot, before)
        )

    def _fold(self, previous_snapshot: int, epoch: int) -> None:
        """Compact changes into a new snapshot. Retain the previous one for in-flight readers and expire older ones."""
        changes = self._changes(previous_snapshot, epoch + 1)
        key = F.struct(*self.key)
        stale_buckets = self._buckets_of(
            previous_snapshot,
            changes.select(key.alias("low"), key.alias("high")),
            BUCKET_ROWS // 4,
        )
        merged, n_rows = stage_and_count(
            self._combined(stale_buckets, changes), "merged-buckets"
        )
        n_buckets = max(1, math.ceil(n_rows / BUCKET_ROWS))
        bucketed = merged.repartitionByRange(n_buckets, *self.key).withColumn(
            "bucket", F.spark_partition_id()
        )
        snapshot_dir = join_path(self._buckets, f"snapshot={epoch}")
        stored = write_table(
            bucketed.sortWithinPartitions("bucket", *self.key),
            snapshot_dir,
            partition_by=["bucket"],
        )
        manifest = stored.groupBy(
            F.lit(epoch).cast("bigint").alias("snapshot"), "bucket"
        ).agg(
            F.count("*").alias("n_rows"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        if previous_snapshot >= 0:
            stale_df = create_small_df(
                self.spark, stale_buckets, "snapshot bigint, bucket int"
            )
            manifest = manifest.unionByName(
                self.snapshots.read([previous_snapshot]).join(
                    stale_df, list(_SNAPSHOT_BUCKET_COLUMNS), "left_anti"
                )
            )
        self.snapshots.write(manifest, epoch)

        self.changes.retire(before=previous_snapshot + 1)
        self.snapshots.retire(before=previous_snapshot)
        for bucket_dir in self._written & self._replaced:
            delete_owned_dir(self.spark, bucket_dir)
        self._written -= self._replaced
        self._written |= {self._folder(epoch, bucket) for bucket in range(n_buckets)}
        self._replaced = {self._folder(*bucket) for bucket in stale_buckets}

    def _buckets_of(
        self, snapshot: int, ranges: DataFrame | None, min_bucket_rows: int = 0
    ) -> list[Row]:
        """List a snapshot's buckets, optionally pruned to those overlapping `ranges` or under `min_bucket_rows`."""
        if snapshot < 0:
            return []
        manifest = self.snapshots.read([snapshot])
        if ranges is not None and len(manifest.take(2)) > 1:
            manifest = _mark_overlaps(manifest, ranges).filter(
                F.col("overlaps") | (F.col("n_rows") < min_bucket_rows)
            )
        return manifest.select(*_SNAPSHOT_BUCKET_COLUMNS).collect()

    def _combined(self, buckets: Sequence[Row], changes: DataFrame) -> DataFrame:
        if buckets:
            reader = self.spark.read.schema(self.schema)
            changes = reader.parquet(
                *[self._folder(*bucket) for bucket in buckets]
            ).unionByName(changes)
        return self.combine(changes)

    def _changes(self, snapshot: int, before: int | None) -> DataFrame:
        return self.changes.read(self.changes.finished(snapshot + 1, before))

    def _newest_snapshot(self, before: int | None = None) -> int:
        return max(self.snapshots.finished(before=before), default=-1)

    def _folder(self, snapshot: int, bucket: int) -> str:
        return join_path(self._buckets, f"snapshot={snapshot}", f"bucket={bucket}")


def _mark_overlaps(buckets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flag buckets that overlap any range, using a sweep line over the sorted endpoints to avoid a range join.

    A bucket `overlaps` if more ranges start at or before its last key than end before its first key.
    """
    endpoints = F.posexplode(F.array("low", "high")).alias("is_high", "key")
    # `turn` breaks ties on equal keys: range starts (0), then bucket bounds (1), then range ends (2).
    range_events = ranges.select(endpoints).withColumn("turn", 2 * F.col("is_high"))
    bucket_events = buckets.select(
        *_SNAPSHOT_BUCKET_COLUMNS, "n_rows", endpoints
    ).withColumn("turn", F.lit(1))
    counts = {
        "n_begun": (F.col("turn") == 0).cast("int"),
        "n_ended": (F.col("turn") == 2).cast("int"),
    }
    running_counts = add_preceding_aggregates(
        bucket_events.unionByName(range_events, allowMissingColumns=True),
        ["key", "turn"],
        sums=counts,
    )
    overlaps = (F.max("n_begun") > F.min("n_ended")).alias("overlaps")
    return (
        running_counts.filter(F.col("turn") == 1)
        .groupBy(*_SNAPSHOT_BUCKET_COLUMNS, "n_rows")
        .agg(overlaps)
    )
