"""Run a streaming query with a `foreachBatch` handler."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import settings
from tallygraph.storage import join_path, scratch_scope

BatchHandler = Callable[[DataFrame, int], object]

# RocksDB keeps state on executor disks rather than the heap, and changelog checkpointing uploads only the changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a consumer. By default, it processes the input available at startup and then stops.

    every: keep running, triggering a micro-batch at this interval, such as "30 seconds".
    single_trigger: stop after one micro-batch, even if more input is available.
    """

    every: str | None = None
    single_trigger: bool = False

    def ending(self) -> Schedule:
        """Validate and return this schedule for a job that requires bounded input."""
        if self.every:
            raise ValueError(
                "This job needs its input to end. For an endless topic, cut batches in order of arrival."
            )
        return self

    def ticks(self, spark: SparkSession) -> Iterator[None]:
        """Yield immediately and then once per interval, for consumers that process available input in several steps."""
        start_time = time.monotonic()
        yield
        while self.every and not self.single_trigger:
            interval = (
                spark.range(1).select(F.expr(f"INTERVAL {self.every}")).first()[0]
            )
            time.sleep(max(0, start_time + interval.total_seconds() - time.monotonic()))
            start_time = time.monotonic()
            yield


def run_stream(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    schedule: Schedule = Schedule(),
    mode: str = "append",
) -> int:
    """Call `handler(batch_df, epoch)` for each micro-batch, and return the batch count once the stream stops.

    After a crash the last epoch is replayed with the same rows, so `handler` must be idempotent.
    """
    spark, n_batches = stream.sparkSession, 0

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        nonlocal n_batches
        with scratch_scope():
            handler(batch_df, epoch)
        n_batches += 1

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", join_path(output, "checkpoint")
    )
    if schedule.single_trigger or schedule.every:
        writer = writer.trigger(
            processingTime="1 day" if schedule.single_trigger else schedule.every
        )
    else:
        writer = writer.trigger(availableNow=True)
    with settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        },
    ):
        query = writer.foreachBatch(process_batch).start()
    try:
        while not query.awaitTermination(0.1):
            # A trigger reports progress after it commits its micro-batch or finds no input.
            if schedule.single_trigger and query.recentProgress:
                break
    finally:
        query.stop()
    return n_batches
