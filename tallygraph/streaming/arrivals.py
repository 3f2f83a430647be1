"""Assign arrival-order sequence numbers to a topic's messages while reading it in bounded triggers.

A message's arrival time is the maximum `sent_at` in its partition up to and including its offset; ties are broken by
partition and offset. Triggers need not follow that order: they can read backlog files in any order, or read one
partition far ahead of another.

To handle this, a look-ahead query first records where each pending segment, such as a file, starts in each partition.
It reads no payloads from files and does no sorting. A partition's frontier is the start of its earliest unread segment.
Each trigger ingests its messages, numbers those that arrive before every frontier, and buffers the keys of the rest in
a hold-back table. Assigned numbers never change. A late message, published after its successors have been numbered,
gets the next available number.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.operators.merging import union_all
from tallygraph.operators.ordering import (
    add_row_index_and_count,
    add_preceding_aggregates,
)
from tallygraph.schemas import MESSAGE_KEY
from tallygraph.storage import join_path
from tallygraph.streaming.batches import batch_of
from tallygraph.streaming.epochs import EpochTable
from tallygraph.streaming.ingest import MessageTable
from tallygraph.streaming.runner import Schedule, run_stream
from tallygraph.versions import Journal

# Non-file sources deliver each partition in order, so each range of 2 ** 12 offsets is treated as a segment.
_SEGMENT_BITS = 12
# Arrival times are computed in blocks of 2 ** 12 offsets to bound the window size regardless of partition size.
_BLOCK_BITS = 12

# Row kinds in the queue: the arrival time of a partition's last numbered message, its frontier, and its messages.
_CLOCK, _FRONTIER, _MESSAGE = range(3)

_SEGMENTS_SCHEMA = "segment bigint, partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, n_rows bigint"
_QUEUED_SCHEMA = "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, kind int, landed_in bigint"
_POSITIONS_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrival_no bigint, batch_id bigint"
)


@dataclass(frozen=True)
class EpochProgress:
    """Progress at the end of an epoch. `landed_in` lists the ingestion epochs of the messages it numbered."""

    size: int
    n_numbered: int = 0
    n_announcements: int = 0
    n_frontiers: int = 0
    landed_in: Sequence[int] = ()


class ArrivalQueue:
    """Splits a stream into batches of `size` messages in arrival order.

    Under `output`, `messages` stores the deduplicated messages and `places` stores their `arrival_no` and `batch_id`.
    """

    def __init__(self, stream: DataFrame, output: str, size: int):
        spark = stream.sparkSession

        def create_table(name: str, ddl: str) -> EpochTable:
            return EpochTable(spark, join_path(output, name), StructType.fromDDL(ddl))

        file_name = F.input_file_name()
        segment = F.when(file_name != "", F.xxhash64(file_name)).otherwise(
            F.shiftright("msg_offset", _SEGMENT_BITS)
        )
        self.stream = stream.withColumn("_segment", segment)
        self.output = output
        self.size = size
        self._landed = MessageTable(spark, output, stream.schema)
        self._places = create_table("places", _POSITIONS_SCHEMA)
        self._announced = create_table("announced", _SEGMENTS_SCHEMA)
        self._unread = create_table("unread", _SEGMENTS_SCHEMA)
        self._held = create_table("held_back", _QUEUED_SCHEMA)
        self._notes = Journal(spark, join_path(output, "progress"))
        self._drained = Journal(spark, join_path(output, "drained"))
        self._progress = lru_cache(self._read_progress)
        self._n_epochs = max(self._notes.numbers(), default=-1) + 1
        if (stored_size := self._progress(self._n_epochs - 1).size) != size:
            raise ValueError(
                f"{output} was begun with {stored_size} messages to a batch, not {size}."
            )

    @property
    def n_numbered(self) -> int:
        return self._progress(self._n_epochs - 1).n_numbered

    @property
    def n_full(self) -> int:
        """The number of full batches."""
        return self.n_numbered // self.size

    def numbered_in(self, epoch: int) -> range:
        return range(
            self._progress(epoch - 1).n_numbered, self._progress(epoch).n_numbered
        )

    def filled_in(self, epoch: int) -> range:
        arrival_range = self.numbered_in(epoch)
        return range(
            arrival_range.start // self.size + 1, arrival_range.stop // self.size + 1
        )

    def messages(self, arrival_range: range) -> DataFrame:
        """Return the messages in `arrival_range` with their positions, reading only the epochs that contain them."""

        def get_end(epoch: int) -> int:
            return self._progress(epoch).n_numbered

        epochs = range(self._n_epochs if arrival_range else 0)
        first = bisect_right(epochs, arrival_range.start, key=get_end)
        last = bisect_left(epochs, arrival_range.stop, key=get_end)
        epochs = epochs[first : last + 1]
        positions = self._places.read(epochs).filter(
            F.col("arrival_no").between(arrival_range.start, arrival_range.stop - 1)
        )
        ingest_epochs = sorted(
            {
                ingest_epoch
                for epoch in epochs
                for ingest_epoch in self._progress(epoch).landed_in
            }
        )
        return self._landed.read(ingest_epochs).join(positions, list(MESSAGE_KEY))

    def batches(self, batch_ids: range, since: int = 0) -> DataFrame:
        """Return the messages in the given batches, starting at arrival number `since`."""
        return self.messages(
            range(
                max(since, (batch_ids.start - 1) * self.size),
                (batch_ids.stop - 1) * self.size,
            )
        )

    def consume(
        self,
        schedule: Schedule = Schedule(),
        then: Callable[[int], object] = lambda epoch: None,
        caught_up: Callable[[], object] = lambda: None,
        until: Callable[[], bool] | None = None,
    ) -> None:
        """Run the stream, calling `then` after each epoch and `caught_up` whenever the available input is exhausted.

        `until` is a stop condition checked between triggers. An epoch replayed after a crash keeps its arrival numbers.
        """

        def process_batch(batch: DataFrame, epoch: int) -> None:
            if epoch >= self._n_epochs:
                self._advance(batch, epoch)
            then(epoch)

        run_schedule = Schedule(
            single_trigger=schedule.single_trigger or until is not None
        )
        for _ in schedule.ticks(self.stream.sparkSession):
            self._look_ahead()
            has_more = True
            while has_more:
                if until is not None and until():
                    return
                has_more = (
                    run_stream(self.stream, self.output, process_batch, run_schedule)
                    and run_schedule.single_trigger
                )
                if has_more and schedule.single_trigger:
                    return
            self._require_all_read()
            caught_up()

    def _look_ahead(self) -> None:
        def record_segments(batch: DataFrame, epoch: int) -> None:
            self._announced.write(_merge_segments(_to_segments(batch, 1)), epoch)

        run_stream(
            self.stream.select("_segment", *MESSAGE_KEY, "sent_at"),
            join_path(self.output, "look_ahead"),
            record_segments,
        )

    def _advance(self, batch: DataFrame, epoch: int) -> None:
        previous = self._progress(epoch - 1)
        kind = F.col("kind")
        ordinal = F.col("ordinal")
        look_ahead_epochs = self._announced.finished(first=previous.n_announcements)
        frontiers = self._frontiers(batch, epoch, look_ahead_epochs)
        new_messages = self._landed.write(
            self._landed.unseen(batch.drop("_segment"), epoch), epoch
        )
        new_messages = new_messages.selectExpr(
            *MESSAGE_KEY, "sent_at", f"{_MESSAGE} AS kind", f"{epoch}L AS landed_in"
        )
        queued = union_all(
            [self._held.read([epoch - 1] if epoch else []), frontiers, new_messages]
        )
        queued = queued.withColumn("block", F.shiftright("msg_offset", _BLOCK_BITS))
        blocks = _compute_block_max_times(queued)
        ordered, n_queued = add_row_index_and_count(
            _with_arrival_times(queued, blocks), ["arrives", *MESSAGE_KEY, "kind"]
        )
        n_frontiers, first_frontier = (
            ordered.filter(kind == _FRONTIER)
            .select(F.count("*"), F.min(ordinal))
            .first()
        )
        n_ready = first_frontier if n_frontiers else n_queued

        ready = ordered.filter(ordinal < n_ready)
        metrics = Observation()
        arrival_no = ordinal + previous.n_numbered
        positions = ready.withColumns(
            {"arrival_no": arrival_no, "batch_id": batch_of(arrival_no, self.size)}
        )
        self._places.write(
            positions.observe(metrics, F.collect_set("landed_in").alias("landed_in")),
            epoch,
        )
        if n_frontiers:
            buffered = ordered.filter((ordinal >= n_ready) & (kind == _MESSAGE))
            times = queued.filter(kind == _CLOCK).select("partition_id", "sent_at")
            times = times.union(ready.select("partition_id", "arrives"))
        else:
            # Every message has been numbered, so the block maxima give each partition's latest arrival time.
            buffered = ordered.limit(0)
            times = blocks.selectExpr("partition_id", "latest AS sent_at")
        clocks = times.groupBy("partition_id").agg(
            F.max("sent_at").alias("sent_at"), F.lit(_CLOCK).alias("kind")
        )
        self._held.write(buffered.unionByName(clocks, allowMissingColumns=True), epoch)

        n_announcements = previous.n_announcements + len(look_ahead_epochs)
        progress = EpochProgress(
            self.size,
            previous.n_numbered + n_ready,
            n_announcements,
            n_frontiers,
            metrics.get["landed_in"],
        )
        self._notes.put(epoch, **asdict(progress))
        self._n_epochs = epoch + 1
        self._unread.retire(before=epoch)
        self._held.retire(before=epoch)

    def _frontiers(
        self, batch: DataFrame, epoch: int, look_ahead_epochs: Sequence[int]
    ) -> DataFrame:
        """Store each segment's unread row count and return the first unread message of each partition.

        A segment that is consumed before the look-ahead records it has a negative count until then.
        """
        carryover = self._unread.read([epoch - 1] if epoch else [])
        if self._drained.get(epoch - 1) is not None:
            carryover = carryover.filter(F.col("n_rows") < 0)
        net_counts = _merge_segments(
            union_all(
                [
                    carryover,
                    self._announced.read(look_ahead_epochs),
                    _to_segments(batch, -1),
                ]
            )
        )
        unread = self._unread.write(
            net_counts.filter(F.col("n_rows") != 0), epoch
        ).filter(F.col("n_rows") > 0)
        return unread.groupBy("partition_id").agg(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("sent_at", "msg_offset").alias("sent_at"),
            F.lit(_FRONTIER).alias("kind"),
            F.lit(None).cast("bigint").alias("landed_in"),
        )

    def _require_all_read(self) -> None:
        """Raise once if the input is exhausted while segments are still unread. A restart skips those segments."""
        last_epoch = self._n_epochs - 1
        if (
            self._progress(last_epoch).n_frontiers
            and self._drained.get(last_epoch) is None
        ):
            self._drained.put(last_epoch)
            raise RuntimeError(
                "Messages were removed from the topic before they could be read."
            )

    def _read_progress(self, epoch: int) -> EpochProgress:
        return (
            EpochProgress(**self._notes.get(epoch))
            if epoch >= 0
            else EpochProgress(self.size)
        )


def _compute_block_max_times(queued: DataFrame) -> DataFrame:
    """Return the maximum `sent_at` of each block (`latest`) and of the preceding blocks in its partition (`earlier`)."""
    blocks = queued.groupBy("partition_id", "block").agg(
        F.max("sent_at").alias("latest")
    )
    return add_preceding_aggregates(
        blocks, ["block"], ["partition_id"], maxima={"earlier": F.col("latest")}
    )


def _with_arrival_times(queued: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the frontier and message rows with their arrival time in `arrives`.

    A clock row seeds each block's running maximum with the maximum of the preceding blocks.
    """
    clocks = blocks.selectExpr(
        "partition_id", "block", "earlier AS sent_at", f"{_CLOCK} AS kind"
    )
    block_window = Window.partitionBy("partition_id", "block").orderBy(
        "msg_offset", "kind"
    )
    arrival_time = F.max("sent_at").over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timestamped = queued.unionByName(clocks, allowMissingColumns=True).withColumn(
        "arrives", arrival_time
    )
    return timestamped.filter(F.col("kind") != _CLOCK).drop("block")


def _to_segments(messages: DataFrame, sign: int) -> DataFrame:
    return messages.selectExpr(
        "_segment AS segment", *MESSAGE_KEY, "sent_at", f"{sign}L AS n_rows"
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Aggregate to one row per segment and partition, with its first message and net row count."""
    return segments.groupBy("segment", "partition_id").agg(
        F.min("msg_offset").alias("msg_offset"),
        F.min_by("sent_at", "msg_offset").alias("sent_at"),
        F.sum("n_rows").alias("n_rows"),
    )
