"""Exactly-once ingestion of a topic into a table.

A message can be redelivered, or arrive for the first time, days late. A watermark would drop late
messages, and `dropDuplicates` without one would keep every offset in executor state indefinitely. Deduplication
state is therefore stored in a table: each micro-batch is checked against a bitmap of the ingested offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.operators.cleaning import has_unknown
from tallygraph.schemas import CENSUS_SCHEMA, INCOME_TASK, MESSAGE_KEY, MESSAGES_SCHEMA
from tallygraph.sources.records import (
    CENSUS_MESSAGE_FORMAT,
    QUOTED_CENSUS_MESSAGE_FORMAT,
    RecordFormat,
    is_well_formed,
    parse_messages,
)
from tallygraph.storage import join_path
from tallygraph.streaming.epochs import EpochTable
from tallygraph.streaming.offsets import (
    offset_bit_mask,
    bitmap_table,
    merge_words,
    build_offset_bitmap,
    get_word_ranges,
    offset_word_index,
)
from tallygraph.streaming.runner import BatchHandler, Schedule, run_stream
from tallygraph.streaming.totals import RunningTotals


@dataclass(frozen=True)
class CensusLandingTables:
    """The census topic as three tables: all well-formed records, clean records, and quarantined malformed messages."""

    messages: DataFrame

    @property
    def records(self) -> DataFrame:
        return self._records(F.col("status") != "malformed")

    @property
    def clean(self) -> DataFrame:
        return self._records(F.col("status") == "clean")

    @property
    def quarantine(self) -> DataFrame:
        malformed = self.messages.filter(F.col("status") == "malformed")
        n_bytes = F.length("payload").cast("bigint").alias("n_bytes")
        return malformed.select(
            *MESSAGE_KEY,
            "sent_at",
            "reason",
            n_bytes,
            "n_fields",
            "bad_column",
            "payload",
        )

    def _records(self, condition: Column) -> DataFrame:
        return self.messages.filter(condition).select(
            *MESSAGE_KEY, "sent_at", *CENSUS_SCHEMA.names
        )


def select_census_payloads(messages: DataFrame) -> DataFrame:
    """Select the message envelope columns that the census consumers use."""
    return messages.select(*MESSAGE_KEY, "sent_at", "payload")


def classify_messages(
    messages: DataFrame, record_format: RecordFormat = CENSUS_MESSAGE_FORMAT
) -> DataFrame:
    """Parse census messages and add `status`: 'malformed', 'missing' if a value is unknown, or 'clean'."""
    null_checks = [
        F.col(name).isNull()
        for name in CENSUS_SCHEMA.names
        if record_format.empty_is_null
    ]
    is_missing = reduce(or_, null_checks, has_unknown(INCOME_TASK))
    status = (
        F.when(~is_well_formed(), "malformed")
        .when(is_missing, "missing")
        .otherwise("clean")
    )
    return parse_messages(messages, record_format).withColumn("status", status)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages. Redeliveries are exact copies, so whole rows are hashed and no sort is needed."""
    return messages.distinct()


class MessageTable(EpochTable):
    """The `messages` table under `output`, with an `offsets` bitmap index that has one bit per ingested message.

    The index has one row per 64 offsets, regardless of how many epochs ingested them, and a micro-batch reads only the
    buckets that its own offsets span. An epoch is added to the index when the next one starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, join_path(output, "messages"), schema, partition_by)
        self.output = output
        self.offsets = bitmap_table(spark, join_path(output, "offsets"))

    def unseen(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Deduplicate a micro-batch and drop the messages that earlier epochs have already ingested."""
        if epoch == 0:
            return deduplicate_messages(batch)
        self.offsets.update(build_offset_bitmap(self.read([epoch - 1])), epoch - 1)
        ingested_offsets = self.offsets.read(epoch, get_word_ranges(batch)).toDF(
            "_partition", "_word", "_bits"
        )
        same_word = (F.col("partition_id") == F.col("_partition")) & (
            offset_word_index() == F.col("_word")
        )
        is_bit_set = (
            F.col("_bits").bitwiseAND(offset_bit_mask(F.col("msg_offset"))) != 0
        )
        return deduplicate_messages(batch).join(
            ingested_offsets, same_word & is_bit_set, "left_anti"
        )

    def bitmap(self) -> DataFrame:
        """Return the offset bitmap of all ingested messages."""
        latest_epochs = self.finished()[-1:]
        words = build_offset_bitmap(self.read(latest_epochs))
        return (
            merge_words(words.union(self.offsets.read(before=latest_epochs[0])))
            if any(latest_epochs)
            else words
        )

    def consume(
        self,
        stream: DataFrame,
        schedule: Schedule = Schedule(),
        transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
        then: BatchHandler | None = None,
    ) -> None:
        """Append one row per message of a stream, which may have any columns in addition to the message key.

        `transform` converts new messages to table rows. Put any work that widens the rows there, so that it runs after
        the deduplication shuffle. `then` is called with the stored rows of each epoch.
        """

        def process_batch(batch: DataFrame, epoch: int) -> None:
            ingested = self.write(transform(self.unseen(batch, epoch)), epoch)
            if then is not None:
                then(ingested, epoch)

        run_stream(stream, self.output, process_batch, schedule)


def ingest_stream(
    stream: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
    then: BatchHandler | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Ingest a stream into the `MessageTable` under `output` and return all of the table's rows."""
    table = MessageTable(
        stream.sparkSession, output, transform(stream).schema, partition_by
    )
    table.consume(stream, schedule, transform, then)
    return table.read()


def read_ingested_offsets(spark: SparkSession, output: str) -> DataFrame:
    """Return the offset bitmap of the messages ingested under `output`."""
    return MessageTable(
        spark, output, StructType([MESSAGES_SCHEMA[name] for name in MESSAGE_KEY])
    ).bitmap()


def land_census(
    messages: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    quoted: bool = False,
) -> CensusLandingTables:
    """Ingest the census topic, partitioned by `status`. Malformed messages keep their raw payload.

    `quoted` messages are CSV records as written by `to_csv_line`, which can contain commas, quotes and nulls.
    """

    def parse(new_messages: DataFrame) -> DataFrame:
        parsed = classify_messages(
            new_messages,
            QUOTED_CENSUS_MESSAGE_FORMAT if quoted else CENSUS_MESSAGE_FORMAT,
        )
        return parsed.withColumn(
            "payload", F.when(F.col("status") == "malformed", F.col("payload"))
        )

    return CensusLandingTables(
        ingest_stream(
            select_census_payloads(messages),
            output,
            schedule,
            parse,
            partition_by=["status"],
        )
    )


def ingest_and_aggregate(
    stream: DataFrame,
    output: str,
    totals: RunningTotals,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    schedule: Schedule = Schedule(),
    transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
    then: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Ingest a stream under `output` and maintain `totals` over its distinct messages, calling `then` after each update.

    `pre_aggregate` maps ingested messages to partial aggregates that `totals` can merge associatively into one row per key.
    """

    def update_totals(ingested: DataFrame, epoch: int) -> None:
        totals.update(totals.combine(pre_aggregate(ingested)), epoch)
        then()

    ingest_stream(stream, output, schedule, transform, update_totals)
    return totals.read()
