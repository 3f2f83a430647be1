"""Consumer groups: named readers of a topic, each with its own offsets and output table."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.numbers import zero_if_null
from tallygraph.schemas import MESSAGES_SCHEMA
from tallygraph.sources.topics import Topic
from tallygraph.storage import join_path
from tallygraph.streaming.ingest import MessageTable
from tallygraph.streaming.offsets import WORD_KEY, build_offset_bitmap
from tallygraph.streaming.runner import Schedule
from tallygraph.versions import Journal


@dataclass(frozen=True)
class GroupRun:
    """The messages consumed in one run (`taken`) and the bitmap of all offsets the group has consumed (`holds`)."""

    group: str
    taken: DataFrame
    holds: DataFrame

    def summary(self) -> DataFrame:
        """Return the message count, byte count and offset range for each partition this run consumed from."""
        return self.taken.groupBy("partition_id").agg(
            F.count("*").alias("n_taken"),
            F.coalesce(F.sum(F.length("payload")), F.lit(0)).alias("n_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )

    def report(self, messages: DataFrame) -> DataFrame:
        """Return the summary for every partition of `messages`, with the consumer lag in `n_behind`.

        Lag is computed by comparing bitmaps, so offset gaps and redeliveries do not inflate it.
        """
        joined = build_offset_bitmap(messages).join(
            self.holds.withColumnRenamed("bits", "held"), list(WORD_KEY), "left"
        )
        n_unconsumed = F.bit_count(
            F.col("bits").bitwiseAND(F.bitwise_not(zero_if_null("held")))
        )
        consumer_lag = joined.groupBy("partition_id").agg(
            F.sum(n_unconsumed).alias("n_behind")
        )
        return consumer_lag.join(self.summary(), "partition_id", "full").select(
            "partition_id",
            F.lit(self.group).alias("group_id"),
            *map(zero_if_null, ("n_taken", "n_bytes")),
            "first_offset",
            "last_offset",
            zero_if_null("n_behind"),
        )


class ConsumerGroup:
    """A consumer group that stores its offsets and `messages` table in `group=<name>` under `output`."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        if not re.fullmatch(r"[A-Za-z0-9._-]+", name):
            raise ValueError(
                "A group's name consists of ASCII letters, digits, dots, hyphens and underscores."
            )
        self.spark = spark
        self.name = name
        path = join_path(output, f"group={name}")
        self.messages = MessageTable(spark, path, MESSAGES_SCHEMA)
        self._runs = Journal(spark, join_path(path, "runs"))

    def consume(self, topic: Topic, schedule: Schedule = Schedule()) -> GroupRun:
        """Ingest each unconsumed message exactly once. A new group starts from the earliest offsets.

        Messages ingested by a run that crashed are attributed to the next run.
        """
        first_epoch = max(self._runs.numbers(), default=0)
        self.messages.consume(topic.for_group(self.name).stream(self.spark), schedule)
        if epochs := self.messages.finished(first_epoch):
            self._runs.put(epochs[-1] + 1)
        return GroupRun(self.name, self.messages.read(epochs), self.messages.bitmap())
