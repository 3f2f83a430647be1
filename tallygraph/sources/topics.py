"""A common interface for message topics backed by Kafka or by a directory of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators.joins import broadcast_if_small
from tallygraph.operators.ordering import row_index_in_partition
from tallygraph.schemas import MESSAGES_SCHEMA
from tallygraph.session import create_small_df
from tallygraph.sources.tables import read_table_stream
from tallygraph.storage import (
    join_path,
    exists,
    is_complete,
    list_names,
    move,
    write_table,
)

DEFAULT_TOPIC = "test"

# Default micro-batch size limits, which bound how much of a large backlog is reprocessed after a failure.
FILES_PER_TRIGGER = 200
OFFSETS_PER_TRIGGER = 500_000_000

_OFFSET_RESET_KEY = "auto.offset.reset"


class Topic(Protocol):
    """A message topic. Reads start at the earliest offsets and follow `tallygraph.schemas.MESSAGES_SCHEMA`."""

    def append(self, payloads: DataFrame, job_id: str | None = None) -> int:
        """Append one unkeyed message per value of the binary `payload` column and return the message count."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently stored messages as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future messages as a stream."""

    def for_group(self, group: str) -> Topic:
        """Return this topic configured for the given consumer group."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports one publisher at a time. `client` holds the reader options."""

    path: str
    name: str = DEFAULT_TOPIC
    files_per_trigger: int | None = FILES_PER_TRIGGER
    messages_per_file: int = 5_000_000
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, payloads: DataFrame, job_id: str | None = None) -> int:
        """Append messages. With a `job_id`, they are published exactly once across reruns and partial failures.

        The job's files are fully written to a staging directory that readers ignore, then moved into the topic one by one.
        """
        if job_id is None:
            return self._write(payloads, self.path, "append")
        spark = payloads.sparkSession
        job_dir = join_path(self.path, "_jobs", job_id)
        staging_dir = join_path(job_dir, "files")
        count_path = join_path(job_dir, "count")
        if not is_complete(spark, count_path):
            write_table(
                create_small_df(
                    spark,
                    [(self._write(payloads, staging_dir, "overwrite"),)],
                    "n bigint",
                ),
                count_path,
            )
        for name in list_names(spark, staging_dir):
            if name.startswith("part-"):
                move(spark, join_path(staging_dir, name), join_path(self.path, name))
        return spark.read.parquet(count_path).first().n

    def _write(self, payloads: DataFrame, folder: str, mode: str) -> int:
        """Write one topic partition per task, so offsets need no shuffle and are stable across retries."""
        spark = payloads.sparkSession
        observation = Observation()
        with_offsets = payloads.select(
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            row_index_in_partition().alias("msg_offset"),
            "payload",
        )
        if exists(spark, self.path):
            end_offsets = (
                self.read(spark)
                .groupBy("partition_id")
                .agg((F.max("msg_offset") + 1).alias("end"))
            )
            with_offsets = with_offsets.join(
                broadcast_if_small(end_offsets), "partition_id", "left"
            )
            with_offsets = with_offsets.withColumn(
                "msg_offset", F.col("msg_offset") + F.coalesce("end", F.lit(0))
            )
        messages = with_offsets.withColumns(
            {
                "topic": F.lit(self.name),
                "sent_at": _to_utc_timestamp_ntz(F.current_timestamp()),
                "msg_key": F.lit(None).cast("binary"),
            }
        )
        writer = (
            messages.select(*MESSAGES_SCHEMA.names)
            .observe(observation, F.count("*").alias("n"))
            .write.mode(mode)
        )
        writer.option("maxRecordsPerFile", self.messages_per_file).parquet(folder)
        return observation.get["n"]

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGES_SCHEMA).options(**self.client).parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_table_stream(
            spark, self.path, MESSAGES_SCHEMA, self.files_per_trigger, self.client
        )

    def for_group(self, group: str) -> FolderTopic:
        return self


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; task or job retries may publish duplicates.

    `client` holds extra Kafka client settings, such as credentials, under their standard names. It is excluded from `repr`.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    offsets_per_trigger: int | None = OFFSETS_PER_TRIGGER
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, payloads: DataFrame, job_id: str | None = None) -> int:
        observation = Observation()
        values = payloads.select(F.col("payload").alias("value")).observe(
            observation, F.count("*").alias("n")
        )
        values.write.format("kafka").options(**self.sink_options()).save()
        return observation.get["n"]

    def read(self, spark: SparkSession) -> DataFrame:
        options = self.source_options() | {"startingOffsets": "earliest"}
        return normalize_kafka_columns(
            spark.read.format("kafka").options(**options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return normalize_kafka_columns(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def for_group(self, group: str) -> KafkaTopic:
        return replace(self, client={**self.client, "group.id": group})

    def source_options(self) -> dict[str, str]:
        """Spark keeps the position itself, so `auto.offset.reset` becomes its own option for a first start."""
        options = {
            "subscribe": self.name,
            "startingOffsets": self.client.get(_OFFSET_RESET_KEY, "earliest"),
        }
        if self.offsets_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(self.offsets_per_trigger)
        return self._client_options() | options

    def sink_options(self) -> dict[str, str]:
        return {"kafka.acks": "all", **self._client_options(), "topic": self.name}

    def _client_options(self) -> dict[str, str]:
        settings = {**self.client, "bootstrap.servers": self.servers}
        return {
            f"kafka.{name}": value
            for name, value in settings.items()
            if name != _OFFSET_RESET_KEY
        }


def open_topic(
    location: str,
    per_trigger: int | None = None,
    client: Mapping[str, str] | None = None,
) -> Topic:
    """Return a `KafkaTopic` for a `kafka://servers/name` location, otherwise a `FolderTopic`, with the `client` settings.

    `per_trigger` limits the micro-batch size, in messages for Kafka or in files for a directory.
    """
    url = urlsplit(location)
    client = dict(client or {})
    if url.scheme == "kafka":
        name = url.path.strip("/") or DEFAULT_TOPIC
        return KafkaTopic(url.netloc, name, per_trigger or OFFSETS_PER_TRIGGER, client)
    return FolderTopic(
        location, files_per_trigger=per_trigger or FILES_PER_TRIGGER, client=client
    )


def parse_client_settings(lines: Iterable[str]) -> dict[str, str]:
    """Parse `name=value` settings, skipping blank lines and full-line `#` comments."""
    entries = [
        line.partition("=")
        for line in map(str.strip, lines)
        if line and not line.startswith("#")
    ]
    if not all(name and separator for name, separator, _ in entries):
        raise ValueError("Every client setting must have the form name=value.")
    return {name.strip(): value.strip() for name, _, value in entries}


def normalize_kafka_columns(rows: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source to match `MESSAGES_SCHEMA`."""
    return rows.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        "topic",
        _to_utc_timestamp_ntz(F.col("timestamp")).alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def publish_messages(
    df: DataFrame, line: Column, topic: Topic, job_id: str | None = None
) -> int:
    """Publish `line` as a newline-terminated UTF-8 message for each row. Return the count once all are written."""
    return topic.append(
        df.select(F.concat(line, F.lit("\n")).cast("binary").alias("payload")), job_id
    )


def read_message_stream(
    spark: SparkSession,
    location: str,
    per_trigger: int | None = None,
    client: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic at `location`; see `open_topic`."""
    return open_topic(location, per_trigger, client).stream(spark)


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Add the decoded payload as `payload_text` and its size as `n_bytes`."""
    payload = F.col("payload")
    return messages.withColumns(
        {
            "payload_text": payload.cast("string"),
            "n_bytes": F.length(payload).cast("bigint"),
        }
    )


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
