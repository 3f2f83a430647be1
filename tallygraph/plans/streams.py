"""Queries over the census topic and the link stream. Each runs until all available input is processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallygraph.jobs import census
from tallygraph.jobs.pages import vertices_to_pages
from tallygraph.plans.inputs import (
    read_census_stream,
    read_link_stream,
    read_stored_vertices,
)
from tallygraph.schemas import CENSUS_SCHEMA, MESSAGE_KEY
from tallygraph.sources.records import parse_records
from tallygraph.sources.tables import read_table
from tallygraph.sources.topics import FolderTopic
from tallygraph.storage import new_scratch_path
from tallygraph.streaming import batch_learning, batches, links, live, monitors
from tallygraph.streaming.ingest import (
    select_census_payloads,
    deduplicate_messages,
    land_census,
)
from tallygraph.streaming.runner import Schedule
from tallygraph.streaming.training_rounds import train_in_rounds

# Declared message count of the census topic.
DECLARED_MESSAGES = 48_842


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed messages into a typed table with exactly-once semantics."""
    return land_census(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "ingest")
    ).records


def stream_quoted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as quoted CSV records, preserving commas, quotes and nulls in field values."""
    ingest_result = land_census(
        read_census_stream(spark, data_dir),
        new_scratch_path(spark, "ingest"),
        quoted=True,
    )
    return ingest_result.records.drop("sent_at")


def topic_backfill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's current contents in one batch job, to backfill an ingested table without a consumer."""
    messages = select_census_payloads(read_table(spark, data_dir, "census_messages"))
    return parse_records(deduplicate_messages(messages), on_error="drop")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route unparseable messages to a quarantine table with their raw payload and failure reason."""
    ingest_result = land_census(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "ingest")
    )
    return ingest_result.quarantine.drop("sent_at", "payload")


def census_file_to_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the census files through a topic into a clean table, stopping and restarting the consumer once."""
    lines = read_table(spark, data_dir, "census_lines")
    output_path = new_scratch_path(spark, "relay")
    # Split the topic across several files so that the first run consumes only part of it.
    messages_per_file = min(FolderTopic.messages_per_file, lines.count() // 4 + 1)
    topic = FolderTopic(
        new_scratch_path(spark, "topic"), messages_per_file=messages_per_file
    )
    census.relay_census(
        lines,
        replace(topic, files_per_trigger=1),
        output_path,
        Schedule(single_trigger=True),
    )
    return census.relay_census(lines, topic, output_path)


def stream_latest_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert census records into a table, keeping the latest version of each by `sent_at`."""
    latest = monitors.latest_records(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "latest")
    )
    return latest.select(*CENSUS_SCHEMA.names, "sent_at", "n_versions")


def stream_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, incomplete and clean messages per hour."""
    return monitors.hourly_health(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "health")
    )


def stream_running_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one category dictionary for the whole stream, so that all batches can share an encoding."""
    return monitors.running_dictionary(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "dictionary")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for redelivered, missing and late messages."""
    return monitors.audit_offsets(read_table(spark, data_dir, "census_messages"))


def stream_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message an ordinal and write batches of 7,000, marking the last batch as the holdout."""
    batched_messages = batches.write_batches(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "batches")
    )
    return batched_messages.select(*MESSAGE_KEY, "ordinal", "batch_id", "is_holdout")


def stream_partition_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each partition independently into batches of 7,000 messages and summarise each batch."""
    return batches.partition_batches(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "batches")
    )


def stream_bounded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume up to the declared number of messages and report each partition's resume offset."""
    return batches.bounded_ingest(
        read_census_stream(spark, data_dir),
        new_scratch_path(spark, "bounded"),
        DECLARED_MESSAGES,
    )


def stream_arrival_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into batches of 7,000 in arrival order, emitting each as soon as it is full."""
    batched_messages = live.arrival_batches(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "arrivals")
    )
    return batched_messages.select(
        *MESSAGE_KEY, "sent_at", "arrival_no", "batch_id", "is_released"
    )


def stream_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode and vectorise each batch independently, and write the prepared batches."""
    return batch_learning.write_prepared_batches(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "features")
    )


def stream_live_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode and vectorise each batch of 7,000 in arrival order, as soon as it is full."""
    return live.prepare_stream_batches(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "live-features")
    )


def stream_shared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all batches with one dictionary fitted on the batches before the holdout, for consistent encoding."""
    output_path = new_scratch_path(spark, "features")
    return batch_learning.write_prepared_batches(
        read_census_stream(spark, data_dir), output_path, encoding="shared"
    )


def batch_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category encoding conflicts that would make a batch's model misinterpret the holdout."""
    return batch_learning.code_conflicts(_read_stored_batches(spark, data_dir))


def batch_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each batch's category distribution from that of the whole stream."""
    return batch_learning.category_drift(_read_stored_batches(spark, data_dir))


def stream_batch_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on each of the first six batches, and evaluate each model on the last batch."""
    return census.train_batch_models(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "batch-models")
    )


def stream_training_rounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each round of 48,842 messages, train one classifier per batch and evaluate it on the round's last batch."""
    return train_in_rounds(
        read_census_stream(spark, data_dir),
        new_scratch_path(spark, "training"),
        DECLARED_MESSAGES,
    )


def stream_next_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on each batch and evaluate it on the next batch."""
    consumed_batches = batch_learning.consume_in_batches(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return batch_learning.next_batch_validation(consumed_batches)


def stream_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by training set size, using the last seventh of the topic as the holdout."""
    return batch_learning.slice_learning_curve(_read_stored_batches(spark, data_dir))


def stream_income_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a classifier trained on the stored table, and score the topic with the saved model."""
    training_records = read_table(spark, data_dir, "census_records")
    return census.score_topic(
        training_records,
        read_census_stream(spark, data_dir),
        new_scratch_path(spark, "scoring"),
    )


def stream_live_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after each full batch, and score each message with the latest model trained before it."""
    return live.retrain_and_score(
        read_census_stream(spark, data_dir), new_scratch_path(spark, "live")
    )


def stream_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the exact degrees of the stored pages from the link stream."""
    vertices = read_stored_vertices(spark, data_dir)
    return vertices_to_pages(
        links.compute_link_degrees(
            read_link_stream(spark, data_dir),
            vertices,
            new_scratch_path(spark, "degrees"),
        )
    )


def stream_in_degree_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages linking to each target, without keeping the links in state."""
    return links.estimate_in_degrees(
        read_link_stream(spark, data_dir), new_scratch_path(spark, "estimates")
    )


def _read_stored_batches(spark: SparkSession, data_dir: str) -> batches.Batches:
    return batch_learning.stored_batches(read_table(spark, data_dir, "census_messages"))
