"""Streaming aggregate tables for the census topic. Results are independent of arrival order, triggers and restarts.

Each consumer has a `*_table` function that any job can use to read its current table from the output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallygraph.operators.encoding import (
    CategoryDictionary,
    assign_codes,
    unpivot_categories,
)
from tallygraph.operators.merging import get_latest_per_key
from tallygraph.operators.ordering import add_preceding_aggregates
from tallygraph.schemas import CENSUS_SCHEMA, INCOME_TASK, MESSAGE_KEY
from tallygraph.storage import join_path
from tallygraph.streaming.ingest import (
    ingest_and_aggregate,
    select_census_payloads,
    classify_messages,
)
from tallygraph.streaming.runner import Schedule
from tallygraph.streaming.totals import RunningTotals
from tallygraph.versions import VersionedFolder

TEXT_COLUMNS = tuple(
    field.name for field in CENSUS_SCHEMA if isinstance(field.dataType, StringType)
)

_HEALTH_COUNT_COLUMNS = ("n_messages", "n_malformed", "n_missing", "n_clean", "n_high")
_RECENCY_COLUMNS = ("sent_at", *MESSAGE_KEY)


def health_table(spark: SparkSession, output: str) -> RunningTotals:
    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS]
        )

    schema = StructType.fromDDL(
        ", ".join(
            [
                "hour_start timestamp_ntz",
                *(f"{name} bigint" for name in _HEALTH_COUNT_COLUMNS),
            ]
        )
    )
    return RunningTotals(
        spark, join_path(output, "totals"), schema, ["hour_start"], combine
    )


def hourly_health(
    messages: DataFrame, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Count malformed, incomplete and clean messages per UTC hour, including arbitrarily late arrivals.

    `n_high` counts clean messages with a high income, to help detect label drift.
    """
    status = F.col("status")
    is_high = F.col(INCOME_TASK.label) == "high"
    conditions = (
        F.lit(True),
        status == "malformed",
        status == "missing",
        status == "clean",
        (status == "clean") & is_high,
    )

    def to_partial_rows(df: DataFrame) -> DataFrame:
        return df.select(
            F.window("sent_at", "1 hour").start.alias("hour_start"),
            *_HEALTH_COUNT_COLUMNS,
        )

    flags = [
        condition.cast("int").alias(name)
        for name, condition in zip(_HEALTH_COUNT_COLUMNS, conditions, strict=True)
    ]
    flagged = classify_messages(messages).select(*MESSAGE_KEY, "sent_at", *flags)
    return ingest_and_aggregate(
        flagged,
        output,
        health_table(messages.sparkSession, output),
        to_partial_rows,
        schedule,
    )


def category_table(spark: SparkSession, output: str) -> RunningTotals:
    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("column_name", "category").agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_sent_at").alias("first_sent_at"),
        )

    schema = StructType.fromDDL(
        "column_name string, category string, n_records bigint, first_sent_at timestamp_ntz"
    )
    return RunningTotals(
        spark, join_path(output, "totals"), schema, ["column_name", "category"], combine
    )


def running_dictionary(
    messages: DataFrame,
    output: str,
    schedule: Schedule = Schedule(),
    keep_versions: int | None = 100,
) -> DataFrame:
    """Maintain a category dictionary over all clean messages, with each category's earliest event time.

    Every micro-batch publishes a version of `dictionary` under `output`, readable with `CategoryDictionary.load`.
    A loaded version stays readable until this run has published `keep_versions` newer ones.
    """
    spark = messages.sparkSession
    path = join_path(output, "dictionary")
    counts = category_table(spark, output)
    versions = VersionedFolder(spark, path, keep_versions)

    def to_partial_rows(df: DataFrame) -> DataFrame:
        unpivoted = unpivot_categories(df, TEXT_COLUMNS, keep=["sent_at"])
        return unpivoted.selectExpr(
            "column_name", "category", "1 AS n_records", "sent_at AS first_sent_at"
        )

    def select_clean_records(df: DataFrame) -> DataFrame:
        return (
            classify_messages(df)
            .filter(F.col("status") == "clean")
            .select(*MESSAGE_KEY, "sent_at", *TEXT_COLUMNS)
        )

    def publish_dictionary() -> CategoryDictionary:
        return CategoryDictionary(assign_codes(counts.read())).publish(versions)

    ingest_and_aggregate(
        select_census_payloads(messages),
        output,
        counts,
        to_partial_rows,
        schedule,
        select_clean_records,
        publish_dictionary,
    )
    return (
        CategoryDictionary.load(spark, path)
        if versions.versions()
        else publish_dictionary()
    ).table


def latest_record_table(spark: SparkSession, output: str) -> RunningTotals:
    def combine(versions: DataFrame) -> DataFrame:
        return get_latest_per_key(
            versions, INCOME_TASK.key, _RECENCY_COLUMNS, n_versions=F.sum("n_versions")
        )

    metadata_schema = StructType.fromDDL(
        "sent_at timestamp_ntz, partition_id bigint, msg_offset bigint, n_versions bigint"
    )
    return RunningTotals(
        spark,
        join_path(output, "totals"),
        StructType([*CENSUS_SCHEMA, *metadata_schema]),
        [INCOME_TASK.key],
        combine,
    )


def latest_records(
    messages: DataFrame, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Upsert the latest version of each census record, with its message count in `n_versions`.

    Versions are ordered by event time, so a late-arriving message never overwrites a newer one.
    """

    def to_partial_rows(df: DataFrame) -> DataFrame:
        return df.withColumn("n_versions", F.lit(1))

    def parse_records(df: DataFrame) -> DataFrame:
        return (
            classify_messages(df)
            .filter(F.col("status") != "malformed")
            .select(*CENSUS_SCHEMA.names, *_RECENCY_COLUMNS)
        )

    table = latest_record_table(messages.sparkSession, output)
    return ingest_and_aggregate(
        select_census_payloads(messages),
        output,
        table,
        to_partial_rows,
        schedule,
        parse_records,
    )


def audit_offsets(messages: DataFrame, late_after: str = "10 minutes") -> DataFrame:
    """Report redelivered, missing and late messages for each partition of a stored topic.

    A message is late if it was sent more than `late_after` before a message with a lower offset.
    """
    deduplicated = messages.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("n_rows"), F.max("sent_at").alias("sent_at")
    )
    offset = F.col("msg_offset")
    with_preceding = add_preceding_aggregates(
        deduplicated,
        ["msg_offset"],
        ["partition_id"],
        maxima={"previous_offset": offset, "latest_sent": F.col("sent_at")},
    )
    return with_preceding.groupBy("partition_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(offset - 1 > F.col("previous_offset")).alias("n_gaps"),
        (F.max(offset) - F.min(offset) - (F.count("*") - 1)).alias("n_missing"),
        F.count_if(
            F.col("sent_at") + F.expr(f"INTERVAL {late_after}") < F.col("latest_sent")
        ).alias("n_late"),
    )
