"""Incrementally maintain page degrees from a stream of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.graph.model import ENDPOINT_COLUMNS, join_endpoints
from tallygraph.operators.joins import fits_broadcast, find_hot_keys, salted_join
from tallygraph.storage import join_path, stage_and_count
from tallygraph.streaming.runner import Schedule, run_stream
from tallygraph.streaming.totals import RunningTotals
from tallygraph.versions import Journal

# 2 ** 13 registers give a standard error of about 1.2% and use at most 8 kB per target, usually far less.
SKETCH_PRECISION = 13
STREAM_SALT_BUCKETS = 16
# Fraction of links sampled to detect hubs (hot keys). Sampling affects only work distribution, never the degrees.
_HUB_SAMPLE_FRACTION = 0.01


def degree_table(spark: SparkSession, output: str) -> RunningTotals:
    """Return the table that `compute_link_degrees` maintains under `output`. Safe to read while the stream runs."""

    def combine(changes: DataFrame) -> DataFrame:
        return changes.groupBy("id").agg(
            F.sum("in_degree").alias("in_degree"),
            F.sum("out_degree").alias("out_degree"),
            F.max("last_added_at").alias("last_added_at"),
        )

    schema = StructType.fromDDL(
        "id bigint, in_degree bigint, out_degree bigint, last_added_at timestamp_ntz"
    )
    return RunningTotals(spark, join_path(output, "degrees"), schema, ["id"], combine)


def compute_link_degrees(
    links: DataFrame, vertices: DataFrame, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Compute the exact `in_degree`, `out_degree` and `last_added_at` of each vertex with at least one link.

    Exact counts require keeping every distinct link between vertices in the state store. An aggregation is used instead
    of `dropDuplicates` so that duplicate links are merged before the shuffle. A link counts as new only in the
    micro-batch where its earliest and latest trigger timestamps are equal.
    """
    distinct_links = (
        _filter_links_by_vertices(
            links.dropna(subset=ENDPOINT_COLUMNS),
            vertices.select("id"),
            output,
            schedule,
        )
        .withColumn("trigger", F.current_timestamp())
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.max("added_at").alias("added_at"),
            (F.min("trigger") == F.max("trigger")).cast("int").alias("n_new"),
        )
    )
    degrees = degree_table(links.sparkSession, output)

    def update_degrees(updated_links: DataFrame, epoch: int) -> None:
        degree_deltas = updated_links.selectExpr(
            "stack(2, dst, n_new, 0, src, 0, n_new) AS (id, in_degree, out_degree)",
            "added_at AS last_added_at",
        )
        degrees.update(degrees.combine(degree_deltas), epoch)

    run_stream(distinct_links, output, update_degrees, schedule, mode="update")
    return degrees.read()


def estimate_table(spark: SparkSession, output: str) -> RunningTotals:
    """Return the table that `estimate_in_degrees` maintains under `output`. Safe to read while the stream runs."""

    def combine(versions: DataFrame) -> DataFrame:
        """Keep the latest estimate per target. Row counts only increase, so the highest marks the latest version."""
        latest_estimate = F.max_by("in_degree_estimate", "n_rows").alias(
            "in_degree_estimate"
        )
        return versions.groupBy("dst").agg(
            F.max("n_rows").alias("n_rows"), latest_estimate
        )

    schema = StructType.fromDDL("dst bigint, n_rows bigint, in_degree_estimate bigint")
    return RunningTotals(
        spark, join_path(output, "estimates"), schema, ["dst"], combine
    )


def estimate_in_degrees(
    links: DataFrame, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Compute the exact `n_rows` and a HyperLogLog estimate of the distinct source count for each `dst`.

    The state holds one bounded-size sketch per target, regardless of how many links point to it.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("src", SKETCH_PRECISION))
    targets = (
        links.dropna(subset=ENDPOINT_COLUMNS)
        .groupBy("dst")
        .agg(F.count("*").alias("n_rows"), estimate.alias("estimate"))
    )
    targets = targets.select(
        "dst", "n_rows", F.least("estimate", "n_rows").alias("in_degree_estimate")
    )
    estimates = estimate_table(links.sparkSession, output)
    run_stream(targets, output, estimates.update, schedule, mode="update")
    return estimates.read()


def _filter_links_by_vertices(
    links: DataFrame, vertex_ids: DataFrame, output: str, schedule: Schedule
) -> DataFrame:
    """Keep the streamed links whose endpoints are both in `vertex_ids`.

    For a backlog, only hubs are salted. An unbounded stream cannot be scanned for hubs in advance, so all ids are salted.
    """
    if fits_broadcast(vertex_ids):
        return join_endpoints(links, vertex_ids, "left_semi", small=True)
    if not schedule.every:
        hubs = _detect_backlog_hubs(links, output)
        row = F.struct(*links.columns)
        for endpoint in ENDPOINT_COLUMNS:
            links = salted_join(
                links,
                vertex_ids.toDF(endpoint),
                endpoint,
                "left_semi",
                hubs,
                spread_by=row,
            ).drop("_salt")
        return links
    salted_ids = vertex_ids.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALT_BUCKETS - 1)))
    )
    for endpoint in ENDPOINT_COLUMNS:
        links = links.withColumn(
            "salt", F.pmod(F.hash(*links.columns), F.lit(STREAM_SALT_BUCKETS))
        )
        links = links.join(
            salted_ids.toDF(endpoint, "salt"), [endpoint, "salt"], "left_semi"
        ).drop("salt")
    return links


def _detect_backlog_hubs(links: DataFrame, output: str) -> dict[int, int]:
    """Map each hub in the pending micro-batches to the number of salt buckets it needs.

    A look-ahead query reads each link's endpoints once and records the hubs under `output` so they survive a restart.
    """
    journal = Journal(links.sparkSession, join_path(output, "hubs"))
    last_processed_epoch = max(
        degree_table(links.sparkSession, output).changes.finished(), default=0
    )
    first_epoch = min(last_processed_epoch, len(journal.numbers()))

    def record_hubs(batch: DataFrame, epoch: int) -> None:
        if journal.get(epoch) is None:
            sample, n_sampled = stage_and_count(
                batch.sample(_HUB_SAMPLE_FRACTION, seed=1), "sampled-links"
            )
            hot_keys = find_hot_keys(sample, ENDPOINT_COLUMNS, n_sampled)
            journal.put(
                epoch,
                hubs=[
                    hub
                    for endpoint in ENDPOINT_COLUMNS
                    for hub in hot_keys[endpoint].items()
                ],
            )

    run_stream(
        links.select(*ENDPOINT_COLUMNS), join_path(output, "look_ahead"), record_hubs
    )
    # Sort so that a hub recorded more than once keeps its highest salt bucket count.
    return dict(
        sorted(
            hub
            for epoch in journal.numbers()[first_epoch:]
            for hub in journal.get(epoch)["hubs"]
        )
    )
