"""Train on an unbounded topic in fixed-size rounds, with one model per batch, evaluated on the round's last batch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.learning.boosting import Boosting, with_label
from tallygraph.learning.per_batch import fit_and_test
from tallygraph.operators.joins import broadcast_if_small
from tallygraph.operators.metrics import (
    CLASSIFICATION_SCORES,
    CONFUSION_COUNTS,
    classification_metrics,
)
from tallygraph.schemas import INCOME_TASK
from tallygraph.session import partitions_for
from tallygraph.storage import checkpoint, join_path, scratch_scope, stage
from tallygraph.streaming.arrivals import ArrivalQueue
from tallygraph.streaming.batch_learning import write_model_reports
from tallygraph.streaming.batches import BATCH_SIZE, batch_of
from tallygraph.streaming.epochs import EpochTable
from tallygraph.streaming.ingest import select_census_payloads, classify_messages
from tallygraph.streaming.runner import Schedule


def round_metrics_table(spark: SparkSession, output: str) -> EpochTable:
    """Return the metrics table that `train_in_rounds` writes under `output`, partitioned by training round."""
    count_fields = [
        f"{name} bigint"
        for name in ("n_messages", "n_clean", "n_positive", *CONFUSION_COUNTS)
    ]
    score_fields = [f"{name} double" for name in CLASSIFICATION_SCORES.values()]
    schema = StructType.fromDDL(
        ", ".join(["round_no bigint", "batch_no int", *count_fields, *score_fields])
    )
    return EpochTable(spark, join_path(output, "metrics"), schema, unit="round")


def train_in_rounds(
    messages: DataFrame,
    output: str,
    round_size: int,
    batch_size: int = BATCH_SIZE,
    params: Boosting = Boosting(),
    schedule: Schedule = Schedule(),
    max_rounds: int | None = None,
) -> DataFrame:
    """Split the census stream into rounds of `round_size` messages in arrival order, and train as each round fills.

    A round's last batch is its holdout set, and each remaining batch trains a classifier. The positive class is the
    most frequent income among the round's clean messages. Once the available input is consumed, the final partial
    round is also scored, and is overwritten later. The job stops early after `max_rounds` more rounds, and a restart
    resumes from the next round. Writes `metrics` and `reports`.

    Rounds that fill in the same trigger are trained together, with one task per batch.
    """
    queue = ArrivalQueue(select_census_payloads(messages), output, round_size)
    metrics, reports_path = round_metrics_table(
        messages.sparkSession, output
    ), join_path(output, "reports")
    n_scored = _count_scored_messages(metrics, round_size)
    message_limit = (
        math.inf
        if max_rounds is None
        else (n_scored // round_size + max_rounds) * round_size
    )

    def score_up_to(n_messages: int) -> None:
        nonlocal n_scored
        arrival_range = range(
            n_scored - n_scored % round_size, min(n_messages, message_limit)
        )
        if n_scored < arrival_range.stop:
            rounds = range(
                arrival_range.start // round_size + 1,
                (arrival_range.stop - 1) // round_size + 2,
            )
            with scratch_scope():
                scores = _compute_round_metrics(
                    queue.messages(arrival_range),
                    arrival_range,
                    round_size,
                    batch_size,
                    params,
                )
                write_model_reports(
                    scores.withColumnRenamed("round_no", "round"),
                    reports_path,
                    "batch_no",
                    within="round",
                )
                metrics.write_several(scores, F.col("round_no"), rounds)
            n_scored = arrival_range.stop

    score_up_to(queue.n_full * round_size)
    queue.consume(
        schedule,
        then=lambda epoch: score_up_to(queue.n_full * round_size),
        caught_up=lambda: score_up_to(queue.n_numbered),
        until=None if max_rounds is None else lambda: n_scored >= message_limit,
    )
    return metrics.read(metrics.finished())


def _count_scored_messages(metrics: EpochTable, round_size: int) -> int:
    """Count the messages covered by stored metrics. A round's metrics are written last, so they mark it as complete."""
    if not (scored_rounds := metrics.finished()):
        return 0
    return (scored_rounds[-1] - 1) * round_size + metrics.read(
        scored_rounds[-1:]
    ).select(F.sum("n_messages")).first()[0]


def _compute_round_metrics(
    messages: DataFrame,
    arrival_range: range,
    round_size: int,
    batch_size: int,
    params: Boosting,
) -> DataFrame:
    """Compute metrics for every round in `arrival_range`, fitting all models in a single stage."""
    round_no = F.col("round_no")
    batch_no = F.col("batch_no")
    batches_per_round = math.ceil(round_size / batch_size)
    batch_keys = {"round_no": batch_of(F.col("arrival_no"), round_size)}
    batch_keys["batch_no"] = batch_of(
        F.col("arrival_no") % round_size, batch_size
    ).cast("int")
    parsed = classify_messages(messages).withColumns(
        {**batch_keys, "is_clean": F.col("status") == "clean"}
    )
    parsed = stage(
        parsed.select(
            *batch_keys, "is_clean", *INCOME_TASK.features, INCOME_TASK.label
        ),
        "rounds",
    )

    label_counts = (
        parsed.filter("is_clean")
        .dropna(subset=INCOME_TASK.label)
        .groupBy("round_no", INCOME_TASK.label)
        .count()
    )
    majority_label = F.min_by(
        INCOME_TASK.label, F.struct(-F.col("count"), INCOME_TASK.label)
    ).alias("majority")
    majority_by_round = broadcast_if_small(
        label_counts.groupBy("round_no").agg(majority_label)
    )
    labelled = with_label(
        parsed.join(majority_by_round, "round_no", "left"),
        INCOME_TASK,
        F.col("majority"),
    )

    last_index = (
        F.least(
            F.lit(arrival_range.stop) - (round_no - 1) * round_size, F.lit(round_size)
        )
        - 1
    )
    holdout_no = batch_of(last_index, batch_size).cast("int")
    model_id = (round_no - 1) * batches_per_round + batch_no
    train = labelled.filter(F.col("is_clean") & (batch_no < holdout_no)).withColumn(
        "model_id", model_id
    )
    holdouts = labelled.filter(
        F.col("is_clean") & (batch_no == holdout_no) & (holdout_no > 1)
    )
    test = holdouts.withColumn(
        "batch_no", F.explode(F.sequence(F.lit(1), holdout_no - 1))
    )
    test = test.withColumn("model_id", model_id)
    n_models = math.ceil(len(arrival_range) / round_size) * batches_per_round
    predictions = fit_and_test(
        train, test, INCOME_TASK.features, n_models, params, even_bins=True
    )
    scores = classification_metrics(
        predictions, "label", "prediction", by=["model_id"]
    ).drop("n_records")

    batch_counts = labelled.groupBy(*batch_keys).agg(
        F.count("*").alias("n_messages"),
        F.count_if("is_clean").alias("n_clean"),
        F.count_if(F.col("is_clean") & (F.col("label") == 0)).alias("n_positive"),
    )
    batch_metrics = batch_counts.withColumn("model_id", model_id).join(
        scores, "model_id", "left"
    )
    # If the holdout has no clean messages, a model's confusion counts are 0 rather than null.
    has_model = (batch_no < holdout_no) & (F.col("n_clean") > 0)
    batch_metrics = batch_metrics.withColumns(
        {
            name: F.when(has_model, F.coalesce(name, F.lit(0)))
            for name in CONFUSION_COUNTS
        }
    )
    # Each batch is written to its own file, so derive the partition count from the number of batches.
    return checkpoint(
        batch_metrics.repartition(
            partitions_for(messages.sparkSession, n_models, least=20, most=500),
            round_no,
        )
    )
