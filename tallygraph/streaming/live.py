"""Incremental batch preparation, model training and scoring on the live census topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.learning.boosting import Boosting, Classifier, with_label
from tallygraph.learning.per_batch import (
    apply_batch_models,
    fit_batch_models,
    model_schema,
)
from tallygraph.operators.encoding import get_most_frequent_value
from tallygraph.operators.ordering import add_preceding_aggregates
from tallygraph.schemas import CENSUS_SCHEMA, INCOME_TASK, MESSAGE_KEY
from tallygraph.session import create_small_df
from tallygraph.storage import (
    checkpoint,
    join_path,
    is_complete,
    list_names,
    scratch_scope,
    stage,
    write_table,
)
from tallygraph.streaming.arrivals import ArrivalQueue
from tallygraph.streaming.batch_learning import prepare_each_batch
from tallygraph.streaming.batches import BATCH_SIZE
from tallygraph.streaming.epochs import EpochTable
from tallygraph.streaming.ingest import (
    select_census_payloads,
    classify_messages,
    ingest_stream,
)
from tallygraph.streaming.runner import Schedule
from tallygraph.versions import VersionedFolder

# Number of versions of the trailing partial batch that a running consumer retains for readers.
SHORT_BATCH_VERSIONS = 100


def arrival_batches(
    stream: DataFrame,
    output: str,
    size: int = BATCH_SIZE,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Number the messages in arrival order and release each batch in the micro-batch that fills it.

    In addition to the `ArrivalQueue` tables, `released` under `output` lists the full batches. Returns the numbered
    messages with their `arrival_no`, `batch_id` and `is_released`.
    """
    spark = stream.sparkSession
    queue = ArrivalQueue(stream, output, size)
    released = EpochTable(
        spark, join_path(output, "released"), StructType.fromDDL("batch_id bigint")
    )

    def release_batches(epoch: int) -> None:
        if full_ids := queue.filled_in(epoch):
            released.write(
                spark.range(full_ids.start, full_ids.stop, numPartitions=1).toDF(
                    "batch_id"
                ),
                epoch,
            )

    queue.consume(schedule, release_batches)
    return queue.messages(range(queue.n_numbered)).withColumn(
        "is_released", F.col("batch_id") <= queue.n_full
    )


def prepare_stream_batches(
    messages: DataFrame,
    output: str,
    size: int = BATCH_SIZE,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Clean, encode and assemble each batch in the micro-batch that fills it, so training can start immediately.

    Full batches are written to `prepared` under `output` and are immutable. Whenever the consumer catches up, the
    trailing partial batch is re-encoded and published as a version of `last_batch`. Records parsed beyond the last full
    batch are buffered in `leftovers` to avoid rereading their payloads. Returns the result of `read_prepared_batches`.
    """
    spark, queue = messages.sparkSession, ArrivalQueue(
        select_census_payloads(messages), output, size
    )
    prepared_table, pending_table = _prepared_table(
        spark, output
    ), _pending_records_table(spark, output)
    partial_store, n_published = (
        VersionedFolder(spark, join_path(output, "last_batch"), SHORT_BATCH_VERSIONS),
        None,
    )

    def load_clean_records(batch_ids: range) -> DataFrame:
        """Return the clean records of the given batches. Buffered records lost in a crash are reread from the queue."""
        buffered_epochs = [
            epoch
            for epoch in pending_table.finished()[-1:]
            if queue.filled_in(epoch).stop == batch_ids.start
        ]
        unparsed = queue.batches(
            batch_ids,
            since=queue.numbered_in(buffered_epochs[0]).stop if buffered_epochs else 0,
        )
        parsed = _filter_clean_messages(unparsed.repartition("batch_id")).select(
            *pending_table.schema.names
        )
        return stage(parsed.unionByName(pending_table.read(buffered_epochs)), "filled")

    def write_full_batches(epoch: int) -> None:
        if (full_ids := queue.filled_in(epoch)) and not is_complete(
            spark, prepared_table.folder(epoch)
        ):
            clean = load_clean_records(range(full_ids.start, full_ids.stop + 1))
            is_full = F.col("batch_id") < full_ids.stop
            prepared_table.write(prepare_each_batch(clean.filter(is_full)), epoch)
            pending_table.write(clean.filter(~is_full), epoch)
            pending_table.retire(before=epoch)

    def publish_partial_batch() -> None:
        nonlocal n_published
        if n_published != queue.n_numbered:
            with scratch_scope(), partial_store.publishing() as path:
                write_table(
                    prepare_each_batch(
                        load_clean_records(range(queue.n_full + 1, queue.n_full + 2))
                    ),
                    path,
                )
            n_published = queue.n_numbered

    queue.consume(schedule, write_full_batches, publish_partial_batch)
    return read_prepared_batches(spark, output)


def read_prepared_batches(spark: SparkSession, output: str) -> DataFrame:
    """Read the batches that `prepare_stream_batches` has written under `output`.

    Safe to call while the stream runs. No batch is returned twice.
    """
    table = _prepared_table(spark, output)
    partial_store = VersionedFolder(spark, join_path(output, "last_batch"))
    last_batch = (
        spark.read.schema(table.schema).parquet(partial_store.folder())
        if partial_store.versions()
        else table.read([])
    )
    epochs = table.finished()
    return table.read(epochs).unionByName(
        last_batch.filter(F.col("batch_id") > _get_latest_batch_id(table, epochs))
    )


def retrain_and_score(
    messages: DataFrame,
    output: str,
    majority_class: str | None = None,
    size: int = BATCH_SIZE,
    params: Boosting = Boosting(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Fit a classifier whenever a batch fills, and score each clean message with the latest model from an earlier batch.

    Messages served by the stored model are scored and written before any training starts. Class 0 is the income label
    `majority_class`, by default the most frequent one in the first full batch with a clean message. `model_id` is the
    batch that the model was trained on. It and the scores are null until the first model exists, and `label` is null
    until class 0 is known. The `models` and `predictions` tables are stored under `output`.
    """
    spark = messages.sparkSession
    queue = ArrivalQueue(select_census_payloads(messages), output, size)
    models = EpochTable(spark, join_path(output, "models"), model_schema())
    classes = EpochTable(
        spark, join_path(output, "classes"), StructType.fromDDL("majority string")
    )
    base_ddl = "partition_id bigint, msg_offset bigint, batch_id bigint, model_id bigint, label int"
    predictions = EpochTable(
        spark,
        join_path(output, "predictions"),
        StructType.fromDDL(f"{base_ddl}, probability double, prediction int"),
    )

    def resolve_majority_class(epoch: int, full_batches: DataFrame) -> str | None:
        if stored_epochs := classes.epochs(before=epoch):
            return classes.read(stored_epochs).first().majority
        if (
            first_batch_id := full_batches.select(F.min("batch_id")).first()[0]
        ) is None:
            return None
        most_frequent = get_most_frequent_value(
            full_batches.filter(F.col("batch_id") == first_batch_id), INCOME_TASK.label
        )
        classes.write(create_small_df(spark, [(most_frequent,)], classes.schema), epoch)
        return most_frequent

    def process_epoch(epoch: int) -> None:
        full_ids = queue.filled_in(epoch)
        latest_model = _get_latest_model(models, before=epoch)
        arrival_range = queue.numbered_in(epoch)
        # Join the payloads to their positions and parse them once for all training and scoring in this epoch.
        clean = _filter_clean_messages(
            queue.messages(
                range(
                    (full_ids.start - 1) * size if full_ids else arrival_range.start,
                    arrival_range.stop,
                )
            )
        )
        clean = stage(
            clean.select(
                *MESSAGE_KEY,
                "arrival_no",
                "batch_id",
                *INCOME_TASK.features,
                INCOME_TASK.label,
            ),
            "clean",
        )
        in_full_batch = F.col("batch_id") < full_ids.stop
        negative_class = (
            resolve_majority_class(epoch, clean.filter(in_full_batch))
            if majority_class is None
            else majority_class
        )
        labelled = with_label(clean, INCOME_TASK, negative_class)
        labelled = labelled.withColumn(
            "label", F.when(F.lit(negative_class is not None), F.col("label"))
        )

        def score_batches(batch_ids: range, candidates: DataFrame, phase: int) -> None:
            model_map = _get_latest_model_per_batch(batch_ids, candidates)
            in_range = F.col("batch_id").between(batch_ids.start, batch_ids.stop - 1)
            rows = labelled.filter(
                in_range & (F.col("arrival_no") >= arrival_range.start)
            ).join(model_map, "batch_id")
            keep_cols = [*MESSAGE_KEY, "batch_id", "model_id", "label"]
            scored = apply_batch_models(
                rows,
                model_map.join(candidates, "model_id"),
                "batch_id",
                INCOME_TASK.features,
                keep_cols,
            )
            # Each micro-batch has two prediction directories: one written before training and one after.
            predictions.write(scored, 2 * epoch + phase)

        score_batches(range(full_ids.start, full_ids.start + 1), latest_model, 0)
        if full_ids:
            train = labelled.filter(in_full_batch).withColumn(
                "model_id", F.col("batch_id")
            )
            new_models = models.write(
                fit_batch_models(train, INCOME_TASK.features, len(full_ids), params),
                epoch,
            )
            score_batches(
                range(full_ids.start + 1, full_ids.stop + 1),
                latest_model.unionByName(new_models),
                1,
            )

    queue.consume(schedule, process_epoch)
    return predictions.read()


def score_stream(
    messages: DataFrame,
    classifier: Classifier,
    output: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Score each clean message once with a fixed classifier, appending to the `messages` table under `output`."""
    clean = _filter_clean_messages(messages).select(*MESSAGE_KEY, *CENSUS_SCHEMA.names)
    scored = classifier.score(clean).select(
        *MESSAGE_KEY, classifier.task.key, "label", "probability", "prediction"
    )
    return ingest_stream(scored, output, schedule)


def _prepared_table(spark: SparkSession, output: str) -> EpochTable:
    schema = "partition_id bigint, msg_offset bigint, batch_id bigint, features array<double>, label double"
    return EpochTable(
        spark, join_path(output, "prepared"), StructType.fromDDL(schema), ["batch_id"]
    )


def _pending_records_table(spark: SparkSession, output: str) -> EpochTable:
    position_schema = StructType.fromDDL(
        "partition_id bigint, msg_offset bigint, batch_id bigint"
    )
    census_fields = [
        CENSUS_SCHEMA[name] for name in (*INCOME_TASK.features, INCOME_TASK.label)
    ]
    return EpochTable(
        spark,
        join_path(output, "leftovers"),
        StructType([*position_schema, *census_fields]),
    )


def _get_latest_batch_id(prepared_table: EpochTable, epochs: Sequence[int]) -> int:
    """Return the highest `batch_id` with rows in the given epochs, or 0, based on partition directory names."""
    for epoch in reversed(epochs):
        names = list_names(prepared_table.spark, prepared_table.folder(epoch))
        if batch_ids := [
            int(name.removeprefix("batch_id="))
            for name in names
            if name.startswith("batch_id=")
        ]:
            return max(batch_ids)
    return 0


def _filter_clean_messages(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).filter(F.col("status") == "clean")


def _get_latest_model(models: EpochTable, before: int) -> DataFrame:
    """Return the latest model fitted before the given epoch as a single row, or an empty DataFrame."""
    for epoch in reversed(models.epochs(before=before)):
        if not (epoch_models := models.read([epoch])).isEmpty():
            return epoch_models.orderBy(F.desc("model_id")).limit(1)
    return models.read([])


def _get_latest_model_per_batch(batch_ids: range, models: DataFrame) -> DataFrame:
    """Return the highest `model_id` below each `batch_id`. A batch with no clean messages produces no model."""
    batches = models.sparkSession.range(batch_ids.start, batch_ids.stop).toDF(
        "batch_id"
    )
    trained = models.select(
        F.col("model_id").alias("batch_id"), F.col("model_id").alias("trained")
    )
    timeline = batches.join(trained, "batch_id", "full")
    latest_models = add_preceding_aggregates(
        timeline, ["batch_id"], maxima={"model_id": F.col("trained")}
    )
    in_range = F.col("batch_id").between(batch_ids.start, batch_ids.stop - 1)
    return checkpoint(latest_models.filter(in_range).select("batch_id", "model_id"))
