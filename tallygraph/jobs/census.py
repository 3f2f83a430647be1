"""Batch and streaming jobs for census files and the topic their lines are published to."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.learning.boosting import Boosting, Classifier
from tallygraph.learning.classification import (
    TRAIN_SHARE,
    classification_pipeline,
    count_correct,
    fit_with_holdout,
)
from tallygraph.learning.drift import feature_drift
from tallygraph.operators.cleaning import clean_records, columns_of_type
from tallygraph.operators.encoding import CategoryDictionary, assemble_features
from tallygraph.operators.merging import get_latest_per_key, upsert_records
from tallygraph.operators.metrics import CLASSIFICATION_SCORES
from tallygraph.operators.splitting import sides, train_test_split
from tallygraph.schemas import CENSUS_SCHEMA, INCOME_TASK, LINE_KEY
from tallygraph.session import create_small_df
from tallygraph.sources.lines import drop_header_lines
from tallygraph.sources.records import CENSUS_FILE_FORMAT, load_records
from tallygraph.sources.reports import format_metrics_report, write_report
from tallygraph.sources.topics import Topic, publish_messages
from tallygraph.storage import (
    join_path,
    is_complete,
    require_no_path_overlap,
    write_table,
)
from tallygraph.streaming.batch_learning import (
    consume_in_batches,
    per_batch_models,
    write_model_reports,
)
from tallygraph.streaming.batches import BATCH_SIZE
from tallygraph.streaming.ingest import land_census
from tallygraph.streaming.live import score_stream
from tallygraph.streaming.runner import Schedule
from tallygraph.versions import VersionedFolder


def train_income_classifier(
    lines: DataFrame, output: str, params: Boosting = Boosting()
) -> DataFrame:
    """Train on 80% of the cleaned records from census files, and evaluate the model on the rest.

    Writes `census` (the typed records and the quarantined lines), `metrics` and the text `report`.
    """
    records = load_records(
        lines, CENSUS_FILE_FORMAT, join_path(output, "census")
    ).records
    metrics = write_table(
        classification_pipeline(records, INCOME_TASK, params),
        join_path(output, "metrics"),
    )
    write_report(
        format_metrics_report(metrics, CLASSIFICATION_SCORES),
        join_path(output, "report"),
    )
    return metrics


def merge_deliveries(existing: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Upsert census files into the existing records. The latest line for each key replaces the entire record.

    Writes `delivery` (the typed records and the quarantined lines) and the merged table `records`.
    """
    require_no_path_overlap(existing, join_path(output, "records"))
    incoming = load_records(
        lines, CENSUS_FILE_FORMAT, join_path(output, "delivery")
    ).records
    merged = upsert_records(
        existing.select(*CENSUS_SCHEMA.names),
        get_latest_per_key(incoming, INCOME_TASK.key, LINE_KEY),
        INCOME_TASK.key,
    )
    return write_table(merged, join_path(output, "records"))


def promote_income_model(
    existing: DataFrame,
    lines: DataFrame,
    models: str,
    output: str,
    params: Boosting = Boosting(),
) -> DataFrame:
    """Retrain after a delivery, and promote the challenger only if it beats the champion on holdout accuracy.

    The champion is the latest version under `models`; if there is none, one is first fitted on the existing table.
    The train/test split is determined by record key, so test records never leak into a version fitted by this job.
    Writes the outputs of `merge_deliveries`, the table `comparison`, the text `report` and, last, the new version.
    Saving fails if the champion was replaced concurrently, since the challenger was never compared with its successor.
    """

    def clean_and_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
        return sides(
            train_test_split(
                clean_records(records, INCOME_TASK),
                TRAIN_SHARE,
                INCOME_TASK.key,
                params.seed,
            )
        )

    spark = existing.sparkSession
    if not Classifier.is_saved(spark, models):
        fit_with_holdout(
            clean_records(existing, INCOME_TASK), INCOME_TASK, params
        ).classifier.save(spark, models)
    train, test = clean_and_split(merge_deliveries(existing, lines, output))
    version = VersionedFolder(spark, models).newest()
    champion = Classifier.load(spark, models, INCOME_TASK, version)
    challenger = champion.refit(train, params)
    old_counts, new_counts = (
        count_correct(classifier.score(test)) for classifier in (champion, challenger)
    )
    is_better = new_counts.n_correct > old_counts.n_correct
    rows = [
        ("old", clean_and_split(existing)[0].count(), *old_counts[:3], not is_better),
        ("new", train.count(), *new_counts[:3], is_better),
    ]
    schema = "model string, n_train bigint, n_test bigint, n_class0 bigint, n_correct bigint, is_kept boolean"
    comparison = write_table(
        create_small_df(spark, rows, schema), join_path(output, "comparison")
    )
    report = format_metrics_report(
        comparison, {name: name for name in comparison.columns[1:]}
    )
    write_report(report, join_path(output, "report"), title="model")
    if is_better:
        challenger.save(spark, models, based_on=version)
    return comparison


def check_delivery_drift(
    existing: DataFrame, lines: DataFrame, models: str, output: str
) -> DataFrame:
    """Measure drift between cleaned incoming and existing records, using the current model's bins and encodings.

    Writes `delivery` (the typed records and the quarantined lines) and the table `drift`, with one row per feature.
    """
    current_model = Classifier.load(existing.sparkSession, models, INCOME_TASK)
    incoming = load_records(
        lines, CENSUS_FILE_FORMAT, join_path(output, "delivery")
    ).records
    drift = feature_drift(
        current_model,
        clean_records(existing, INCOME_TASK),
        clean_records(incoming, INCOME_TASK),
    )
    return write_table(drift, join_path(output, "drift"))


def encode_delivery(existing: DataFrame, incoming: DataFrame, output: str) -> DataFrame:
    """Encode incoming records as feature vectors, using category codes fitted on the cleaned existing records.

    The codes are saved as `dictionary`, and the saved copy is applied. `n_unseen` counts a record's
    feature values that are missing from the dictionary; an unseen label becomes null.
    """
    dictionary = CategoryDictionary.fit(clean_records(existing, INCOME_TASK)).save(
        join_path(output, "dictionary")
    )
    string_cols = columns_of_type(existing)
    encoded = dictionary.encode(clean_records(incoming, INCOME_TASK), string_cols)
    is_unseen = {name: F.col(name) == dictionary.size(name) for name in string_cols}
    return assemble_features(encoded, INCOME_TASK.features).select(
        *LINE_KEY,
        "features",
        F.when(
            ~is_unseen.pop(INCOME_TASK.label), F.col(INCOME_TASK.label).cast("double")
        ).alias("label"),
        sum((unseen.cast("int") for unseen in is_unseen.values()), F.lit(0)).alias(
            "n_unseen"
        ),
    )


def publish_lines(lines: DataFrame, topic: Topic, job_id: str | None = None) -> int:
    """Publish every non-header line unchanged, and return the message count once all are stored."""
    return publish_messages(drop_header_lines(lines), F.col("line_text"), topic, job_id)


def relay_census(
    lines: DataFrame, topic: Topic, output: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Ingest census files into a table through a dedicated topic, and return the clean records.

    The job can be restarted at any point. Its job ID is derived from `output`, so a folder topic receives each
    line exactly once. If the `published` marker exists, only the consumer is resumed. Once the topic is fully
    consumed, the job fails unless every message has landed as clean, missing or malformed.
    """
    spark = lines.sparkSession
    marker_path = join_path(output, "published")
    if not is_complete(spark, marker_path):
        job_id = hashlib.sha256(marker_path.encode()).hexdigest()[:32]
        write_table(
            create_small_df(
                spark, [(publish_lines(lines, topic, job_id),)], "n_messages bigint"
            ),
            marker_path,
        )
    landing = land_census(topic.stream(spark), output, schedule)
    if not schedule.single_trigger:
        n_published = spark.read.parquet(marker_path).first().n_messages
        status_counts = dict(landing.messages.groupBy("status").count().collect())
        if sum(status_counts.values()) != n_published:
            raise RuntimeError(
                f"{n_published} messages were published, but the table accounts for {status_counts}."
            )
    return landing.clean.select(*CENSUS_SCHEMA.names)


def train_batch_models(
    messages: DataFrame,
    output: str,
    size: int = BATCH_SIZE,
    n_train: int = 6,
    params: Boosting = Boosting(),
) -> DataFrame:
    """Consume all available census messages, train one model per early batch, and evaluate each on the last batch.

    Writes the landed `messages`, the table `metrics`, and a folder of `reports` for each model.
    """
    batch_metrics = per_batch_models(
        consume_in_batches(messages, output, size), n_train, params
    )
    metrics = write_table(
        batch_metrics.drop("n_positive"), join_path(output, "metrics")
    )
    write_model_reports(metrics, join_path(output, "reports"), per="batch_id")
    return metrics


def score_topic(
    existing: DataFrame,
    messages: DataFrame,
    output: str,
    params: Boosting = Boosting(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Score the census stream with a classifier trained on the existing records and saved as `model`.

    The saved model is reused on restart, so all predictions in the table come from the same model.
    """
    spark = existing.sparkSession
    model_path = join_path(output, "model")
    if not Classifier.is_saved(spark, model_path):
        Classifier.fit(clean_records(existing, INCOME_TASK), INCOME_TASK, params).save(
            spark, model_path
        )
    return score_stream(
        messages, Classifier.load(spark, model_path, INCOME_TASK), output, schedule
    )
