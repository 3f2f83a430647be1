"""Train an independent classifier for each batch of a stream. Records must be cleaned and have a `label` column.

Use this for jobs whose number of models grows with the stream. Each batch is fitted in a single task, so the batch
size determines task memory usage. Jobs with a fixed number of models use MLlib, regardless of batch size.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tallygraph.learning.batch_trees import MODEL_TYPE, fit_trees, predict_probabilities
from tallygraph.learning.boosting import Boosting, predicted_class
from tallygraph.operators.cleaning import select_columns
from tallygraph.session import partitions_for


def model_schema() -> StructType:
    return StructType.fromDDL(f"model_id bigint, n_train bigint, model {MODEL_TYPE}")


def fit_batch_models(
    train: DataFrame,
    features: Sequence[str],
    n_models: int,
    params: Boosting = Boosting(),
    even_bins: bool = False,
) -> DataFrame:
    """Fit one model per `model_id` in a single Spark stage. Each model has its own category encoding."""
    features, schema = list(features), model_schema()
    arrow_schema = to_arrow_schema(schema)
    hyperparams = (params.trees, params.depth, params.step, params.bins, even_bins)

    def fit_batch(batch: pa.Table) -> pa.Table:
        # Sort so that floating-point sums, and therefore tie-breaking between splits, are deterministic.
        batch = batch.sort_by([(name, "ascending") for name in (*features, "label")])
        model = fit_trees(
            batch.select(features), batch["label"].to_numpy(), *hyperparams
        )
        row = {
            "model_id": batch["model_id"][0].as_py(),
            "n_train": len(batch),
            "model": model,
        }
        return pa.Table.from_pylist([row], arrow_schema)

    # Batches are small in bytes but expensive to fit, so base the partition count on the number of batches.
    n_partitions = 2 * partitions_for(train.sparkSession, n_models, least=1, most=200)
    partitioned_df = select_columns(
        train, ["model_id", *features, "label"]
    ).repartition(n_partitions, "model_id")
    return partitioned_df.groupBy("model_id").applyInArrow(fit_batch, schema)


def apply_batch_models(
    records: DataFrame,
    models: DataFrame,
    group_key: str,
    features: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Score each bounded-size group of records with the `model` in `models` that matches on `group_key`.

    Returns `passthrough_columns` plus `probability` and `prediction`, which are null for groups with no model.
    """
    features, passthrough_columns = list(features), list(passthrough_columns)
    schema = StructType(
        [
            *[records.schema[name] for name in passthrough_columns],
            StructField("probability", DoubleType()),
        ]
    )

    def score_batch(batch: pa.Table, model_table: pa.Table) -> pa.Table:
        if len(batch) and len(model_table):
            probabilities = pa.array(
                predict_probabilities(
                    model_table["model"][0].as_py(), batch.select(features)
                )
            )
        else:
            probabilities = pa.nulls(len(batch), pa.float64())
        return batch.select(passthrough_columns).append_column(
            "probability", probabilities
        )

    input_df = select_columns(
        records, list(dict.fromkeys([group_key, *passthrough_columns, *features]))
    )
    scored = (
        input_df.groupBy(group_key)
        .cogroup(models.select(group_key, "model").groupBy(group_key))
        .applyInArrow(score_batch, schema)
    )
    return scored.withColumn("prediction", predicted_class(F.col("probability")))


def fit_and_test(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    n_models: int,
    params: Boosting = Boosting(),
    even_bins: bool = False,
) -> DataFrame:
    """For each `model_id`, fit on its `train` rows and predict its `test` rows, using one task per model.

    Returns `model_id`, `label` and `prediction`, omitting any `model_id` that has no training rows.
    """
    models = fit_batch_models(train, features, n_models, params, even_bins)
    scored = apply_batch_models(
        test, models, "model_id", features, ["model_id", "label"]
    )
    return scored.select("model_id", "label", "prediction").dropna(subset="prediction")
