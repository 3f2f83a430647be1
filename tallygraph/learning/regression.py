"""Evaluation and comparison of elastic-net models.

When many models are needed, a single aggregation computes means and covariances, and the model for each
penalty, feature set or group is solved from those. Partial aggregation reduces groups of any size before the shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.functions.numbers import zero_if_null
from tallygraph.learning.elastic_net import (
    LinearModel,
    Penalty,
    fit_elastic_net,
    predict_regression,
)
from tallygraph.learning.solver import solve_elastic_nets
from tallygraph.operators.cleaning import filter_finite_records, select_columns
from tallygraph.operators.metrics import regression_metrics
from tallygraph.operators.splitting import sides, train_test_split
from tallygraph.schemas import PredictionTask
from tallygraph.session import create_small_df
from tallygraph.storage import checkpoint

TRAIN_SHARE = 0.7


class _Scores(NamedTuple):
    n_records: int = 0
    rmse: float | None = None
    mae: float | None = None
    r2: float | None = None


def split_examples(
    df: DataFrame, task: PredictionTask, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Select the task's columns, keep rows with finite values, assign a train/test `side` and checkpoint the result."""
    return checkpoint(
        train_test_split(
            filter_finite_records(select_columns(df, task.columns), task),
            train_share,
            task.key,
        )
    )


def holdout_predictions(
    df: DataFrame, task: PredictionTask, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit on 70% of the valid rows and return the held-out rows with `prediction` and `residual` columns."""
    train, test = sides(split_examples(df, task))
    predictions = predict_regression(fit_elastic_net(train, task, penalty), test)
    return predictions.withColumn("residual", column(task.label) - F.col("prediction"))


def fit_and_predict_splits(
    split_df: DataFrame, task: PredictionTask, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit on the train split from `split_examples` and add a `prediction` column to both splits."""
    return predict_regression(
        fit_elastic_net(sides(split_df)[0], task, penalty), split_df
    )


def evaluate_splits(predictions: DataFrame, task: PredictionTask) -> DataFrame:
    """Compute regression metrics per `side` for the output of `fit_and_predict_splits`, including empty splits."""
    split_names = create_small_df(
        predictions.sparkSession, [("train",), ("test",)], "side string"
    )
    scores = split_names.join(
        regression_metrics(predictions, task.label, "prediction", ["side"]),
        "side",
        "left",
    )
    return scores.withColumn("n_records", zero_if_null("n_records"))


def regression_pipeline(
    df: DataFrame, task: PredictionTask, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit on 70% of the valid rows and evaluate the model on the train and test splits."""
    return evaluate_splits(
        fit_and_predict_splits(split_examples(df, task), task, penalty), task
    )


def compute_moments(
    df: DataFrame, task: PredictionTask, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_records`, `means` and row-major `covariances` for the features and the label, with the label last."""
    names = [*task.features, task.label]
    indices = range(len(names))
    values = df.select(
        *group_keys,
        *[
            column(name).cast("double").alias(f"v{index}")
            for index, name in enumerate(names)
        ],
    )
    pairs = itertools.combinations_with_replacement(indices, 2)
    stats = values.groupBy(*group_keys).agg(
        F.count("*").alias("n_records"),
        F.expr(f"array({', '.join(f'avg(v{i})' for i in indices)}) AS means"),
        *[F.expr(f"min(v{i}) < max(v{i}) AS varies{i}") for i in indices],
        *[F.expr(f"covar_pop(v{i}, v{j}) AS c{i}_{j}") for i, j in pairs],
    )
    # Merging partial aggregates can leave a constant column with a tiny nonzero variance, so force it to 0.
    covariance_exprs = [
        f"IF(varies{i} AND varies{j}, c{min(i, j)}_{max(i, j)}, 0D)"
        for i in indices
        for j in indices
    ]
    return stats.select(
        *group_keys,
        "n_records",
        "means",
        F.expr(f"array({', '.join(covariance_exprs)}) AS covariances"),
    )


def compare_penalties(
    df: DataFrame,
    task: PredictionTask,
    strengths: Sequence[float],
    l1_share: float = 0.8,
) -> DataFrame:
    """Return the nonzero coefficient count, objective value and test RMSE for each `penalty` strength."""
    train, test = sides(split_examples(df, task))
    moments = compute_moments(train, task).first()
    fits = [
        _fit_from_moments(moments, task, task.features, Penalty(strength, l1_share))
        for strength in strengths
    ]
    scores = _evaluate_models(test, task, [model for model, _ in fits])
    rows = [
        (
            float(strength),
            moments.n_records,
            score.n_records,
            model.n_nonzero,
            objective,
            score.rmse,
        )
        for strength, (model, objective), score in zip(
            strengths, fits, scores, strict=True
        )
    ]
    schema = "penalty double, n_train bigint, n_test bigint, n_nonzero int, objective double, test_rmse double"
    return create_small_df(df.sparkSession, rows, schema)


def compare_feature_sets(
    df: DataFrame,
    task: PredictionTask,
    feature_sets: Mapping[str, Sequence[str]],
    penalty: Penalty = Penalty(),
) -> DataFrame:
    """Return test metrics for each named subset of the task's features, using the same train/test split for all."""
    train, test = sides(split_examples(df, task))
    moments = compute_moments(train, task).first()
    scores = _evaluate_models(
        test,
        task,
        [
            _fit_from_moments(moments, task, features, penalty)[0]
            for features in feature_sets.values()
        ],
    )
    rows = [
        (name, moments.n_records, *score)
        for name, score in zip(feature_sets, scores, strict=True)
    ]
    schema = "feature_set string, n_train bigint, n_test bigint, rmse double, mae double, r2 double"
    return create_small_df(df.sparkSession, rows, schema)


def fit_models_per_group(
    df: DataFrame,
    task: PredictionTask,
    group_key: str,
    min_records: int,
    penalty: Penalty = Penalty(),
) -> DataFrame:
    """Return the fitted `intercept`, `coefficients` and training `rmse` per group with at least `min_records` valid rows."""
    group_moments = compute_moments(
        filter_finite_records(df.dropna(subset=group_key), task), task, [group_key]
    ).filter(F.col("n_records") >= min_records)
    n_columns = len(task.features) + 1
    strength = penalty.strength
    l1_share = penalty.l1_share

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = batch["means"].flatten().to_numpy().reshape(-1, n_columns)
            covariances = (
                batch["covariances"]
                .flatten()
                .to_numpy()
                .reshape(-1, n_columns, n_columns)
            )
            solutions = solve_elastic_nets(means, covariances, strength, l1_share)
            model_columns = {
                "intercept": solutions.intercepts,
                "coefficients": pa.array(
                    solutions.coefficients.tolist(), pa.list_(pa.float64())
                ),
                "rmse": np.sqrt(solutions.mean_square_errors),
            }
            yield pa.record_batch(
                {
                    group_key: batch[group_key],
                    "n_records": batch["n_records"],
                    **model_columns,
                }
            )

    key_ddl = f"`{group_key}` {df.schema[group_key].dataType.simpleString()}"
    return group_moments.mapInArrow(
        fit_partition,
        f"{key_ddl}, n_records bigint, intercept double, coefficients array<double>, rmse double",
    )


def _fit_from_moments(
    moments: Row, task: PredictionTask, features: Sequence[str], penalty: Penalty
) -> tuple[LinearModel, float | None]:
    """Fit a model on a subset of the task's features and return it with its objective value."""
    if not moments.n_records:
        return LinearModel(dict.fromkeys(features, 0.0), None), None
    indices = [*map(task.features.index, features), len(task.features)]
    covariances = np.reshape(moments.covariances, (len(moments.means), -1))[
        np.ix_(indices, indices)
    ]
    means = np.array(moments.means)[indices]
    solutions = solve_elastic_nets(
        means[None], covariances[None], penalty.strength, penalty.l1_share
    )
    model = LinearModel(
        dict(zip(features, solutions.coefficients[0].tolist())),
        float(solutions.intercepts[0]),
    )
    return model, float(solutions.objectives[0])


def _evaluate_models(
    test: DataFrame, task: PredictionTask, models: Sequence[LinearModel]
) -> list[_Scores]:
    """Evaluate all models in a single pass over the test rows."""
    predictions = F.posexplode(
        F.array(*[model.prediction() for model in models])
    ).alias("model", "prediction")
    scores = regression_metrics(
        test.select(column(task.label), predictions),
        task.label,
        "prediction",
        ["model"],
    )
    scores_by_model = {model: _Scores(*values) for model, *values in scores.collect()}
    return [scores_by_model.get(index, _Scores()) for index in range(len(models))]
