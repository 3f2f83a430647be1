"""Linear regression with an elastic-net penalty, trained with MLlib.

The objective is MSE / 2 + strength * (l1_share * sum|b| + (1 - l1_share) / 2 * sum(b^2) / sigma), where b is a
coefficient times its feature's standard deviation and sigma is the label's standard deviation. The intercept is not
regularized.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.schemas import PredictionTask
from tallygraph.session import create_small_df
from tallygraph.storage import write_table


@dataclass(frozen=True)
class Penalty:
    strength: float = 0.3
    l1_share: float = 0.8


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients on the original feature scale.

    A model fitted on empty input has no intercept and predicts null.
    """

    coefficients: dict[str, float]
    intercept: float | None

    @property
    def n_nonzero(self) -> int:
        return sum(weight != 0 for weight in self.coefficients.values())

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        row = spark.read.parquet(path).first()
        return LinearModel(
            dict(zip(row.features, row.coefficients, strict=True)), row.intercept
        )

    def save(self, spark: SparkSession, path: str) -> None:
        row = (
            list(self.coefficients),
            list(self.coefficients.values()),
            self.intercept,
        )
        schema = "features array<string>, coefficients array<double>, intercept double"
        write_table(create_small_df(spark, [row], schema), path)

    def prediction(self) -> Column:
        terms = [
            column(name).cast("double") * weight
            for name, weight in self.coefficients.items()
            if weight
        ]
        return sum(terms, F.lit(self.intercept).cast("double"))


@dataclass(frozen=True)
class FittedRegression(LinearModel):
    """A model with its training statistics. `summary` is None if the label or all the features have no variance."""

    n_rows: int
    deviations: dict[str, float | None]
    summary: LinearRegressionTrainingSummary | None


def deviation(name: str) -> Column:
    """Return the population standard deviation, forced to exactly 0 for a constant column."""
    values = column(name).cast("double")
    return F.when(F.min(values) == F.max(values), 0.0).otherwise(F.stddev_pop(values))


def fit_elastic_net(
    train: DataFrame,
    task: PredictionTask,
    penalty: Penalty = Penalty(),
    max_iter: int = 500,
) -> FittedRegression:
    """Fit an elastic net. The features and label must be finite. Constant features get a coefficient of 0.

    MLlib aggregates the normal equations in one pass and iterates on those, so iterations don't rescan the data.
    """
    names = [*task.features, task.label]
    mean_exprs = [F.avg(column(name).cast("double")) for name in names]
    stats = train.select(F.count("*"), *map(deviation, names), *mean_exprs).first()
    n_rows = stats[0]
    stddevs = dict(zip(names, stats[1:]))
    means = dict(zip(names, stats[1 + len(names) :]))
    coefficients = dict.fromkeys(task.features, 0.0)
    nonconstant_features = [name for name in task.features if stddevs[name]]
    if not nonconstant_features or not stddevs[task.label]:
        return FittedRegression(coefficients, means[task.label], n_rows, stddevs, None)

    # Center the features: raw sums of squares lose precision when the spread is small relative to the mean (e.g. a large id).
    input_columns = [f"slot{index}" for index in range(len(nonconstant_features))]
    centered = [
        (column(name).cast("double") - means[name]).alias(alias)
        for name, alias in zip(nonconstant_features, input_columns)
    ]
    centered_df = train.select(
        *centered, column(task.label).cast("double").alias("label")
    )
    estimator = LinearRegression(
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        maxIter=max_iter,
        tol=1e-12,
        solver="normal",
    )
    model = estimator.fit(
        VectorAssembler(inputCols=input_columns, outputCol="features").transform(
            centered_df
        )
    )
    coefficients.update(
        zip(nonconstant_features, model.coefficients.toArray().tolist())
    )
    intercept = model.intercept - sum(
        coefficients[name] * means[name] for name in nonconstant_features
    )
    return FittedRegression(coefficients, intercept, n_rows, stddevs, model.summary)


def predict_regression(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add a `prediction` column, without rounding or clipping."""
    return df.withColumn("prediction", model.prediction())


def coefficient_table(spark: SparkSession, model: FittedRegression) -> DataFrame:
    """Return one row per feature with its coefficient and standard deviation, plus a row for the intercept."""
    rows = [
        (name, weight, model.deviations[name], model.n_rows)
        for name, weight in model.coefficients.items()
    ]
    rows.append(("intercept", model.intercept, None, model.n_rows))
    return create_small_df(
        spark,
        rows,
        "term string, coefficient double, feature_std double, n_records bigint",
    )


def regression_summary(spark: SparkSession, model: FittedRegression) -> DataFrame:
    """Return the training metrics as a single row. RMSE, MAE and R2 are null if the model has no training summary."""
    summary = model.summary
    scores = (
        (None,) * 3
        if summary is None
        else (summary.rootMeanSquaredError, summary.meanAbsoluteError, summary.r2)
    )
    schema = "n_records bigint, n_nonzero int, rmse double, mae double, r2 double"
    return create_small_df(spark, [(model.n_rows, model.n_nonzero, *scores)], schema)
