"""Classification and regression metrics, overall or per group. A metric with a zero denominator is null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.functions.numbers import format_ratio
from tallygraph.operators.ordering import add_preceding_aggregates
from tallygraph.storage import checkpoint

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")

# Maps each metric's name in reports to its column name.
CLASSIFICATION_SCORES = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
}


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    by: Sequence[str] = (),
    classes: Sequence = (),
) -> DataFrame:
    """Count records by `actual` and `predicted` class.

    Each actual class also gets a row for every predicted class in `classes`, with missing pairs filled with 0.
    """
    grouped = df.groupBy(
        *by,
        column(label_col).alias("actual"),
        column(prediction_col).alias("predicted"),
    )
    counts = grouped.agg(F.count("*").alias("n_records"))
    if not classes:
        return counts
    zeros = [
        F.struct(
            F.lit(name).alias("predicted"), F.lit(0).cast("bigint").alias("n_records")
        )
        for name in classes
    ]
    padded = counts.select(
        *by, "actual", F.inline(F.array(F.struct("predicted", "n_records"), *zeros))
    )
    return padded.groupBy(*by, "actual", "predicted").agg(
        F.sum("n_records").alias("n_records")
    )


def classification_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    pos_label: object = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1, treating all but `pos_label` as negative."""
    actual = column(label_col).eqNullSafe(pos_label)
    predicted = column(prediction_col).eqNullSafe(pos_label)
    counts = df.groupBy(*by).agg(
        F.count("*").alias("n_records"),
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )
    scores = {
        CLASSIFICATION_SCORES[name]: F.try_divide(*ratio)
        for name, ratio in _build_score_fractions().items()
    }
    return counts.withColumns(scores)


def format_scores(decimals: int = 4) -> dict[str, Column]:
    """Return expressions that format the four `classification_metrics` scores as exactly rounded strings."""
    return {
        name: format_ratio(*ratio, decimals)
        for name, ratio in _build_score_fractions().items()
    }


def threshold_metrics(
    df: DataFrame, label_col: str, score_col: str, pos_label: object
) -> DataFrame:
    """Compute confusion counts and rates at every threshold, where a score at or below it predicts `pos_label`."""
    actual = column(label_col).eqNullSafe(pos_label)
    counts = checkpoint(
        df.groupBy(column(score_col).alias("threshold")).agg(
            F.count_if(actual).alias("n_positive"),
            F.count_if(~actual).alias("n_negative"),
        )
    )
    n_positive, n_negative = (
        total or 0
        for total in counts.select(F.sum("n_positive"), F.sum("n_negative")).first()
    )
    cumulative = add_preceding_aggregates(
        counts,
        ["threshold"],
        sums={"tp": F.col("n_positive"), "fp": F.col("n_negative")},
    )
    tp = F.col("tp") + F.col("n_positive")
    fp = F.col("fp") + F.col("n_negative")
    return cumulative.select(
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (n_positive - tp).alias("fn"),
        (n_negative - fp).alias("tn"),
        F.try_divide(tp, tp + fp).alias("precision_score"),
        F.try_divide(tp, F.lit(n_positive)).alias("recall_score"),
        F.try_divide(fp, F.lit(n_negative)).alias("false_positive_rate"),
    )


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE and R². `r2` is relative to each group's own mean and is null for a constant label."""
    actual = column(label_col).cast("double")
    error = actual - column(prediction_col)
    mse = F.avg(error * error)
    # Merging partial variances can leave floating-point error, so detect a constant label by comparing min and max.
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return df.groupBy(*by).agg(
        F.count("*").alias("n_records"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        r2.alias("r2"),
    )


def _build_score_fractions() -> dict[str, tuple[Column, Column]]:
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNTS)
    return {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        # 2PR / (P + R) expressed in counts. With no true positives, P + R is 0 or undefined.
        "f1": (2 * tp, F.when(tp > 0, 2 * tp + fp + fn)),
    }
