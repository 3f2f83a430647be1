"""Test evaluation metrics against known values and the MLlib evaluators."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tallygraph.operators.metrics import (
    classification_metrics,
    confusion_matrix,
    regression_metrics,
    format_scores,
    threshold_metrics,
)
from tallygraph.session import create_small_df
from tallygraph.sources.reports import format_metrics_report
from tests.helpers import assert_rows_equal, rows


def make_predictions_df(spark, counts: dict):
    """Build a predictions DataFrame from a mapping of (label, prediction) to row count."""
    counts_df = create_small_df(
        spark,
        [(*pair, n) for pair, n in counts.items()],
        "label double, prediction double, n int",
    )
    return counts_df.select("label", "prediction", F.explode(F.sequence(F.lit(1), "n")))


def test_precision_and_recall_are_not_swapped(spark):
    predictions_df = make_predictions_df(
        spark, {(0, 0): 6324, (0, 1): 406, (1, 0): 884, (1, 1): 1336}
    )
    metrics = classification_metrics(predictions_df, "label", "prediction").first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (6324, 884, 406, 1336)
    mllib_names = {
        "accuracy": "accuracy",
        "precision_score": "precisionByLabel",
        "recall_score": "recallByLabel",
    }
    for column, metric in (mllib_names | {"f1_score": "fMeasureByLabel"}).items():
        assert metrics[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric).evaluate(
                predictions_df
            )
        )
    assert metrics[-4:] == pytest.approx(
        (0.8558659217877095, 0.8773584905660378, 0.9396731054977712, 0.907447266465777)
    )


def test_zero_denominator_returns_null(spark):
    no_positives_df = make_predictions_df(spark, {(1, 1): 2})
    misclassified_df = make_predictions_df(spark, {(0, 1): 1, (1, 0): 1})
    assert classification_metrics(no_positives_df, "label", "prediction").first()[
        -4:
    ] == (1.0, None, None, None)
    assert classification_metrics(misclassified_df, "label", "prediction").first()[
        -4:
    ] == (0, 0, 0, None)


def test_confusion_matrix_includes_zero_count_cells(spark):
    matrix_df = confusion_matrix(
        make_predictions_df(spark, {(0, 0): 3, (1, 0): 2}),
        "label",
        "prediction",
        classes=(0.0, 1.0),
    )
    assert_rows_equal(
        rows(matrix_df), [(0.0, 0.0, 3), (0.0, 1.0, 0), (1.0, 0.0, 2), (1.0, 1.0, 0)]
    )


def test_report_rounds_metrics_half_up(spark):
    metrics_df = classification_metrics(
        make_predictions_df(spark, {(0, 0): 1, (0, 1): 31}), "label", "prediction"
    )
    line = format_metrics_report(metrics_df, format_scores()).first().report_line
    assert line == "accuracy = 0.0313, precision = 1.0000, recall = 0.0313, f1 = 0.0606"


def test_tied_scores_share_one_threshold(spark):
    scored_df = create_small_df(
        spark,
        [("low", -1), ("low", 5), ("high", 5), ("other", 9)],
        "income string, score bigint",
    )
    assert_rows_equal(
        rows(threshold_metrics(scored_df, "income", "score", "low")),
        [
            (-1, 1, 0, 1, 2, 1.0, 0.5, 0.0),
            (5, 2, 1, 0, 1, 2 / 3, 1.0, 0.5),
            (9, 2, 2, 0, 0, 0.5, 1.0, 1.0),
        ],
    )


def test_regression_metrics_per_group(spark):
    records = [
        ("a", 1, 1.0),
        ("a", 2, 2.0),
        ("a", 3, 3.0),
        ("a", 4, 6.0),
        ("constant", 2**31 - 1, -1.0),
    ]
    predictions_df = create_small_df(
        spark, records, "kind string, label int, prediction double"
    )
    metrics_df = regression_metrics(predictions_df, "label", "prediction", ["kind"])
    assert_rows_equal(
        rows(metrics_df),
        [("a", 4, 1.0, 0.5, 0.2), ("constant", 1, 2.0**31, 2.0**31, None)],
    )
    assert RegressionEvaluator(metricName="r2").evaluate(
        predictions_df.filter("kind = 'a'")
    ) == pytest.approx(0.2)
