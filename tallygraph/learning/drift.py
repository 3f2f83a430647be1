"""Feature drift between a classifier's training data and new records.

Both tables are bucketed using the bins and category codes saved with the model. A shift within a bin cannot change a
prediction, so it does not count as drift. Each table is scanned once, and only the per-bin counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.learning.boosting import Classifier, feature_cells

# Conventional population stability index (PSI) threshold for flagging drift.
DRIFT_THRESHOLD = 0.1

# Additive smoothing for both counts of every bin, which keeps the PSI finite when a bin is empty in one table.
_PSEUDO_COUNT = 0.5


def cell_counts(
    classifier: Classifier, baseline: DataFrame, current: DataFrame
) -> DataFrame:
    """Return `n_baseline` and `n_new` for each `column_name` and `cell` (bin or category) present in either table."""
    baseline_cells, current_cells = (
        feature_cells(classifier.model, records, classifier.task.features).withColumn(
            "is_new", F.lit(is_new)
        )
        for records, is_new in ((baseline, False), (current, True))
    )
    return (
        baseline_cells.union(current_cells)
        .groupBy("column_name", "cell")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_baseline"),
            F.count_if("is_new").alias("n_new"),
        )
    )


def feature_drift(
    classifier: Classifier,
    baseline: DataFrame,
    current: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return one row of drift metrics per feature, or no rows if both tables are empty.

    `n_unseen` counts new records whose category is unknown to the model. `moved_share` is the total variation
    distance: the fraction of new records that would have to change bin to match the baseline. `stability_index` is
    the PSI, and `is_shifted` is true if it is at least `threshold`. The last three are null if either table is empty.
    """
    # Each window partition is bounded by the model's number of bins or category codes for that feature.
    feature_window = Window.partitionBy("column_name")
    count_columns = ("n_baseline", "n_new")
    baseline_fraction, current_fraction = (
        F.try_divide(name, F.sum(name).over(feature_window)) for name in count_columns
    )
    smoothed_counts = (F.col(name) + _PSEUDO_COUNT for name in count_columns)
    expected, actual = (
        count / F.sum(count).over(feature_window) for count in smoothed_counts
    )
    terms = {
        "gap": F.abs(current_fraction - baseline_fraction),
        "term": (actual - expected) * F.ln(actual / expected),
    }
    drift_metrics = (
        cell_counts(classifier, baseline, current)
        .withColumns(terms)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_cells"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.sum(F.when(F.isnull("cell"), F.col("n_new")).otherwise(0)).alias(
                "n_unseen"
            ),
            (F.sum("gap") / 2).alias("moved_share"),
            F.sum(F.when(F.isnotnull("gap"), F.col("term"))).alias("stability_index"),
        )
    )
    return drift_metrics.withColumn("is_shifted", F.col("stability_index") >= threshold)
