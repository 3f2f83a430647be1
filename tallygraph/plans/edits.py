"""Queries for predicting page edit counts from page attributes and graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygraph.graph.centrality import graph_metrics
from tallygraph.graph.degrees import degrees
from tallygraph.jobs.pages import (
    vertices_to_pages,
    export_graph_metrics,
    export_positional_metrics,
    load_graph,
    page_features,
    predict_edits,
    predict_edits_by_position,
    predict_edits_from_metrics,
    score_export,
    train_edit_model,
)
from tallygraph.learning import regression
from tallygraph.learning.elastic_net import (
    FittedRegression,
    Penalty,
    coefficient_table,
    fit_elastic_net,
    regression_summary,
)
from tallygraph.operators.cleaning import filter_finite_records
from tallygraph.operators.profiling import compute_correlations
from tallygraph.plans.inputs import read_export_files, export_graph, read_stored_graph
from tallygraph.schemas import (
    DEGREE_FEATURES,
    EDITS_FROM_DEGREES_TASK,
    EDITS_FROM_PAGE_FEATURES_TASK,
    PAGE_FEATURES,
)
from tallygraph.sources.tables import read_table
from tallygraph.storage import checkpoint, join_path, new_scratch_path, write_table

PENALTIES = (0.03, 0.3, 3.0, 30.0)
FEATURE_SETS = {
    "attributes": PAGE_FEATURES,
    "degrees": DEGREE_FEATURES,
    "both": EDITS_FROM_DEGREES_TASK.features,
}
MIN_COMMUNITY_PAGES = 30


def page_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regression feature table: each exported page's attributes, graph metrics and edit count."""
    output_dir = new_scratch_path(spark, "page-features")
    graph = load_graph(
        *read_export_files(spark, data_dir), join_path(output_dir, "graph")
    )
    features_df = page_features(
        vertices_to_pages(graph.vertices),
        checkpoint(vertices_to_pages(graph_metrics(graph))),
    )
    return write_table(features_df, join_path(output_dir, "features"))


def edit_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's graph metrics, then fit and evaluate an elastic net on them and the page attributes."""
    output_dir = new_scratch_path(spark, "edits")
    return _rename_count_to_pages(
        predict_edits(
            load_graph(
                *read_export_files(spark, data_dir), join_path(output_dir, "graph")
            ),
            output_dir,
        )
    )


def edit_regression_from_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's graph metrics once, then fit with two penalties using only that file and the page files."""
    output_dir, (page_lines_df, _) = new_scratch_path(
        spark, "edits"
    ), read_export_files(spark, data_dir)
    export_graph_metrics(export_graph(spark, data_dir), output_dir)
    return predict_edits_from_metrics(
        page_lines_df,
        join_path(output_dir, "graph_metrics"),
        output_dir,
        [Penalty(0.3), Penalty(3.0)],
    )


def edit_regression_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export's graph metrics without ids, join them to the page files by position, and fit the model."""
    output_dir, (page_lines_df, _) = new_scratch_path(
        spark, "edits"
    ), read_export_files(spark, data_dir)
    export_positional_metrics(
        export_graph(spark, data_dir), join_path(output_dir, "graph_metrics")
    )
    return predict_edits_by_position(
        page_lines_df, join_path(output_dir, "graph_metrics"), output_dir
    )


def edit_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the edit-count model on the stored pages and score every exported page with the saved model."""
    output_dir = new_scratch_path(spark, "edit-scoring")
    stored_pages_df = read_table(spark, data_dir, "page_nodes")
    train_edit_model(read_stored_graph(spark, data_dir), join_path(output_dir, "model"))
    return score_export(
        join_path(output_dir, "model"),
        stored_pages_df,
        *read_export_files(spark, data_dir),
        output_dir,
    )


def page_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of edit counts, attributes and degrees for exploratory analysis."""
    task = EDITS_FROM_DEGREES_TASK
    return _rename_count_to_pages(
        compute_correlations(
            _load_pages_with_degrees(spark, data_dir), [*task.features, task.label]
        )
    )


def edit_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net on all valid stored pages and return its coefficients."""
    return _rename_count_to_pages(
        coefficient_table(spark, _fit_on_all_pages(spark, data_dir))
    )


def edit_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic net on all valid stored pages and return its training metrics."""
    return _rename_count_to_pages(
        regression_summary(spark, _fit_on_all_pages(spark, data_dir))
    )


def edit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the edit count of every page in the holdout set."""
    predictions_df = regression.holdout_predictions(
        _load_pages_with_degrees(spark, data_dir), EDITS_FROM_DEGREES_TASK
    )
    return predictions_df.select("page_id", "num_edits", "prediction", "residual")


def edit_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularization strengths by holdout error and number of selected features."""
    return regression.compare_penalties(
        _load_pages_with_degrees(spark, data_dir), EDITS_FROM_DEGREES_TASK, PENALTIES
    )


def graph_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift from degree features over an attributes-only baseline."""
    return regression.compare_feature_sets(
        _load_pages_with_degrees(spark, data_dir), EDITS_FROM_DEGREES_TASK, FEATURE_SETS
    )


def edit_models_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate elastic net for each community that has enough valid pages."""
    pages_df = read_table(spark, data_dir, "page_nodes")
    return _rename_count_to_pages(
        regression.fit_models_per_group(
            pages_df,
            EDITS_FROM_PAGE_FEATURES_TASK,
            "louvain_community",
            MIN_COMMUNITY_PAGES,
        )
    )


def _load_pages_with_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertices_to_pages(degrees(read_stored_graph(spark, data_dir))).select(
        *EDITS_FROM_DEGREES_TASK.columns
    )


def _fit_on_all_pages(spark: SparkSession, data_dir: str) -> FittedRegression:
    valid_df = filter_finite_records(
        _load_pages_with_degrees(spark, data_dir), EDITS_FROM_DEGREES_TASK
    )
    return fit_elastic_net(checkpoint(valid_df), EDITS_FROM_DEGREES_TASK)


def _rename_count_to_pages(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("n_records", "n_pages")
