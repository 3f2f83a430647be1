"""Queries for census preprocessing and income classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.jobs import census
from tallygraph.learning import classification
from tallygraph.learning.boosting import Boosting, Classifier
from tallygraph.operators.cleaning import (
    clean_records,
    audit_cleaning,
    columns_of_type,
    drop_columns,
    drop_null_rows,
    sentinel_to_null,
)
from tallygraph.operators.encoding import (
    CategoryDictionary,
    assemble_features,
    index_strings,
)
from tallygraph.operators.profiling import compute_bin_edges
from tallygraph.operators.splitting import train_test_split
from tallygraph.plans.inputs import read_clean_census
from tallygraph.schemas import INCOME_TASK
from tallygraph.sources.records import CENSUS_FILE_FORMAT, read_records
from tallygraph.sources.tables import read_table
from tallygraph.storage import new_scratch_path, write_table


def census_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table, dropping the row number column and records with missing values."""
    records_df = drop_columns(
        read_table(spark, data_dir, "census_records"), [INCOME_TASK.key]
    )
    clean_df = drop_null_rows(
        sentinel_to_null(records_df, INCOME_TASK.unknown_in, INCOME_TASK.unknown)
    )
    return write_table(clean_df, new_scratch_path(spark, "clean"))


def census_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records cleaning drops, by column."""
    return audit_cleaning(read_table(spark, data_dir, "census_records"), INCOME_TASK)


def census_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean records 80/20 by key and write them as train and test partitions."""
    split_df = train_test_split(
        read_clean_census(spark, data_dir), classification.TRAIN_SHARE, INCOME_TASK.key
    )
    stored_df = write_table(
        split_df, new_scratch_path(spark, "split"), partition_by=["side"]
    )
    return stored_df.select(INCOME_TASK.key, "bucket", "side", INCOME_TASK.label)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save category codes for every string column of the clean records, including the label."""
    return (
        CategoryDictionary.fit(read_clean_census(spark, data_dir))
        .save(new_scratch_path(spark, "dictionary"))
        .table
    )


def dictionary_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dictionary before and after merging the incoming files, and diff the category codes."""
    stored_df = read_table(spark, data_dir, "census_records")
    lines_df = read_table(spark, data_dir, "census_lines")
    path = new_scratch_path(spark, "dictionary")
    for records_df in (
        stored_df,
        census.merge_deliveries(
            stored_df, lines_df, new_scratch_path(spark, "merged-census")
        ),
    ):
        CategoryDictionary.fit(
            clean_records(records_df, INCOME_TASK), columns_of_type(stored_df)
        ).save(path)
    return CategoryDictionary.load(spark, path, version=1).changes_to(
        CategoryDictionary.load(spark, path)
    )


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each clean record as a 14-element feature vector and an indexed label."""
    vectors_df = assemble_features(
        index_strings(read_clean_census(spark, data_dir)), INCOME_TASK.features
    )
    return vectors_df.select(
        INCOME_TASK.key,
        "features",
        F.col(INCOME_TASK.label).cast("double").alias("label"),
    )


def encode_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming files with the stored table's category codes, handling unseen categories."""
    incoming_df = read_records(
        read_table(spark, data_dir, "census_lines"), CENSUS_FILE_FORMAT
    )
    stored_df = read_table(spark, data_dir, "census_records")
    return census.encode_delivery(
        stored_df, incoming_df, new_scratch_path(spark, "codes")
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges for each numeric feature from all clean records."""
    records_df = read_clean_census(spark, data_dir)
    numeric_cols = [
        name for name in INCOME_TASK.features if name not in columns_of_type(records_df)
    ]
    return compute_bin_edges(records_df, numeric_cols, Boosting().bins)


def income_model_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classifier's bins for each numeric feature, with record and class counts per bin."""
    return classification.feature_bins(read_clean_census(spark, data_dir), INCOME_TASK)


def income_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the income classifier from raw census files and report its holdout metrics."""
    return census.train_income_classifier(
        read_table(spark, data_dir, "census_lines"), new_scratch_path(spark, "income")
    )


def income_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on 80% of the clean records and return predictions for the holdout set."""
    holdout = classification.fit_with_holdout(
        read_clean_census(spark, data_dir), INCOME_TASK
    )
    return holdout.predictions().select(
        INCOME_TASK.key, "label", "probability", "prediction"
    )


def income_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's feature importances."""
    return classification.importance_table(
        read_clean_census(spark, data_dir), INCOME_TASK
    )


def income_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the losses at each boosting iteration to help choose the number of trees."""
    return classification.boosting_curve(
        read_clean_census(spark, data_dir), INCOME_TASK
    )


def income_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between trees of depth 3 and 5 by three-fold cross-validation."""
    return classification.cross_validate_depth(
        read_clean_census(spark, data_dir), INCOME_TASK, depths=(3, 5)
    )


def income_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a classifier fit on the stored records, and use its bins and codes to measure drift in incoming files."""
    stored_df = read_table(spark, data_dir, "census_records")
    lines_df = read_table(spark, data_dir, "census_lines")
    model_dir = new_scratch_path(spark, "models")
    Classifier.fit(clean_records(stored_df, INCOME_TASK), INCOME_TASK).save(
        spark, model_dir
    )
    return census.check_delivery_drift(
        stored_df, lines_df, model_dir, new_scratch_path(spark, "drift")
    )


def income_model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the classifier with the incoming data and promote it if it outperforms the current model."""
    stored_df = read_table(spark, data_dir, "census_records")
    lines_df = read_table(spark, data_dir, "census_lines")
    model_dir = new_scratch_path(spark, "models")
    output_dir = new_scratch_path(spark, "promotion")
    return census.promote_income_model(stored_df, lines_df, model_dir, output_dir)
