"""Tests for the gradient-boosted classifier: holdout accuracy, test data leakage and edge-case training sets."""

import pytest
from tallygraph.plans import census, census_sql
from tallygraph.plans.inputs_sql import CLEAN_RECORDS, DELIVERED_RECORDS, IS_CLEAN
from tallygraph.schemas import INCOME_TASK
from tests.helpers import assert_rows_equal, make_census_df, person, rows


@pytest.fixture
def people(spark):
    return make_census_df(spark, map(person, range(600)))


def test_classifier_job_beats_majority_baseline_on_sample_data(spark, data_dir, sql):
    metrics = census.income_classifier_job(spark, data_dir).first()
    counts = sql.sql(
        f"""SELECT count(*) FILTER (NOT tests), count(*) FILTER (tests), count(*) FILTER (tests AND income = 'low')
        FROM (SELECT *, CAST('0x' || md5('1:' || x)[1:8] AS BIGINT) % 10000 >= 8000 AS tests FROM {DELIVERED_RECORDS})
        WHERE {IS_CLEAN}"""
    ).fetchall()[0]
    assert (
        metrics.positive_label,
        metrics.n_train,
        metrics.n_test,
        metrics.n_positive,
    ) == ("low", *counts)
    assert (
        metrics.accuracy
        == (metrics.tp + metrics.tn) / metrics.n_test
        >= metrics.n_positive / metrics.n_test + 0.03
    )


def test_predicts_every_holdout_record(spark, data_dir, sql):
    predictions = census.income_holdout_predictions(spark, data_dir).collect()
    holdout_query = f"SELECT x, CAST(income <> 'low' AS INT) FROM ({census_sql.CENSUS_TRAIN_TEST_SPLIT}) WHERE side = 'test'"
    assert_rows_equal(
        [(row.x, row.label) for row in predictions], sql.sql(holdout_query).fetchall()
    )
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in predictions
    )
    assert sum(
        (row.label == row.prediction) - (row.label == 0) for row in predictions
    ) >= 0.03 * len(predictions)


def test_feature_importance_ranks_age_occupation_and_capital_gain_above_race_and_gender(
    spark, data_dir
):
    result = census.income_feature_importance(spark, data_dir).collect()
    assert [(row.slot, row.feature) for row in result] == list(
        enumerate(INCOME_TASK.features)
    )
    importances = {row.feature: row.importance for row in result}
    assert min(
        importances[name] for name in ("age", "occupation", "capital_gain")
    ) > max(importances["race"], importances["gender"])


def test_loss_decreases_as_trees_are_added(spark, data_dir):
    curve = sorted(census.income_boosting_curve(spark, data_dir).collect())
    assert [row.n_trees for row in curve] == list(range(1, 21))
    assert curve[-1].train_loss < curve[0].train_loss and curve[-1].test_loss < min(
        curve[0].test_loss, 0.4
    )


def test_cross_validation_evaluates_each_record_once_per_depth(spark, data_dir, sql):
    trials = census.income_model_selection(spark, data_dir).collect()
    [(n_clean,)] = sql.sql(f"SELECT count(*) FROM {CLEAN_RECORDS}").fetchall()
    correct_by_depth = {
        depth: sum(row.n_correct for row in trials if row.depth == depth)
        for depth in (3, 5)
    }
    assert sum(row.n_test for row in trials) == 2 * n_clean and len(trials) == 6
    for row in trials:
        assert (
            row.n_train + row.n_test == n_clean
            and row.accuracy >= row.n_class0 / row.n_test + 0.03
        )
        assert row.is_best == (
            row.depth == max(correct_by_depth, key=correct_by_depth.get)
        )
