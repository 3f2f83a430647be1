"""Test elastic net regression against a reference solver that minimises the objective directly."""

import numpy as np
import pytest

from tallygraph.learning import solver
from tallygraph.learning.elastic_net import (
    Penalty,
    fit_elastic_net,
    predict_regression,
    regression_summary,
)
from tallygraph.learning.regression import (
    holdout_predictions,
    fit_models_per_group,
    regression_pipeline,
)
from tallygraph.plans import edits, edits_sql
from tallygraph.plans.inputs_sql import EXPORTED_GRAPH, STORED_GRAPH, join_sql
from tallygraph.schemas import (
    EDITS_FROM_DEGREES_TASK,
    EDITS_FROM_GRAPH_TASK,
    EDITS_FROM_PAGE_FEATURES_TASK,
    PredictionTask,
)
from tallygraph.session import create_small_df
from tests.brute_force import elastic_net, elastic_net_objective
from tests.helpers import assert_rows_equal, rows

TASK = PredictionTask(
    key="id", label="y", features=("signal", "echo", "noise", "constant", "far")
)
SCHEMA = "id bigint, grp int, signal double, echo double, noise double, constant double, far double, y double"
STORED_PAGES_SQL = f"WITH {STORED_GRAPH} FROM degrees"


def make_synthetic_data(n_rows: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Generate features (signal, correlated signal, noise, constant, large mean with low variance) and labels."""
    rng = np.random.default_rng(seed)
    signal = rng.normal(size=n_rows)
    offsets = rng.integers(0, 9, n_rows)
    x = np.column_stack(
        [
            signal,
            signal + rng.normal(size=n_rows),
            rng.normal(size=n_rows),
            np.full(n_rows, 0.1),
            2.0**40 + offsets,
        ]
    )
    return x, 7 + 5 * signal - 2 * offsets + rng.normal(size=n_rows)


def records(x: np.ndarray, y: np.ndarray, group: int | None = 0) -> list[tuple]:
    return [
        (row_id, group, *row)
        for row_id, row in enumerate(np.column_stack([x, y]).tolist())
    ]


def load_examples(
    sql, query: str, task: PredictionTask, where: str = "true"
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, features, labels and test-set mask for rows with finite features and labels."""
    columns = [*task.features, task.label]
    finite_filter = join_sql(
        (f"isfinite(CAST({column} AS DOUBLE))" for column in columns), " AND "
    )
    is_test = f"CAST('0x' || md5('1:' || {task.key})[1:8] AS BIGINT) % 10000 >= 7000"
    results = sql.sql(
        f"SELECT {task.key}, {is_test}, {join_sql(columns)} FROM ({query}) WHERE {finite_filter} AND {where}"
    ).fetchall()
    values = np.array([row[2:] for row in results], float)
    return (
        np.array([row[0] for row in results]),
        values[:, :-1],
        values[:, -1],
        np.array([row[1] for row in results]),
    )


def compute_regression_metrics(
    x: np.ndarray, y: np.ndarray, model: tuple
) -> tuple[int, float, float, float]:
    residuals = y - x @ model[0] - model[1]
    return (
        len(y),
        np.sqrt((residuals**2).mean()),
        np.abs(residuals).mean(),
        1 - (residuals**2).mean() / y.var(),
    )


@pytest.mark.parametrize(
    "penalty", [Penalty(), Penalty(2.0, 0.1), Penalty(100.0, 1.0)], ids=str
)
def test_fit_minimises_objective(spark, penalty):
    x, y = make_synthetic_data(300)
    model = fit_elastic_net(
        create_small_df(spark, records(x, y), SCHEMA), TASK, penalty
    )
    expected_coefficients, _ = elastic_net(x, y, penalty.strength, penalty.l1_share)
    assert list(model.coefficients.values()) == pytest.approx(
        expected_coefficients, abs=1e-4
    )
    assert model.coefficients["constant"] == 0


def test_summary_is_consistent_with_predictions(spark):
    x, y = make_synthetic_data(200)
    df = create_small_df(spark, records(x, y), SCHEMA)
    model = fit_elastic_net(df, TASK)
    residuals = np.array(
        [row.y - row.prediction for row in predict_regression(model, df).collect()]
    )
    summary = regression_summary(spark, model).first()
    assert (summary.n_records, residuals.mean()) == (200, pytest.approx(0, abs=1e-2))
    assert summary.rmse == pytest.approx(np.sqrt((residuals**2).mean()), rel=1e-3)


def test_handles_constant_label_and_empty_input(spark):
    df = create_small_df(
        spark, records(make_synthetic_data(20)[0], np.full(20, 4.0)), SCHEMA
    )
    assert {row.prediction for row in holdout_predictions(df, TASK).collect()} == {4.0}
    assert rows(regression_pipeline(df.limit(0), TASK)) == [
        (split, 0, None, None, None) for split in ("test", "train")
    ]


def test_groups_are_fitted_independently(spark):
    groups = {
        1: make_synthetic_data(40, 1),
        2: make_synthetic_data(500, 2),
        3: (make_synthetic_data(30)[0], np.full(30, 2.0)),
    }
    excluded_rows = [
        *records(*make_synthetic_data(29), group=4),
        *records(*make_synthetic_data(50), group=None),
        (0, 1, *[float("nan")] * 6),
    ]
    df = create_small_df(
        spark,
        excluded_rows
        + [row for group, data in groups.items() for row in records(*data, group)],
        SCHEMA,
    )
    models = {
        row.grp: row
        for row in fit_models_per_group(df.repartition(3), TASK, "grp", 30).collect()
    }
    assert set(models) == set(groups)
    for group, (x, y) in groups.items():
        assert models[group].n_records == len(y)
        assert models[group].coefficients == pytest.approx(
            elastic_net(x, y)[0], abs=1e-3
        )


def test_coefficients_and_summary_match_reference_on_sample_pages(spark, data_dir, sql):
    _, x, y, _ = load_examples(sql, STORED_PAGES_SQL, EDITS_FROM_DEGREES_TASK)
    *terms, intercept = edits.edit_model_coefficients(spark, data_dir).collect()
    assert_rows_equal(
        [(row.term, row.feature_std) for row in terms],
        zip(EDITS_FROM_DEGREES_TASK.features, x.std(axis=0).tolist()),
    )
    model = np.array([row.coefficient for row in terms]), intercept.coefficient
    assert (
        elastic_net_objective(x, y, *model)
        <= elastic_net_objective(x, y, *elastic_net(x, y)) * 1.0001
    )
    summary = edits.edit_model_summary(spark, data_dir).first()
    assert (summary.n_pages, summary.rmse, summary.mae, summary.r2) == pytest.approx(
        compute_regression_metrics(x, y, model)
    )


def test_holdout_predictions_match_reference_fit(spark, data_dir, sql):
    keys, x, y, is_test = load_examples(sql, STORED_PAGES_SQL, EDITS_FROM_DEGREES_TASK)
    coefficients, intercept = elastic_net(x[~is_test], y[~is_test])
    predictions = dict(
        rows(edits.edit_predictions(spark, data_dir), "page_id", "prediction")
    )
    assert predictions == pytest.approx(
        dict(zip(keys[is_test].tolist(), x[is_test] @ coefficients + intercept)),
        rel=1e-3,
    )


def test_penalty_search_minimises_objective_for_each_penalty(spark, data_dir, sql):
    _, x, y, is_test = load_examples(sql, STORED_PAGES_SQL, EDITS_FROM_DEGREES_TASK)
    search_results = edits.edit_penalty_search(spark, data_dir).collect()
    assert [row.penalty for row in search_results] == list(edits.PENALTIES)
    for row in search_results:
        model = elastic_net(x[~is_test], y[~is_test], row.penalty)
        n_test, rmse, *_ = compute_regression_metrics(x[is_test], y[is_test], model)
        min_objective = elastic_net_objective(
            x[~is_test], y[~is_test], *model, row.penalty
        )
        assert row[1:] == pytest.approx(
            (len(y) - n_test, n_test, np.count_nonzero(model[0]), min_objective, rmse),
            rel=1e-4,
        )


def test_feature_sets_are_compared_on_the_same_pages(spark, data_dir, sql):
    _, x, y, is_test = load_examples(sql, STORED_PAGES_SQL, EDITS_FROM_DEGREES_TASK)
    metrics = {
        row.feature_set: row[2:]
        for row in edits.graph_feature_lift(spark, data_dir).collect()
    }
    for name, features in edits.FEATURE_SETS.items():
        x_subset = x[
            :, [EDITS_FROM_DEGREES_TASK.features.index(feature) for feature in features]
        ]
        model = elastic_net(x_subset[~is_test], y[~is_test])
        assert metrics[name] == pytest.approx(
            compute_regression_metrics(x_subset[is_test], y[is_test], model), rel=1e-4
        )


def test_each_community_model_minimises_objective(spark, data_dir, sql):
    community_models = edits.edit_models_per_community(spark, data_dir).collect()
    assert community_models
    for row in community_models:
        _, x, y, _ = load_examples(
            sql,
            "FROM page_nodes",
            EDITS_FROM_PAGE_FEATURES_TASK,
            f"louvain_community = {row.louvain_community}",
        )
        model = np.array(row.coefficients), row.intercept
        assert (
            elastic_net_objective(x, y, *model)
            <= elastic_net_objective(x, y, *elastic_net(x, y)) * 1.0001
        )
        assert (row.n_pages, row.rmse) == pytest.approx(
            compute_regression_metrics(x, y, model)[:2]
        )


def test_regression_job_matches_reference_fit(spark, data_dir, sql):
    _, x, y, is_test = load_examples(
        sql, edits_sql.PAGE_FEATURE_TABLE, EDITS_FROM_GRAPH_TASK
    )
    model = elastic_net(x[~is_test], y[~is_test])
    metrics_by_split = {
        row.side: row[1:]
        for row in edits.edit_regression_job(spark, data_dir).collect()
    }
    for split, mask in {"train": ~is_test, "test": is_test}.items():
        assert metrics_by_split[split] == pytest.approx(
            compute_regression_metrics(x[mask], y[mask], model), rel=1e-3
        )


def test_regression_from_metrics_file_supports_multiple_penalties(spark, data_dir, sql):
    keys, x, y, is_test = load_examples(
        sql, edits_sql.PAGE_FEATURE_TABLE, EDITS_FROM_GRAPH_TASK
    )
    predictions = edits.edit_regression_from_metrics(spark, data_dir).collect()
    for strength in (0.3, 3.0):
        coefficients, intercept = elastic_net(x[~is_test], y[~is_test], strength)
        rows_by_page = {
            row.page_id: row for row in predictions if row.penalty == strength
        }
        assert len(rows_by_page) == len(keys) and [
            rows_by_page[key].side == "test" for key in keys
        ] == list(is_test)
        assert [rows_by_page[key].prediction for key in keys] == pytest.approx(
            x @ coefficients + intercept, rel=1e-3, abs=0.01
        )


def test_saved_model_scores_every_exported_page(spark, data_dir, sql):
    task = EDITS_FROM_DEGREES_TASK
    exported_sql = f"WITH {EXPORTED_GRAPH} FROM degrees"
    coefficients, intercept = elastic_net(
        *load_examples(sql, STORED_PAGES_SQL, task)[1:3]
    )
    is_new = "page_id NOT IN (SELECT page_id FROM page_nodes)"
    select_list = f"page_id, {is_new}, in_degree, out_degree, num_edits, {join_sql(task.features)}"
    pages = sql.sql(f"SELECT {select_list} FROM ({exported_sql})")
    rows_by_page = {
        row.page_id: tuple(row)
        for row in edits.edit_scoring_job(spark, data_dir).collect()
    }
    for row in pages.fetchall():
        prediction = (
            None
            if None in row[5:]
            else pytest.approx(row[5:] @ coefficients + intercept, rel=1e-3, abs=0.01)
        )
        assert rows_by_page.pop(row[0]) == (*row[:5], prediction)
    assert not rows_by_page


def test_solver_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(solver, "_MAX_SWEEPS", 2)
    data = np.column_stack(make_synthetic_data(200))
    with pytest.raises(ArithmeticError, match="not converged"):
        solver.solve_elastic_nets(
            data.mean(axis=0)[None], np.cov(data.T, bias=True)[None], 0.01, 0.8
        )
