"""Test regression on a metrics file without IDs, joined by row position. The malformed lines are synthetic."""

import numpy as np
import pytest

from tallygraph.plans import edits, edits_sql
from tallygraph.schemas import EDITS_FROM_GRAPH_TASK, GRAPH_FEATURES
from tests import brute_force
from tests.helpers import assert_matches_sql, page_line, rows, run, read_output_lines


def test_pages_are_joined_to_metrics_before_skipping_invalid_rows(spark, tmp_path):
    lines = [
        page_line(page).replace("\t0.5\t", "\t\t" if page == 1 else "\t0.5\t")
        for page in reversed(range(60))
    ]
    (tmp_path / "pages.tsv").write_text("\n".join(["header", *lines, "cut"]))
    (tmp_path / "links.csv").write_text("src,dst\n0,1\n1,2\n2,2")
    run(
        "load-graph",
        store=tmp_path / "store",
        page_files=tmp_path / "pages.tsv",
        link_files=tmp_path / "links.csv",
    )
    run("positional-metrics", store=tmp_path / "store", output=tmp_path)
    metrics_lines = read_output_lines(tmp_path / "graph_metrics")
    assert metrics_lines[:3] == [
        "Indegree,Outdegree,NumSCC,betweenness,closeness",
        "0,1,0,0.0,0.0",
        "1,1,1,1.0,1.0",
    ]

    paths = {
        "pages": tmp_path / "pages.tsv",
        "metrics": tmp_path / "metrics.csv",
        "output": tmp_path / "out",
    }
    paths["metrics"].write_text("\r\n".join([*metrics_lines[:-1], "dam,aged"]))
    run("refit-by-position", **paths)
    predictions_df = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert rows(predictions_df.filter("prediction IS NULL"), "page_id", "side") == [
        (1, "skipped"),
        (59, "skipped"),
    ]
    assert rows(predictions_df.filter("page_id = 2"), "ordinal", *GRAPH_FEATURES) == [
        (2, 2, 1, 2, 0.0, 2 / 3)
    ]
    (report,) = read_output_lines(tmp_path / "out" / "report")
    assert float(dict(item.split(" = ") for item in report.split(", "))["r2"]) > 0.99

    paths["metrics"].write_text("\n".join(metrics_lines[:-1]))
    with pytest.raises(ValueError, match="60 rows with 59 rows"):
        run("refit-by-position", **paths)


def test_sample_predictions_match_reference_fit_on_training_pages(spark, data_dir, sql):
    predictions_df = edits.edit_regression_by_position_job(spark, data_dir)
    sql.sql(f"CREATE OR REPLACE TEMP TABLE paired AS {edits_sql.PAGES_BY_POSITION}")
    inputs_df = predictions_df.drop("prediction")
    assert_matches_sql(
        inputs_df, sql, f"SELECT {', '.join(inputs_df.columns)} FROM paired"
    )
    valid_pdf = sql.sql("FROM paired WHERE side <> 'skipped' ORDER BY page_id").df()
    x = valid_pdf[list(EDITS_FROM_GRAPH_TASK.features)].to_numpy(float)
    y = valid_pdf["num_edits"].to_numpy(float)
    is_train = (valid_pdf["side"] == "train").to_numpy()
    coefficients, intercept = brute_force.elastic_net(x[is_train], y[is_train])
    actual = [
        row.prediction
        for row in sorted(predictions_df.dropna(subset="prediction").collect())
    ]
    assert np.abs(actual - (x @ coefficients + intercept)).max() < 0.01 * y.std()
