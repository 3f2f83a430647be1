"""Tests for training rounds triggered by message count. Malformed payloads are synthetic."""

import numpy as np
import pyarrow as pa
from tallygraph.plans import streams
from tallygraph.plans.streams_sql import TRAINING_ROUND_BATCHES
from tallygraph.streaming.training_rounds import round_metrics_table
from tests.helpers import (
    assert_matches_sql,
    census_line,
    write_stream_file,
    make_message,
    person,
    rows,
    run,
    read_output_lines,
)


def test_trains_full_rounds_and_overwrites_partial_round(spark, tmp_path):
    def make_payload(x: int) -> str | bytes:
        """Build a payload. The second round uses different income labels, and its first batch is malformed."""
        return (
            b"\xff"
            if 400 <= x < 550
            else census_line(x, income=person(x)["income"] + "er" * (x >= 400))
        )

    def read_metrics() -> list:
        table = round_metrics_table(spark, str(tmp_path / "out"))
        return sorted(table.read(table.finished()).collect())

    options = {
        "topic": tmp_path / "topic",
        "output": tmp_path / "out",
        "trees": 2,
        "depth": 2,
    }
    options |= {"message_limit": 400, "batch_size": 150}
    write_stream_file(
        tmp_path / "topic",
        [make_message(x % 3, x, make_payload(x), x) for x in range(600)],
    )
    run("train-rounds", **options, max_rounds=1)
    first_round = read_metrics()
    assert [row[:4] for row in first_round] == [
        (1, 1, 150, 150),
        (1, 2, 150, 150),
        (1, 3, 100, 100),
    ]
    run("train-rounds", **options)
    assert [(*row[:4], row.tp) for row in read_metrics()[3:]] == [
        (2, 1, 150, 0, None),
        (2, 2, 50, 50, None),
    ]

    write_stream_file(
        tmp_path / "topic",
        [make_message(x % 3, x, make_payload(x), x) for x in range(590, 800)],
    )
    run("train-rounds", **options)
    metrics = read_metrics()
    assert metrics[:3] == first_round and [row[:4] for row in metrics[3:]] == [
        (2, 1, 150, 0),
        (2, 2, 150, 150),
        (2, 3, 100, 100),
    ]
    model_metrics = [row for row in metrics if row.tp is not None]
    assert [row[:2] for row in model_metrics] == [(1, 1), (1, 2), (2, 2)]
    for row in model_metrics:
        holdout = metrics[3 * row.round_no - 1]
        assert (sum(row[5:9]), row.tp + row.fn) == (
            100,
            holdout.n_positive,
        ) and row.accuracy > 0.9
        assert holdout.n_positive > 50
    assert [
        line.startswith("accuracy = ")
        for line in read_output_lines(tmp_path / "out" / "reports")
    ] == [True] * 3


def test_sample_models_beat_majority_baseline_on_holdout(spark, data_dir, sql):
    metrics_df = streams.stream_training_rounds_job(spark, data_dir)
    assert_matches_sql(
        metrics_df.select(*metrics_df.columns[:5]), sql, TRAINING_ROUND_BATCHES
    )
    *model_metrics, holdout = sorted(metrics_df.collect())
    assert holdout.accuracy is None and model_metrics
    for row in model_metrics:
        assert (sum(row[5:9]), row.tp + row.fn) == (holdout.n_clean, holdout.n_positive)
        assert row.accuracy >= holdout.n_positive / holdout.n_clean + 0.03


def test_rounds_without_success_marker_are_not_finished(spark, tmp_path):
    for round_no in (1, 2, 3):
        (tmp_path / "metrics" / f"round={round_no}").mkdir(parents=True)
    (tmp_path / "metrics" / "round=1" / "_SUCCESS").touch()
    assert round_metrics_table(spark, str(tmp_path)).finished() == [1]
