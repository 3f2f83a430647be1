"""Test cleaning, categorical encoding, splits, upserts and feature profiling."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tallygraph.operators import encoding
from tallygraph.operators.cleaning import (
    clean_records,
    audit_cleaning,
    drop_columns,
    drop_null_rows,
    filter_finite_records,
    select_by_type,
    select_columns,
    sentinel_to_null,
)
from tallygraph.operators.encoding import (
    CategoryDictionary,
    assemble_features,
    index_strings,
    index_strings_per_group,
)
from tallygraph.operators.merging import (
    upsert_non_null_values,
    get_latest_per_key,
    upsert_records,
)
from tallygraph.operators.profiling import compute_bin_edges, compute_correlations
from tallygraph.plans.census import feature_bin_edges
from tallygraph.plans.inputs_sql import CLEAN_RECORDS
from tallygraph.schemas import PredictionTask
from tallygraph.session import settings, create_small_df
from tests.helpers import assert_rows_equal, rows

TASK = PredictionTask(
    key="id", label="y", features=("job", "note"), unknown_in=("job",)
)
SURVEY_ROWS = [
    (1, "a", "?", 0),
    (2, "?", "b", 0),
    (3, " ?", "", 1),
    (4, None, None, 1),
    (5, "a", "b", None),
]


@pytest.fixture
def answers(spark):
    return create_small_df(spark, SURVEY_ROWS, "id int, job string, note string, y int")


def test_only_exact_sentinel_becomes_null(spark):
    df = create_small_df(
        spark, enumerate(["?", " ?", "", None, "a"]), "n int, text string"
    )
    assert rows(sentinel_to_null(df, ["text"])) == list(
        enumerate([None, " ?", "", None, "a"])
    )


def test_cleaning_drops_nulls_in_any_column_and_sentinels_in_configured_columns(
    answers,
):
    assert rows(clean_records(answers, TASK), "id") == [(1,), (3,)]
    assert rows(drop_null_rows(answers), "id") == [(1,), (2,), (3,)]


def test_audit_attributes_dropped_row_to_column_only_if_sole_cause(answers):
    assert rows(audit_cleaning(answers, TASK)) == [
        ("job", 5, 2, 1, 1, 1, 2),
        ("note", 5, 2, 1, 1, 0, 2),
        ("y", 5, 2, 1, 0, 1, 2),
    ]
    assert rows(audit_cleaning(answers.limit(0), TASK)) == [
        (name, 0, 0, 0, 0, 0, 0) for name in ("job", "note", "y")
    ]


def test_column_names_are_matched_literally(spark):
    df = create_small_df(spark, [(1, "a")], "`views (2015.07)` int, `Page Name` string")
    assert rows(select_columns(df, ["views (2015.07)"])) == [(1,)]
    assert (
        select_by_type(df).columns
        == drop_columns(df, ["views (2015.07)"]).columns
        == ["Page Name"]
    )
    with pytest.raises(ValueError, match="views"):
        drop_columns(df, ["views"])


def test_finite_filter_drops_null_nan_and_infinity(spark):
    values = [1.0, None, math.nan, math.inf, -math.inf]
    df = create_small_df(
        spark,
        [(n, value, 1) for n, value in enumerate(values)],
        "id int, v float, y int",
    )
    assert rows(filter_finite_records(df, PredictionTask("id", "y", ("v",))), "id") == [
        (0,)
    ]


def test_index_strings_orders_by_frequency_then_code_point(spark):
    texts = ["b", "a", "c", "c", "B", "", "\U0001f600", "\uff5e", None]
    encoded_df = index_strings(
        create_small_df(spark, zip(texts, texts), "text string, code string"), ["code"]
    )
    assert dict(encoded_df.collect()) == {
        "c": 0,
        "": 1,
        "B": 2,
        "a": 3,
        "b": 4,
        "\uff5e": 5,
        "\U0001f600": 6,
        None: None,
    }


def test_index_strings_matches_mllib_string_indexer(spark):
    df = spark.range(500).select(
        "id", (F.col("id") * F.col("id") % 23).cast("string").alias("text")
    )
    indexed_df = StringIndexer(inputCol="text", outputCol="code").fit(df).transform(df)
    assert_rows_equal(rows(indexed_df, "id", "code"), rows(index_strings(df)))


def test_large_saved_dictionary_encodes_common_rare_and_unseen_categories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(encoding, "WINDOW_ROWS", 100)
    texts = ["hot"] * 500 + [f"text {n % 700}" for n in range(900)]
    CategoryDictionary.fit(create_small_df(spark, zip(texts), "code string")).save(
        str(tmp_path)
    )
    incoming_df = create_small_df(
        spark,
        [(text, text) for text in [*texts, "unseen", None]],
        "text string, code string",
    )
    sorted_counts = sorted(
        Counter(texts).items(), key=lambda entry: (-entry[1], entry[0])
    )
    expected_codes = {text: code for code, (text, _) in enumerate(sorted_counts)} | {
        "unseen": 701,
        None: None,
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encoded_rows = rows(
            CategoryDictionary.load(spark, str(tmp_path)).encode(incoming_df, ["code"])
        )
    assert_rows_equal(
        encoded_rows,
        [(text, expected_codes[text]) for text in [*texts, "unseen", None]],
    )


def test_strings_are_indexed_independently_per_group(spark):
    df = create_small_df(
        spark,
        [(1, 1, "a"), (2, 1, "b"), (3, 1, "b"), (4, 2, "a")],
        "id int, batch int, text string",
    )
    assert rows(index_strings_per_group(df, ["text"], "batch"), "id", "text") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_feature_vectors_preserve_column_order_and_zeros(spark):
    df = create_small_df(spark, [(0, 2.5, 7)], "a int, b float, c bigint")
    assert assemble_features(df, ["c", "a", "b"]).first().features == [7.0, 0.0, 2.5]


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions_df = create_small_df(
        spark,
        [(1, 2, 0, None), (1, 1, 9, "old"), (2, 1, 1, "only")],
        "id int, file int, line int, v string",
    )
    assert rows(get_latest_per_key(versions_df, "id", ["file", "line"]), "id", "v") == [
        (1, None),
        (2, "only"),
    ]


def test_upserts_replace_rows_or_merge_non_null_values(spark):
    existing_df = create_small_df(
        spark, [(1, "a", 1), (2, "b", None), (3, "c", 3)], "id int, s string, n int"
    )
    incoming_df = create_small_df(
        spark, [(1, None, 5), (2, "b", None), (4, None, None)], existing_df.schema
    )
    assert rows(upsert_records(existing_df, incoming_df, "id")) == [
        (1, None, 5, "updated"),
        (2, "b", None, "unchanged"),
        (3, "c", 3, "unchanged"),
        (4, None, None, "inserted"),
    ]
    assert rows(upsert_non_null_values(existing_df, incoming_df, "id")) == [
        (1, "a", 5, "merged"),
        (2, "b", None, "merged"),
        (3, "c", 3, "kept"),
        (4, None, None, "inserted"),
    ]


def test_bin_edges_match_quantiles(spark, data_dir, sql):
    records = sql.sql(CLEAN_RECORDS).fetchnumpy()
    edges = feature_bin_edges(spark, data_dir).collect()
    assert len(edges) == 6 * 40
    for row in edges:
        values = records[row.column_name]
        assert row.edge in values and row.n_values == len(values)
        assert (
            (values < row.edge).mean() - 0.002
            <= row.edge_no / 41
            <= (values <= row.edge).mean() + 0.002
        )


def test_empty_input_has_no_bin_edges(spark):
    assert compute_bin_edges(spark.range(0), ["id"], 4).count() == 0


def test_correlations_use_pairwise_finite_rows(spark):
    records = [(1.0, 2.0, 0.1), (2.0, 1.0, 0.1), (4.0, 7.0, None), (math.nan, 3.0, 0.1)]
    df = create_small_df(spark, records, "a double, b double, c double")
    expected = [
        ("a", "b", 3, np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]),
        ("a", "c", 2, None),
        ("b", "c", 3, None),
    ]
    assert_rows_equal(rows(compute_correlations(df, ["c", "a", "b"])), expected)
