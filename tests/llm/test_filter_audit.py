"""Test the filter order audit against brute-force evaluation of every permutation. All texts are synthetic."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallygraph.llm.decision_diagrams import DecisionDiagram
from tallygraph.llm.filter_audit import audit_filter_orders, evaluate_filters
from tallygraph.llm.queries import filter_interactions
from tallygraph.llm.queries_sql import FILTER_INTERACTIONS
from tallygraph.session import settings, create_small_df
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb_connection,
    rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def evaluate_filter_permutations(
    group: str, docs: list[tuple[set, bool]], filters: list[str]
) -> list[tuple]:
    """Return the expected audit rows for every filter order. Each document is a (failed filters, is_good) pair."""
    steps, shapley = [], Counter()
    for order in itertools.permutations(filters):
        remaining = docs
        for step, name in enumerate(order, start=1):
            removed, remaining = [doc for doc in remaining if name in doc[0]], [
                doc for doc in remaining if name not in doc[0]
            ]
            n_redundant = sum(
                name in failed and not failed.isdisjoint(order[: step - 1])
                for failed, _ in docs
            )
            n_exclusive = sum(failed == {name} for failed, _ in docs)
            n_good_removed = sum(bool(doc[1]) for doc in removed)
            steps.append(
                (
                    group,
                    ",".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_exclusive,
                    n_good_removed,
                    name,
                )
            )
            shapley[name] += len(removed)
    return [(*row[:-1], shapley[row[-1]], row[-1]) for row in steps]


@pytest.mark.parametrize("n_filters", [1, 2, 3, 6])
def test_swaps_visit_each_permutation_once_and_preserve_counts(n_filters):
    rng = random.Random(n_filters)
    counts = {
        rng.randrange(1 << n_filters): (rng.randint(1, 3), rng.randint(0, 1))
        for _ in range(20)
    }
    diagram = DecisionDiagram(n_filters, counts)
    seen = []
    for order in diagram.orders():
        seen.append(order)
        assert all(
            diagram.counts_of(mask) == counts.get(mask, (0, 0))
            for mask in range(1 << n_filters)
        )
    assert len(seen) == len(set(seen)) == math.factorial(n_filters)


def test_equal_subdiagrams_are_shared_in_every_order():
    diagram = DecisionDiagram(5, {mask: (mask.bit_count() + 1,) for mask in range(32)})
    for _ in diagram.orders():
        assert all(
            len(nodes) <= level + 2 for level, nodes in enumerate(diagram.levels)
        )


def test_audit_matches_brute_force(spark):
    rng = random.Random(5)
    filters = ["short", "mask", "kept", "a.b"]
    outcomes = [True, False, False, None]
    records = [
        (rng.choice(["en", "en", "de", "", None]), *rng.choices(outcomes, k=5))
        for _ in range(300)
    ]
    records += [("alone", False, False, False, False, True)] * 2
    schema = ", ".join(
        ["step string", *(f"`{name}` boolean" for name in [*filters, "part"])]
    )
    audit = audit_filter_orders(
        create_small_df(spark, records, schema),
        filters,
        "step",
        {"good_lost": F.col("part")},
    )
    docs_by_group = {}
    for group, *failure_flags, is_good in records:
        docs_by_group.setdefault(group or "", []).append(
            (set(itertools.compress(filters, failure_flags)), is_good)
        )
    assert_rows_equal(
        rows(audit),
        [
            row
            for group, docs in docs_by_group.items()
            for row in evaluate_filter_permutations(group, docs, filters)
        ],
    )


def test_flags_duplicate_only_if_same_text_has_smaller_doc_id(spark):
    records = [
        (5, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, "A"),
        (7, None),
        (8, ""),
        (2, "b"),
        (None, "c"),
    ]
    docs = documents(spark, records, extra=["row", "digest", "id", "copy"])
    outcomes = evaluate_filters(
        docs, {"upper": F.col("text") == "A"}, copies="copy", keep=["id"]
    )
    assert outcomes.columns == ["doc_id", "id", "upper", "copy"]
    assert_rows_equal(
        rows(outcomes),
        [(doc_id, "mine", text == "A", doc_id in (5, 8)) for doc_id, text in records],
    )


def test_duplicate_texts_do_not_cause_partition_skew(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'same' AS text")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        duplicates = evaluate_filters(docs, {}, copies="copy").filter("copy")
        partition_sizes = [
            row[1]
            for row in duplicates.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1200


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="different filters"):
        audit_filter_orders(spark.range(1), list("abcdefghi"))


@pytest.mark.parametrize("n_rows", [0, 60])
def test_query_matches_sql_on_edge_case_rows(spark, tmp_path, n_rows):
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words,
        unique_words[:99],
        unique_words[:80] + ["w0"] * 20,
        unique_words[:79] + ["w0"] * 21,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map("\v".join, boundary_cases),
        "A😀cdefghij",
        "A😀cdefghi",
        "a | b",
        prose(1, 150),
    ]
    langs = itertools.cycle(["en", None, "de", "", "EN"])
    records = [
        (99 - i, text, lang)
        for i, text, lang in zip(range(n_rows), itertools.cycle(texts), langs)
    ]
    docs = create_small_df(
        spark, records + records[:3], "doc_id bigint, text string, lang string"
    )
    docs.selectExpr("*", "1 AS words", "2 AS A", "3 AS quality").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (doc_id, [1, 0, None][doc_id % 3], [None, 1][doc_id % 2])
        for doc_id in [*range(50, 120), 99]
    ]
    create_small_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    audit = filter_interactions(spark, str(tmp_path))
    assert_matches_sql(
        audit, create_duckdb_connection(str(tmp_path)), FILTER_INTERACTIONS
    )
    assert audit.count() == (4 * 120 * 5 if n_rows else 0)


def test_query_matches_sql_on_sample_data(spark, data_dir, sql):
    assert_matches_sql(filter_interactions(spark, data_dir), sql, FILTER_INTERACTIONS)
