"""Test the sliding-window search against a brute-force reference, and the Spark operators built on it."""

import random
import re

import pyarrow as pa
import pytest

from tallygraph.llm import decontamination
from tallygraph.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    find_benchmark_matches,
    remove_contaminated,
)
from tallygraph.session import create_small_df
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

BENCHMARK_ITEMS = [
    prose(500 + n, length) for n, length in enumerate([5, 14, 14, 30, 60, 90])
] + ["ba ko ri sa " * 6]


def count_overlap_bytes(words, other_words):
    """Count the bytes of `words` covered by five-word shingles that also occur in `other_words`."""
    other_shingles = {
        tuple(other_words[i : i + 5]) for i in range(len(other_words) - 4)
    }
    covered = {
        i + offset
        for i in range(len(words))
        if tuple(words[i : i + 5]) in other_shingles
        for offset in range(5)
    }
    return sum(len(words[i].encode()) for i in covered)


def best_windows(text):
    """Return (item ID, similarity, first word index) for each match by comparing every window with every item."""
    (doc_words, *items), matches = (
        re.findall(r"[^\W_]+", passage.lower()) for passage in (text, *BENCHMARK_ITEMS)
    ), []
    for item_id, item in enumerate(items):
        windows = [
            doc_words[i : i + len(item)]
            for i in range(max(len(doc_words) - len(item) + 1, 1))
        ]
        overlaps = [
            min(count_overlap_bytes(window, item), count_overlap_bytes(item, window))
            for window in windows
        ]
        if (similarity := max(overlaps) / count_overlap_bytes(item, item)) >= 0.8:
            matches.append(
                (item_id, pytest.approx(similarity), overlaps.index(max(overlaps)))
            )
    return matches


def make_perturbed_copies():
    rng = random.Random(4)
    for seed in range(150):
        words = BENCHMARK_ITEMS[seed % len(BENCHMARK_ITEMS)].split()[
            rng.randrange(3) : None if seed % 4 else -rng.randrange(1, 6)
        ]
        for _ in range(rng.randrange(3) if words else 0):
            words[rng.randrange(len(words))] = "other"
        yield " ".join(
            [
                prose(seed, rng.randrange(2) * 20),
                *words,
                prose(-seed, rng.randrange(2) * 9),
            ]
        )


def search(texts, config, items=BENCHMARK_ITEMS):
    index = BenchmarkIndex(pa.array(range(len(items))), pa.array(items), config)
    return [
        [tuple(match.values())[:3] for match in matches]
        for matches in index(pa.array(texts)).to_pylist()
    ]


def test_window_pruning_matches_brute_force():
    texts = [*make_perturbed_copies(), *BENCHMARK_ITEMS, " ".join(BENCHMARK_ITEMS), ""]
    assert search(texts, MatchConfig(radius=63)) == [
        best_windows(text) for text in texts
    ]


def test_default_radius_has_high_recall_on_perturbed_copies():
    texts = list(make_perturbed_copies())
    n_found, n_expected = (
        sum(map(len, results))
        for results in (search(texts, MatchConfig()), map(best_windows, texts))
    )
    assert n_expected > 30 and 0.95 * n_expected <= n_found <= n_expected


def test_only_windows_within_radius_are_candidates():
    texts = [BENCHMARK_ITEMS[5], BENCHMARK_ITEMS[5][:-30]]
    assert [len(matches) for matches in search(texts, MatchConfig())] == [1, 1]
    assert [len(matches) for matches in search(texts, MatchConfig(radius=0))] == [1, 0]


def test_finds_short_items_and_items_without_spaces():
    # These benchmark questions are synthetic.
    items = [
        "Quux",
        "Why so?",
        "What is 2+2",
        "今天天气很好。我们去公园散步吧。",
        "猫",
        "วันนี้อากาศดีมาก",
        "?!",
    ]
    texts = [
        f"{prose(n, 9)}{sep}{item}{sep}{prose(-n, 9)}"
        for n, item in enumerate(items)
        for sep in (" ", "说")
    ]
    results = search(
        [
            *texts,
            *items,
            "what is 2+3 why quuxes so",
            "他说今天天气很好，我们去公园跑步吧",
        ],
        MatchConfig(),
        items,
    )
    expected = [[n] if n < 6 else [] for n in [*sorted(2 * list(range(7))), *range(7)]]
    assert [[match[0] for match in matches] for matches in results] == [
        *expected,
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("n_removed", "added"), [(1, ["other"]), (0, ["other"]), (1, [])], ids=str
)
def test_finds_injected_sample_items_after_single_word_edit(sql, n_removed, added):
    items = [text for (text,) in sql.sql("SELECT text FROM benchmark").fetchall()]
    rng = random.Random(1)
    contaminated_texts = []
    for item_id, words in enumerate(map(str.split, items)):
        pos = rng.randrange(len(words))
        contaminated_texts.append(
            " ".join(
                [
                    prose(item_id),
                    *words[:pos],
                    *added,
                    *words[pos + n_removed :],
                    prose(-item_id),
                ]
            )
        )
    matched_ids = [
        [match[0] for match in matches]
        for matches in search(contaminated_texts, MatchConfig(), items)
    ]
    assert all(
        matches in ([], [item_id]) for item_id, matches in enumerate(matched_ids)
    )
    assert sum(map(len, matched_ids)) >= 0.9 * len(items)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 1200])
def test_reports_and_removes_contaminated_documents(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (3, BENCHMARK_ITEMS[3]),
        (50, None),
        (51, "two"),
        (None, "Große Straße an der weißen Küste"),
    ]
    items = create_small_df(spark, items, "item_id bigint, text string")
    contaminated_rows = [
        (20, f"{prose(1, 20_000)} {BENCHMARK_ITEMS[3]}"),
        (21, "!! ".join(BENCHMARK_ITEMS[4].upper().split())),
        (22, f"{BENCHMARK_ITEMS[1]}\n{BENCHMARK_ITEMS[1]}\n“{BENCHMARK_ITEMS[2]}”"),
        (None, "GROSSE STRASSE AN DER WEISSEN KÜSTE"),
        (23, "One, TWO!"),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(2)),
        (30, BENCHMARK_ITEMS[5][: len(BENCHMARK_ITEMS[5]) // 2]),
    ]
    docs = documents(
        spark,
        [*contaminated_rows, contaminated_rows[1], *clean_rows],
        ["item_id", "similarity"],
    )
    expected = [
        (20, 3, 1.0, 20_000, 30),
        (22, 1, 1.0, 0, 14),
        (22, 2, 1.0, 28, 14),
        (None, None, 1.0, 0, 6),
    ]
    assert_rows_equal(
        rows(find_benchmark_matches(docs, items)),
        [*expected, (23, 51, 1.0, 1, 1), *[(21, 4, 1.0, 0, 60)] * 2],
    )
    assert rows(remove_contaminated(docs, items)) == rows(
        documents(spark, clean_rows, ["item_id", "similarity"])
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, BENCHMARK_ITEMS[1])])
    items = create_small_df(
        spark, [(1, BENCHMARK_ITEMS[1])], "item_id bigint, text string"
    )
    assert rows(find_benchmark_matches(docs.limit(0), items)) == []
    assert rows(remove_contaminated(docs, items.limit(0))) == rows(docs)
