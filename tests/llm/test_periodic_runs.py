"""Tests for suffix trees and periodic runs against brute-force references. All texts are synthetic."""

import hashlib
import os
import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallygraph.llm.arrays import prefix_sums
from tallygraph.llm.periodic_runs import RepetitionConfig, find_runs
from tallygraph.llm.queries import summarize_repeated_runs
from tallygraph.llm.suffix_trees import END, RangeMinimumQuery, SuffixForest
from tests.helpers import assert_rows_equal, get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(
    words: list[str], min_words: int = 6, min_repeats: float = 4
) -> list[tuple[int, int, int]]:
    """Find runs by comparing the text with itself at every shift, keeping the smallest period for each span."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, int(len(words) / min_repeats) + 1):
        breaks = np.flatnonzero(
            np.concatenate([[True], codes[period:] != codes[:-period], [True]])
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def expected_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed = collapse_runs(words, runs)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    ]
    metrics = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return doc_id, len(runs), *metrics, *digests, len(words) - len(split(collapsed))


def make_repetitive_words(rng: random.Random) -> list[str]:
    """Generate a word sequence with nested repetitions from a small vocabulary."""
    alphabet, words = "abcde"[: rng.randint(1, 5)], []
    for _ in range(rng.randint(0, 6)):
        repeated_suffix = words[-rng.randint(1, 12) :] * rng.randint(0, 5)
        words += repeated_suffix + rng.choices(alphabet, k=rng.randint(0, 9))
    return words


def test_range_minimum_query_matches_brute_force():
    for size in (1, 2, 7, 8, 9, 16, 17, 150):
        values = np.random.default_rng(size).integers(0, 1000, size)
        starts, ends = np.triu_indices(size + 1, 1)
        assert RangeMinimumQuery(values)(starts, ends).tolist() == [
            values[a:b].min() for a, b in zip(starts, ends)
        ]


def test_suffix_ranks_and_common_prefix_lengths_match_brute_force():
    rng = random.Random(1)
    sequences = [[*map(ord, make_repetitive_words(rng)), END] for _ in range(40)]
    symbols = sum(sequences, [])
    bounds = prefix_sums(np.array(list(map(len, sequences))))
    forest = SuffixForest(np.array(symbols), bounds)
    for start, end in zip(bounds, bounds[1:]):
        positions = range(start, end)
        assert sorted(positions, key=lambda i: forest.rank[i]) == sorted(
            positions, key=lambda i: symbols[i:end]
        )
        first, second = (indices + start for indices in np.triu_indices(end - start, 1))
        expected = [
            len(os.path.commonprefix([symbols[a:end], symbols[b:end]]))
            for a, b in zip(first, second)
        ]
        assert forest.common_extension(first, second).tolist() == expected


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (5, 2.5)])
def test_runs_match_brute_force(least):
    rng, fibonacci = random.Random(2), ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [list(fibonacci[-1]), *(make_repetitive_words(rng) for _ in range(1500))]
    results = RepetitionConfig(*least)(
        pa.array([" ".join(words) for words in texts])
    ).to_pylist()
    for words, result in zip(texts, results, strict=True):
        runs = brute_force_runs(words, *least)
        assert [tuple(run.values()) for run in result["runs"]] == runs
        assert result["collapsed"] == collapse_runs(words, runs)


def test_report_matches_reference_on_edge_cases(spark):
    tie = "x " * 6 + "y " + "a b " * 6
    near_tie = "a b c " * 4 + "a x " + "d e " * 4 + "d"
    mixed_whitespace = "a\ta\va\fa\r\na  a a a A a a"
    texts = [
        *EDGE_CASE_TEXTS,
        tie,
        near_tie,
        mixed_whitespace,
        "a " * 5,
        prose(1) + " and so on" * 9,
        f"{prose(2, 700)} " * 5,
    ]
    records = [*enumerate(texts), (8, tie), (None, tie)]
    assert_rows_equal(
        rows(summarize_repeated_runs(documents(spark, records))),
        [expected_report(doc_id, split(text)) for doc_id, text in records],
    )


def test_overwrites_conflicting_columns_and_avoids_shuffle(spark):
    docs = documents(
        spark,
        [(1, "go on " * 5 + "go home")],
        extra=["runs", "collapsed", "top", "start"],
    )
    (row,) = find_runs(docs).collect()
    assert (row.runs, row.collapsed, row.n_dropped, row.top) == (
        [(0, 11, 2)],
        "go on home",
        9,
        "mine",
    )
    assert rows(summarize_repeated_runs(docs), "start", "exponent_milli") == [(0, 5500)]
    assert "Exchange" not in get_physical_plan(
        summarize_repeated_runs(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )


def test_empty_input_returns_empty_report(spark):
    assert summarize_repeated_runs(documents(spark, [])).count() == 0


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RepetitionConfig(min_repeats=1.5)


@pytest.mark.parametrize(
    ("period", "bytes_per_word"), [(100_000, 300), (20_000, 600), (1, 600)]
)
def test_peak_memory_per_word_is_bounded(period, bytes_per_word):
    texts = pa.array([f"{prose(3, period)} " * (100_000 // period)])
    tracemalloc.start()
    try:
        runs = RepetitionConfig()(texts)[0]["runs"].as_py()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert runs == (
        [{"start": 0, "length": 100_000, "period": period}] if period < 100_000 else []
    )
    assert peak < bytes_per_word * 100_000
