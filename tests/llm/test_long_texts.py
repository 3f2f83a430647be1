"""Test that chunked processing of long texts matches unchunked results and uses bounded memory."""

import random
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tallygraph.llm import queries, words
from tallygraph.llm.decontamination import BenchmarkIndex, MatchConfig
from tallygraph.llm.quality import term_vectors
from tallygraph.llm.simhash import fingerprints
from tests.helpers import assert_rows_equal, rows
from tests.llm.corpus import documents, prose
from tests.llm.test_simhash import reference_simhash

BENCHMARK_ITEMS = [prose(10, 40), prose(11, 25), "two words", "漢漢"]
INDEX = BenchmarkIndex(
    pa.array(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), MatchConfig()
)


def make_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    fragments = [
        "a",
        "Bc",
        "é",
        "漢",
        "7",
        " ",
        " ",
        "\n",
        "\t\v\f\r",
        "\x1c",
        ". ",
        "。",
        "—",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(100)
    ]
    return [
        "",
        " " * 90,
        "z" * 90,
        "two" + " " * 90 + "words",
        "!? " * 30,
        "a b " * 30,
        prose(1, 90) * 3,
        *random_texts,
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 50])
def test_chunked_results_match_unchunked(monkeypatch, piece_bytes):
    texts = make_edge_case_texts()
    unchunked = term_vectors(pa.array(texts))
    monkeypatch.setattr(words, "PIECE_BYTES", piece_bytes)
    assert np.array_equal(term_vectors(pa.array(texts)[1:]), unchunked[1:])
    for width in (1, 4):
        assert fingerprints(pa.array(texts), width).to_pylist() == [
            reference_simhash(text, width) for text in texts
        ]


@pytest.mark.parametrize("piece_bytes", [1, 90, 700])
def test_finds_benchmark_items_across_chunk_boundaries(monkeypatch, piece_bytes):
    truncated_item = BENCHMARK_ITEMS[0].rsplit(maxsplit=2)[0]
    contaminated_texts = [
        f"{prose(n, 17 * n)} {truncated_item} {BENCHMARK_ITEMS[1]} {prose(n)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]}"
        for n in range(4)
    ]
    texts = pa.array(
        [*contaminated_texts, truncated_item, *make_edge_case_texts()[:30]]
    )
    unchunked = INDEX(texts).to_pylist()
    word_offsets = [
        [match["first_word"] for match in matches] for matches in unchunked[:5]
    ]
    assert word_offsets == [*([17 * n + 123, 17 * n + 38] for n in range(4)), [0]]
    monkeypatch.setattr(words, "PIECE_BYTES", piece_bytes)
    assert INDEX(texts).to_pylist() == unchunked


@pytest.mark.parametrize(
    ("work", "megabytes"),
    [(term_vectors, 50), (INDEX, 50), (partial(fingerprints, shingle_words=4), 10)],
)
def test_long_text_peak_memory_is_under_64_megabytes(work, megabytes):
    passage = prose(2, 50_000) + "\n"
    texts = pa.array([passage * (megabytes * 2**20 // len(passage))])
    tracemalloc.start()
    try:
        work(texts)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_simhash_groups_returns_16_hex_digits_for_long_and_empty_texts(spark, tmp_path):
    texts = [prose(3, 200_000), None, "", *map(prose, range(20))]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, f"{reference_simhash(text) % 2**64:016x}", n if text else 1)
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(rows(queries.simhash_groups(spark, str(tmp_path))), expected)
