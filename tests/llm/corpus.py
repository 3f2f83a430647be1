"""Synthetic texts and small DataFrames for the corpus tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallygraph.llm.pretokens import vocabulary_path
from tallygraph.session import create_small_df

_SYLLABLES = (
    "ba",
    "ko",
    "ri",
    "ten",
    "mul",
    "sa",
    "do",
    "vé",
    "nix",
    "lo",
    "pa",
    "ung",
)
_WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in ("", *_SYLLABLES)
    for third in ("", "n", "ta")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!?",
    "one",
    "ÉCOLE 漢字 😀 x",
    "word " * 30_000 + "end",
    "z" * 20_000,
]

# Disable automatic broadcast joins and AQE, so partitions are not split or coalesced at runtime.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.files.minPartitionNum": 16,
}


def prose(seed: int, n_words: int = 60) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        rng.choice(_WORDS) + rng.choices(["", ",", "."], [10, 1, 1])[0]
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra: Iterable[str] = ()
) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id` and `text`, plus a constant column for each name in `extra`."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in extra])


def get_vocabulary_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return vocabulary_path(name)
