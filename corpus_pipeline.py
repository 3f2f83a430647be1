"""Corpus pipeline: quality filtering, toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the labelled documents
and the benchmark. Its output is materialized before the next stage reads it, so a failure recomputes at most one stage.
The filters preserve the input schema; see each filter's module for its edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.bpe import encode_and_decode, read_ranks
from tallygraph.llm.decontamination import remove_contaminated
from tallygraph.llm.pretokens import vocabulary_path
from tallygraph.llm.quality import remove_low_quality
from tallygraph.llm.queries import (
    MAX_BIT_DISTANCE,
    RANK_FILE,
    SHINGLE_WORDS,
    train_quality_model,
    train_toxicity_model,
)
from tallygraph.llm.simhash import remove_near_duplicates
from tallygraph.llm.tasks import sanitize_text
from tallygraph.llm.toxicity import remove_toxic
from tallygraph.sources.tables import read_table
from tallygraph.storage import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier rates low quality, or whose text is null or has no words."""
    return remove_low_quality(docs, train_quality_model(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of containing a toxic sentence exceeds 0.5."""
    return remove_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return remove_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each `doc_id` with its token ids, token count and a round-trip check. All other columns are dropped.

    Null or empty text yields no token ids, long text is not truncated, and duplicate rows are preserved.
    """
    encoded = encode_and_decode(docs, read_ranks(vocabulary_path(RANK_FILE)))
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
