"""Queries that apply the corpus operators to the standard tables in a data directory. Each takes `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.columns import project_without_pushdown
from tallygraph.functions.numbers import integer_divide
from tallygraph.llm import quality, toxicity
from tallygraph.llm.bpe import encode_and_decode, read_ranks
from tallygraph.llm.decontamination import find_benchmark_matches
from tallygraph.llm.embeddings import find_near_duplicate_vectors
from tallygraph.llm.filter_audit import audit_filter_orders, evaluate_filters
from tallygraph.llm.licenses import fit_license_model, scan_licenses
from tallygraph.llm.mixing import Corpus, MixConfig, mix_sources
from tallygraph.llm.periodic_runs import find_runs, most_repeated_run
from tallygraph.llm.pretokens import vocabulary_path
from tallygraph.llm.simhash import find_near_duplicate_groups
from tallygraph.llm.tasks import sanitize_text, split_on_whitespace
from tallygraph.llm.token_counts import MergeTable, count_tokens
from tallygraph.llm.training_shards import read_training_shards, write_training_shards
from tallygraph.llm.urls import (
    ALLOW,
    BLOCK,
    Lexicon,
    Rule,
    TokenizedUrls,
    estimate_word_frequencies,
    fit_url_model,
    classify_urls,
)
from tallygraph.sources.tables import read_table
from tallygraph.storage import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
MERGE_FILE = "byte_bpe_50k.json"
END_TOKEN = "<|endoftext|>"
ORDER_KEY = "epoch-0"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.95
TOKEN_LIMIT = 512
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
MIX = MixConfig(scale=1.5, max_passes=2)
# Weights are assigned round-robin to the sources, sorted by name.
MIX_WEIGHTS = (3, 1, 2)

# Holdout splits as (modulus, remainder) of the CRC-32 of the document ID. Holdout labels are excluded from training.
TOXICITY_HOLDOUT_SPLIT = (5, 0)
QUALITY_HOLDOUT_SPLIT = (3, 1)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page, by the rules or else by the words of its URL."""
    pages = read_table(spark, data_dir, "pages")
    word_frequencies = estimate_word_frequencies(read_ranks(vocabulary_path(RANK_FILE)))
    urls = TokenizedUrls.of(
        pages.select("page_id", "url"), Lexicon.fit(pages, background=word_frequencies)
    )
    classified = classify_urls(urls, fit_url_model(urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", "words"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of both outputs for comparison with another encoder."""
    encoded = encode_and_decode(
        read_table(spark, data_dir, "documents"), read_ranks(vocabulary_path(RANK_FILE))
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_HOLDOUT_SPLIT, toxicity.THRESHOLD), "offending"
    )


def training_order(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as shuffled binary shards, and list each stored sequence with a digest of its token IDs."""
    merge_table = MergeTable.from_file(vocabulary_path(MERGE_FILE))
    folder = folder or new_scratch_path(spark, "training-shards")
    docs = read_table(spark, data_dir, "documents")
    layout = write_training_shards(
        docs, merge_table, merge_table.added_tokens[END_TOKEN], folder, ORDER_KEY
    )
    n_tokens = F.least(
        F.lit(layout.sequence_length),
        layout.n_tokens - F.col("sequence") * layout.sequence_length,
    )
    return read_training_shards(spark, folder).select(
        "slot",
        "shard",
        (F.col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        "sequence",
        n_tokens.alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the most restrictive license family among them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "family", "licenses", "findings"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    merge_table = MergeTable.from_file(vocabulary_path(MERGE_FILE))
    counts = count_tokens(read_table(spark, data_dir, "documents"), merge_table)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(QUALITY_HOLDOUT_SPLIT, quality.QUALITY_THRESHOLD)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and match quality of each benchmark item found in a document. Clean documents are omitted."""
    return find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the representative retained for its group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ordering of five filters per language, counting removed documents overall and by label."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", sanitize_text("text").alias("text")
    )
    text = F.col("text")
    n_words = F.size("words").cast("bigint")
    is_too_short = n_words < 100
    is_repetitive = (
        100 * F.size(F.array_distinct("words")).cast("bigint") < 80 * n_words
    )
    has_excess_uppercase = 10 * F.regexp_count(text, F.lit("[A-Z]")).cast(
        "bigint"
    ) > F.length(text)
    has_markup = text.rlike("[#$%&*|]")
    failures = {
        "A": is_too_short,
        "B": is_repetitive,
        "C": has_excess_uppercase,
        "D": has_markup,
    }
    outcomes = evaluate_filters(
        docs.withColumn("words", split_on_whitespace("text")),
        failures,
        copies="E",
        keep=["lang"],
    )
    label_aggs = [
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    ]
    labelled = outcomes.join(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs),
        "doc_id",
        "left",
    )
    loss_conditions = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filter_orders(
        labelled, [*failures, "E"], "lang", loss_conditions, separator=""
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with the repetitions collapsed."""
    return find_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "runs", "n_dropped", "collapsed"
    )


def summarize_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, with digests of all its runs and of its collapsed text."""
    doc_runs = find_runs(docs).select(
        "doc_id",
        "runs",
        "n_dropped",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return doc_runs.select(
        "*", project_without_pushdown(most_repeated_run(F.col("runs")).alias("top"))
    ).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        integer_divide(1000 * F.col("top.length"), F.col("top.period")).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        "collapsed_sha256",
        "n_dropped",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to 1.5x the corpus size and count the words sampled from each document."""
    corpus = Corpus.of(read_table(spark, data_dir, "documents"))
    mixed = mix_sources(
        corpus, dict(zip(corpus.sources, itertools.cycle(MIX_WEIGHTS))), MIX
    ).documents()
    zero = F.lit(0).cast("bigint")
    n_sampled_words = F.aggregate(
        "pieces", zero, lambda acc, piece: acc + F.size(F.split(piece["tokens"], " "))
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_holdout(*TOXICITY_HOLDOUT_SPLIT)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_holdout(*QUALITY_HOLDOUT_SPLIT)
    )
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _is_holdout(modulus: int, remainder: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
    ).eqNullSafe(remainder)


def _prediction_columns(
    holdout_split: tuple[int, int], threshold: float
) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_holdout(*holdout_split).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
