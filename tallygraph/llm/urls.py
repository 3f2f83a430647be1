"""Classify URLs with allow/block rules, falling back to a classifier over the words in the host and path.

Names such as `cheappillsonline` are segmented into their most likely words by Viterbi search under a unigram model.
Multinomial naive Bayes then scores host words and path words as separate features. The lexicon, model weights and
rules are DataFrames, so none has a size limit. Each distinct name is segmented once, after its substrings have been
joined to the lexicon, and each distinct URL is classified once. All joins handle key skew.

A URL that is null or has no `://` has an empty host and path, matches no rule and gets the classifier's prior. URLs
are never truncated. The longest matching rule wins, with ties broken by longer host, then by block over allow. Every
row gets a verdict, including duplicates. Empty input gives an empty result, and an input column with the same name as
a result column is overwritten. A classifier with no training examples allows everything.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.llm.tasks import sanitize_text
from tallygraph.operators.joins import checkpoint_and_check_size, lookup_join
from tallygraph.session import create_small_df
from tallygraph.storage import checkpoint, checkpoint_observing, stage

ALLOW, BLOCK = "allow", "block"

# Keywords of gambling, adult, drug, advertising and abuse sites, used to bootstrap the model when there are no labels.
SEED_WORDS = (
    "casino",
    "casinos",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "roulette",
    "gambling",
    "adult",
    "porn",
    "xxx",
    "escort",
    "escorts",
    "pills",
    "viagra",
    "cialis",
    "steroids",
    "ads",
    "adserver",
    "popunder",
    "spam",
    "phishing",
    "malware",
    "warez",
    "keygen",
)

LETTER_COST = math.log(10)
RARE_WORD_FREQUENCY = 1e-5

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "words", "block_probability")


class Rule(NamedTuple):
    """An allow or block rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Lexicon:
    """Word counts keyed by `word_hash`, with the corpus word total and the distinct word `lengths`."""

    counts: DataFrame
    n_words: int
    lengths: list[int]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        text_col: str = "html",
        extra_words: Iterable[str] = SEED_WORDS,
        background: Mapping[str, float] | None = None,
    ) -> Lexicon:
        """Build a lexicon by counting the words in `text_col` after stripping markup.

        `extra_words` get a minimum frequency of 1 in 100,000, and `background` maps words to their minimum frequency.
        """
        words = pages.select(
            F.explode(
                _extract_letter_runs(
                    F.regexp_replace(sanitize_text(text_col), "<[^<>]*>", " ")
                )
            ).alias("word")
        )
        min_frequencies = {
            **dict.fromkeys(extra_words, RARE_WORD_FREQUENCY),
            **(background or {}),
        }
        extra_df = create_small_df(
            pages.sparkSession, min_frequencies.items(), "word string, share double"
        )
        all_words = words.unionByName(extra_df, allowMissingColumns=True)
        counts = all_words.groupBy(
            F.xxhash64("word").alias("word_hash"), F.length("word").alias("length")
        ).agg(
            F.count_if(F.isnull("share")).alias("count"), F.max("share").alias("share")
        )
        counts, observed = checkpoint_observing(
            counts, n_words=F.sum("count"), lengths=F.collect_set("length")
        )
        min_count = F.floor(F.col("share") * (observed["n_words"] or 0)) + 1
        counts = counts.select(
            "word_hash", F.greatest("count", min_count).alias("count")
        )
        return cls(counts, observed["n_words"] or 0, sorted(observed["lengths"]))

    def split(self, names: DataFrame) -> DataFrame:
        """Segment each distinct `name` into its most likely `words`, returned as a space-separated string."""
        name = F.col("name")
        unknown_cost = math.log(self.n_words + 1)
        lengths = F.filter(
            F.lit(self.lengths).cast("array<int>"),
            lambda length: length <= F.length(name),
        )
        starts = F.sequence(F.lit(1), F.length(name) - F.col("length") + 1)
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.substring(name, start, F.col("length")))
        )
        names = checkpoint(names.withColumn("name_hash", F.xxhash64(name)))
        substrings = names.withColumn("length", F.explode(lengths))
        substrings = substrings.select(
            "name_hash", "length", F.posexplode(hashes).alias("start", "word_hash")
        )
        word_span = F.struct(
            "start",
            (F.col("start") + F.col("length")).alias("end"),
            unknown_cost - F.log("count"),
        )
        matches = lookup_join(substrings, self.counts, "word_hash", "inner").groupBy(
            "name_hash"
        )

        def segment_batch(name_batch: pa.Array, span_batch: pa.Array) -> pa.Array:
            span_lists = (
                [tuple(span.values()) for span in spans.as_py() or []]
                for spans in span_batch
            )
            splits = (
                segment_words(name, spans, unknown_cost)
                for name, spans in zip(name_batch.to_pylist(), span_lists)
            )
            return pa.array(map(" ".join, splits), pa.string())

        lattices = names.join(
            matches.agg(F.collect_list(word_span).alias("known")), "name_hash", "left"
        )
        return lattices.select(
            name,
            F.arrow_udf(segment_batch, "string")(name, F.col("known")).alias("words"),
        )


def estimate_word_frequencies(ranks: Mapping[bytes, int]) -> dict[str, float]:
    """Estimate the frequencies of whole words in a byte-level English vocabulary from their ranks, using Zipf's law.

    Hostnames are often English even when their pages are not. Using the result as a lexicon's `background` prevents
    false splits such as `ads` in `threads`. The last-ranked token gets `RARE_WORD_FREQUENCY`, as does each regular
    plural with no token of its own. Tokens of one or two letters are skipped, since most are only word prefixes.
    """
    frequencies = defaultdict(float)
    for token, rank in ranks.items():
        if re.fullmatch(rb" [A-Za-z]{3,}", token):
            frequencies[token[1:].lower().decode()] += (
                RARE_WORD_FREQUENCY * len(ranks) / (rank + 1)
            )
    plurals = (
        f"{word}s"
        for word in frequencies
        if not word.endswith(("s", "x", "y", "z", "ch", "sh"))
    )
    return {**dict.fromkeys(plurals, RARE_WORD_FREQUENCY), **frequencies}


def segment_words(
    name: str, known_spans: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of `name`, given the (start, end, cost) of each known word in it.

    Any other substring costs `unknown_cost` plus `LETTER_COST` per letter, so each letter makes it 10x less likely.
    """
    spans_by_end = defaultdict(list)
    for start, end, cost in known_spans:
        spans_by_end[end].append((start, cost))
    best, best_unknown_start = [(0.0, 0)], (0.0, 0)
    for end in range(1, len(name) + 1):
        unknown_candidate = (
            best_unknown_start[0] + unknown_cost + end * LETTER_COST,
            best_unknown_start[1],
        )
        best.append(
            min(
                [
                    unknown_candidate,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in spans_by_end[end]
                    ),
                ]
            )
        )
        best_unknown_start = min(
            best_unknown_start, (best[end][0] - end * LETTER_COST, end)
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


@dataclass(frozen=True)
class TokenizedUrls:
    """A table's distinct `addresses`, with `host` and `path`, and their `tokens`, with one row per word."""

    table: DataFrame
    address: Column
    addresses: DataFrame
    tokens: DataFrame

    @classmethod
    def of(cls, df: DataFrame, lexicon: Lexicon, url_col: str = "url") -> TokenizedUrls:
        host, path = parse_host_and_path(sanitize_text(url_col))
        address = F.concat(host, path)
        addresses = stage(
            df.select(address, host, path).toDF("address", "host", "path").distinct(),
            "addresses",
        )
        indexed_names = F.posexplode(_extract_letter_runs(F.col("address"))).alias(
            "name_no", "name"
        )
        # Key by digest to avoid copying the full address into every token row.
        names = addresses.select(
            _hash_address(),
            F.size(_extract_letter_runs(F.col("host"))).alias("n_in_host"),
            indexed_names,
        )
        splits = lexicon.split(names.select("name").distinct()).withColumn(
            "name_hash", F.xxhash64("name")
        )
        splits, can_broadcast = checkpoint_and_check_size(splits)
        names = names.withColumn("name_hash", F.xxhash64("name"))
        tokens = lookup_join(
            names, splits, "name_hash", "inner", can_broadcast, also=["name"]
        ).select(
            "digest",
            (F.col("name_no") < F.col("n_in_host")).alias("in_host"),
            "name_no",
            F.posexplode(F.split("words", " ")).alias("word_no", "word"),
        )
        tokens = stage(tokens, "url-words").withColumn(
            "token", F.xxhash64("in_host", "word")
        )
        return cls(df, address, addresses.select("*", _hash_address()), tokens)


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model: the log-odds of blocking are `prior` plus the `weight` of each `token` found in `weights`."""

    prior: float
    weights: DataFrame


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first `://` to `/`, `?` or `#`) and the path (up to `?` or `#`)."""
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fit_url_model(
    urls: TokenizedUrls, label: str | None = None, seeds: Sequence[str] = SEED_WORDS
) -> UrlModel:
    """Fit naive Bayes with add-one smoothing on all rows with a non-null `label` (true or 1 means block).

    Without labels, a URL is labelled as blocked if any word in its host is in `seeds`, and the classifier learns
    the words that co-occur with them. Each seed is weighted as if it appeared in every blocked host, so it still
    contributes when no training example contains it.
    """
    spark = urls.table.sparkSession
    in_host = F.col("in_host")
    labelled = urls.table.select(
        urls.address, column(label).cast("boolean") if label else F.lit(False)
    )
    examples = (
        labelled.toDF("address", "blocked")
        .dropna()
        .groupBy(_hash_address(), "blocked")
        .count()
    )
    if label is None:
        seed_hits = (
            urls.tokens.filter(in_host & F.col("word").isin(list(seeds)))
            .select("digest", in_host)
            .distinct()
        )
        examples = (
            examples.join(seed_hits, "digest", "left")
            .withColumn("blocked", in_host.isNotNull())
            .drop("in_host")
        )
    count_aggs = {
        "n_blocked": F.sum(F.when(F.col("blocked"), F.col("count")).otherwise(0)),
        "n_allowed": F.sum(F.when(~F.col("blocked"), F.col("count")).otherwise(0)),
    }
    examples, class_counts = checkpoint_observing(examples, **count_aggs)
    if not class_counts["n_blocked"]:
        return UrlModel(
            -math.inf, create_small_df(spark, [], "token bigint, weight double")
        )

    counts = (
        urls.tokens.join(examples, "digest")
        .groupBy("token")
        .agg(*[count_aggs[name].alias(name) for name in count_aggs])
    )
    counts, totals = checkpoint_observing(
        counts, **{name: F.sum(F.col(name) + 1) for name in count_aggs}
    )
    seed_counts = create_small_df(spark, zip(seeds), "word string")
    seed_counts = seed_counts.select(
        F.xxhash64(F.lit(True), "word"), F.lit(class_counts["n_blocked"]), F.lit(0)
    )
    counts = (
        counts.union(seed_counts)
        .groupBy("token")
        .agg(*[F.max(name).alias(name) for name in count_aggs])
    )
    log_p_blocked, log_p_allowed = (
        F.log((F.col(name) + 1) / (totals[name] or 1)) for name in count_aggs
    )
    prior = math.log(class_counts["n_blocked"] / (class_counts["n_allowed"] + 1))
    return UrlModel(
        prior, counts.select("token", (log_p_blocked - log_p_allowed).alias("weight"))
    )


def classify_urls(
    urls: TokenizedUrls, model: UrlModel, rules: Iterable[Rule] = ()
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` (or null), `verdict`, `words` and `block_probability` to each row."""
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("name_no", "word_no", "word", "weight"))
    )
    weighted_tokens = lookup_join(urls.tokens, model.weights, "token", "left").fillna(
        0.0, ["weight"]
    )
    scored = weighted_tokens.groupBy("digest").agg(sorted_tokens.alias("tokens"))
    total_weight = F.aggregate(
        "tokens.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    probability = 1 / (1 + F.exp(-model.prior - F.coalesce(total_weight, F.lit(0.0))))
    verdict = F.coalesce("verdict", F.when(probability > 0.5, BLOCK).otherwise(ALLOW))
    classified = urls.addresses.join(scored, "digest", "left").join(
        _match_rules(urls.addresses, rules), "digest", "left"
    )
    result_cols = [
        "host",
        "path",
        "rule",
        verdict,
        F.array_join("tokens.word", " "),
        probability,
    ]
    classified = classified.select(F.xxhash64("address"), "digest", *result_cols).toDF(
        "address_hash", "digest", *_RESULT_COLUMNS
    )
    classified, can_broadcast = checkpoint_and_check_size(classified)

    input_struct = F.struct(
        *[
            column(name)
            for name in urls.table.columns
            if name.lower() not in _RESULT_COLUMNS
        ]
    )
    input_df = urls.table.select(input_struct, urls.address).toDF("row", "address")
    input_df = input_df.select(
        "row", F.xxhash64("address").alias("address_hash"), _hash_address()
    )
    joined = lookup_join(
        input_df, classified, "address_hash", "inner", can_broadcast, also=["digest"]
    )
    return joined.withColumn(
        "words", F.coalesce(F.split("words", " "), F.array())
    ).select("row.*", *_RESULT_COLUMNS)


def _match_rules(addresses: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return the highest-priority `rule` and its `verdict` for each matched address, joining on host suffixes."""
    rules = [rule._replace(host=rule.host.lower()) for rule in rules]
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {min(invalid_verdicts)!r}.")
    rules_df = create_small_df(
        addresses.sparkSession, rules, "verdict string, domain string, prefix string"
    )
    depths = sorted({rule.host.count(".") + 1 for rule in rules}) or [1]
    suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -depth) for depth in depths])
    )
    domains = addresses.select("digest", "path", F.explode(suffixes).alias("domain"))
    domains, rules_df = (
        df.withColumn("domain_hash", F.xxhash64("domain")) for df in (domains, rules_df)
    )
    matches = lookup_join(
        domains, rules_df, "domain_hash", "inner", also=["domain"]
    ).filter(F.startswith("path", "prefix"))
    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("digest")
        .agg(best_match.alias("best"))
        .select("digest", "best.rule", "best.verdict")
    )


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _hash_address() -> Column:
    return F.unhex(F.sha2("address", 256)).alias("digest")
