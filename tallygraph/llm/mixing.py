"""Mix corpus sources to target weights, producing shards of fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every output shard allocates its slots to sources with
a multinomial sample. A source's slots are mapped to its blocks by a keyed permutation that changes on each pass, then
joined on block index. Until then a block is only a list of spans, so tokens are not shuffled until the end, and a
source that dominates the corpus is spread across all tasks without skew.

Sampling is proportional to each source's remaining quota and its last block is truncated, so every source meets its
target to the nearest token. No token repeats until its source is exhausted. The result depends only on the rows and
the seed, not on row order or partitioning.

Null tokens are treated as empty, and a null source or key is treated as a regular value. A document of any length
spans as many blocks as it needs. Rows are deduplicated on key, source and tokens; other rows that share a key remain
separate documents. Empty input produces an empty mix. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallygraph.functions.columns import column, project_without_pushdown
from tallygraph.functions.numbers import integer_divide
from tallygraph.llm.arrays import expand
from tallygraph.llm.feistel import Permutation
from tallygraph.llm.tasks import broadcast_with_code, split_on_whitespace
from tallygraph.operators.ordering import add_preceding_aggregates
from tallygraph.session import partitions_for, create_small_df
from tallygraph.storage import stage, write_table

# Source metadata is broadcast to every task, so a corpus with more sources than this is rejected.
MAX_SOURCES = 100_000

# Shards are sampled in independent ranges of this size. Each range gets an equal share of every source's quota.
_SHARDS_PER_RANGE = 64
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, pass_no bigint, block bigint, block_size bigint"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `scale` times the corpus token count, with at most `max_passes` passes over any source."""

    scale: float = 1.0
    max_passes: int = 2
    block_length: int = 1024
    shard_blocks: int = 8192
    seed: int = 1

    def __post_init__(self):
        if (
            self.scale < 0
            or self.seed < 0
            or min(self.max_passes, self.block_length, self.shard_blocks) < 1
        ):
            raise ValueError(
                "Scale and seed must not be negative, and passes, blocks and shards must be positive."
            )


def compute_target_sizes(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig
) -> list[Fraction]:
    """Allocate the token budget by weight, capping each source at `max_passes` and redistributing the excess."""
    if min(weights, default=0) < 0:
        raise ValueError("A weight must not be negative.")
    weights, targets = list(map(Fraction, weights)), [Fraction(0)] * len(sizes)
    remaining_tokens = Fraction(config.scale) * sum(sizes)
    remaining_weight = sum(weights)
    active_sources = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(active_sources, key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(
            remaining_tokens * weights[i] / remaining_weight,
            Fraction(config.max_passes * sizes[i]),
        )
        remaining_tokens = remaining_tokens - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


class SlotSampler:
    """Assigns a source and block to each slot. Any task can compute any shard range from the seed."""

    def __init__(
        self, sizes: Sequence[int], targets: Sequence[Fraction], config: MixConfig
    ):
        self.recipe = config
        block_length = config.block_length
        self.sizes = np.array(sizes, np.int64)
        self.wanted = np.array(list(map(round, targets)), np.int64)
        self.n_blocks = -(-self.sizes // block_length)
        full_passes, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        self.quotas = full_passes * self.n_blocks - (-remainder // block_length)
        self.n_stretches = -(
            -int(self.quotas.sum()) // (_SHARDS_PER_RANGE * config.shard_blocks)
        )

    def shards(self, range_id: int) -> Iterator[pa.RecordBatch]:
        offsets, end_offsets = (
            self.quotas * boundary // self.n_stretches
            for boundary in (range_id, range_id + 1)
        )
        n_shards = -(
            -int(self.quotas.sum()) // (self.n_stretches * self.recipe.shard_blocks)
        )
        for i in range(n_shards):
            shard = range_id * n_shards + i
            remaining_quotas = end_offsets - offsets
            rng = np.random.default_rng([self.recipe.seed, shard])
            counts = _capped_multinomial(
                rng, remaining_quotas.sum() // (n_shards - i), remaining_quotas
            )
            source_ids, turn = expand(offsets, offsets + counts)
            slots = {
                "shard": np.full(len(turn), shard),
                "slot": rng.permutation(len(turn)),
                "source_no": source_ids,
            }
            yield pa.record_batch(slots | self._blocks(source_ids, turn))
            offsets = offsets + counts

    def _blocks(
        self, source_ids: np.ndarray, turn: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each per-source sample index in `turn` to a pass number, block index and block size.

        Each pass visits the full blocks in its own permuted order, followed by the partial block.
        """
        block_length = self.recipe.block_length
        sizes = self.sizes[source_ids]
        pass_no, position = np.divmod(turn, self.n_blocks[source_ids])
        block_ids = position.copy()
        full_rows = np.flatnonzero(position < sizes // block_length)
        group_starts = np.flatnonzero(
            np.diff(source_ids[full_rows], prepend=-1)
            | np.diff(pass_no[full_rows], prepend=-1)
        )
        for group in np.split(full_rows, group_starts)[1:]:
            first = group[0]
            permutation = Permutation(
                int(sizes[first]) // block_length,
                f"{self.recipe.seed}/{source_ids[first]}/{pass_no[first]}",
            )
            block_ids[group] = permutation.forward(position[group])
        remaining_tokens = (
            np.minimum(sizes, self.wanted[source_ids] - pass_no * sizes)
            - position * block_length
        )
        return {
            "pass_no": pass_no,
            "block": block_ids,
            "block_size": np.minimum(block_length, remaining_tokens),
        }


@dataclass(frozen=True)
class Corpus:
    """Documents and their token counts. `sources` maps each source to its total, sorted by code point with null last.

    Both DataFrames have a document's `source` and its digest `doc`. `contents` holds the `tokens`, and `sizes` holds
    the token count.
    """

    contents: DataFrame
    sizes: DataFrame
    sources: dict[str | None, int]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        key: str = "doc_id",
        source: str = "source",
        tokens: str = "text",
    ) -> Corpus:
        """Build a corpus. `tokens` names an array column, such as token ids, or a text column to split into words."""
        source_name = F.make_valid_utf8(column(source).cast("string"))
        contents_df = docs.select(column(key), source_name, column(tokens)).toDF(
            "doc_id", "source", "tokens"
        )
        dedup_key = F.to_json(
            F.struct("doc_id", "source", F.xxhash64("tokens").alias("tokens"))
        )
        contents_df = contents_df.withColumn("doc", F.unhex(F.md5(dedup_key)))
        n_tokens = F.coalesce(F.array_size(_token_array(contents_df)), F.lit(0)).cast(
            "bigint"
        )
        sizes_df = stage(
            contents_df.select("doc", "source", n_tokens.alias("size")).distinct(),
            "document-sizes",
        )
        totals = sizes_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"A mix takes at most {MAX_SOURCES} sources. Group the small ones first."
            )
        return cls(
            contents_df,
            sizes_df,
            dict(sorted(totals, key=lambda row: (row.source is None, row.source))),
        )


@dataclass(frozen=True)
class Mixture:
    """A sampled mix. Each row of `spans` maps `n_tokens` of a `doc`, from offset `first`, to a `position` in a slot."""

    corpus: Corpus
    targets: DataFrame
    spans: DataFrame

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `source`, `size`, `source_size`, `target` and sampled `pieces`.

        A piece is a span with its `tokens`. Each document is tokenized once, regardless of how many pieces it has.
        """
        span_cols = ("shard", "slot", "pass_no", "position", "first", "n_tokens")
        doc_spans_df = self.spans.groupBy("doc").agg(
            F.sort_array(F.collect_list(F.struct(*span_cols))).alias("spans")
        )
        contents_df = self.corpus.contents.dropDuplicates(["doc"])
        joined_df = contents_df.join(doc_spans_df, "doc", "left")
        tokenized_df = joined_df.select(
            "doc_id",
            "source",
            "spans",
            project_without_pushdown(_token_array(contents_df).alias("array")),
        )

        def attach_tokens(span: Column) -> Column:
            tokens = F.slice(
                "array", (span["first"] + 1).cast("int"), span["n_tokens"].cast("int")
            )
            return span.withField(
                "tokens", F.array_join(tokens, " ") if _is_text(contents_df) else tokens
            )

        return _join_source_targets(tokenized_df, self.targets).select(
            "doc_id",
            "source",
            F.coalesce(F.array_size("array"), F.lit(0)).cast("bigint").alias("size"),
            "source_size",
            "target",
            F.coalesce(F.transform("spans", attach_tokens), F.array()).alias("pieces"),
        )

    def blocks(self) -> DataFrame:
        """Return the `tokens` and originating `spans` of each `shard` and `slot`, ordered by slot within each shard."""
        pieces_df = (
            self.documents()
            .select("doc_id", "source", F.inline("pieces"))
            .repartition("shard")
        )
        piece = F.struct(
            "position", F.struct("doc_id", "first", "n_tokens").alias("span"), "tokens"
        )
        group_cols = ("shard", "slot", "source", "pass_no")
        packed_df = pieces_df.groupBy(*group_cols).agg(
            F.sort_array(F.collect_list(piece)).alias("pieces")
        )
        tokens = (
            F.array_join("pieces.tokens", " ")
            if _is_text(self.corpus.contents)
            else F.flatten("pieces.tokens")
        )
        blocks_df = packed_df.select(
            *group_cols, tokens.alias("tokens"), F.col("pieces.span").alias("spans")
        )
        return blocks_df.sortWithinPartitions("shard", "slot")

    def write(self, path: str) -> DataFrame:
        """Write the blocks as a table partitioned by shard, with one file per partition, and read it back."""
        return write_table(self.blocks(), path, partition_by=["shard"])


def mix_sources(
    corpus: Corpus, weights: Mapping[str | None, float], config: MixConfig = MixConfig()
) -> Mixture:
    """Mix the sources in proportion to their `weights`. Sources without a weight are excluded."""
    spark = corpus.sizes.sparkSession
    sizes = list(corpus.sources.values())
    target_sizes = compute_target_sizes(
        sizes, [weights.get(source, 0) for source in corpus.sources], config
    )
    rows = zip(range(len(sizes)), corpus.sources, sizes, map(float, target_sizes))
    targets_df = create_small_df(
        spark,
        rows,
        "source_no bigint, source_name string, source_size bigint, target double",
    )

    sampler = SlotSampler(sizes, target_sizes, config)
    broadcast_sampler = broadcast_with_code(spark, sampler)

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_id in batch["id"].to_pylist():
                yield from broadcast_sampler.value.shards(range_id)

    ranges_df = spark.range(
        sampler.n_stretches,
        numPartitions=partitions_for(spark, sampler.n_stretches, least=1, most=8),
    )
    # Force a sort-merge join: Spark estimates size from the few range rows and would broadcast the slots at any size.
    slots_df = ranges_df.mapInArrow(sample_shards, _SLOT_SCHEMA).hint("merge")
    joined_df = slots_df.join(
        _pack_blocks(corpus, targets_df, config), ["source_no", "block"]
    )
    spans_df = joined_df.withColumn(
        "n_tokens", F.least("n_tokens", F.col("block_size") - F.col("position"))
    )
    return Mixture(
        corpus, targets_df, spans_df.filter(F.col("n_tokens") > 0).drop("block_size")
    )


def _pack_blocks(corpus: Corpus, targets_df: DataFrame, config: MixConfig) -> DataFrame:
    """Pack each source's documents, ordered by a seeded hash, and return the spans that make up each `block`."""
    size = F.col("size")
    start = F.col("start")
    block_length = config.block_length
    sizes_df = _join_source_targets(corpus.sizes.filter(size > 0), targets_df)
    sort_keys = [F.xxhash64(F.lit(config.seed), "doc"), "doc"]
    offsets_df = add_preceding_aggregates(
        sizes_df.select("source_no", "doc", "size"),
        sort_keys,
        ["source_no"],
        sums={"start": size},
    )
    block_ids = F.sequence(
        integer_divide(start, block_length),
        integer_divide(start + size - 1, block_length),
    )
    block_start = F.col("block") * block_length
    span_start = F.greatest(start, block_start)
    span_end = F.least(start + size, block_start + block_length)
    spans_df = offsets_df.withColumn("block", F.explode(block_ids))
    spans_df = spans_df.withColumns(
        {
            "position": span_start - block_start,
            "first": span_start - start,
            "n_tokens": span_end - span_start,
        }
    )
    return spans_df.drop("size", "start")


def _capped_multinomial(
    rng: np.random.Generator, n: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample `n` slots in proportion to `quotas`, resampling any that exceed a source's quota."""
    counts = np.zeros_like(quotas)
    while n_unassigned := n - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _join_source_targets(df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Broadcast-join `targets_df`, which has at most `MAX_SOURCES` rows, on the source name."""
    return df.join(
        F.broadcast(targets_df), F.col("source").eqNullSafe(F.col("source_name"))
    )


def _is_text(contents_df: DataFrame) -> bool:
    return not isinstance(contents_df.schema["tokens"].dataType, ArrayType)


def _token_array(contents_df: DataFrame) -> Column:
    return split_on_whitespace("tokens") if _is_text(contents_df) else F.col("tokens")
