"""Offset bitmaps that represent sets of messages, and a rank index over them.

A bitmap has one row per `partition_id` and `word`, whose `bits` cover 64 consecutive offsets. A message's rank is the
number of set bits before its own, so ranking a topic sorts one row per 64 messages rather than the messages themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygraph.operators.joins import within_broadcast_limit
from tallygraph.operators.ordering import add_cumulative_sum
from tallygraph.storage import checkpoint_observing
from tallygraph.streaming.totals import RunningTotals

WORD_KEY = ("partition_id", "word")

# Worst-case size of a word in the rank index, reached when it is the only word in its page.
_WORD_BYTES = 128


def offset_word_index(offset: Column | str = "msg_offset") -> Column:
    return F.shiftright(offset, 6)


def offset_bit_mask(offset: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )


def mask_from_offset(offset: Column) -> Column:
    """Return a mask of the offset's bit and all higher bits in its word."""
    return F.call_function(
        "shiftleft", F.lit(-1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )


def build_offset_bitmap(messages: DataFrame, **subsets: Column) -> DataFrame:
    """Build the offset bitmap of `messages`, ignoring duplicates, with an extra bitmap column per named condition."""
    bit_mask = offset_bit_mask(F.col("msg_offset"))
    subset_masks = [
        F.when(condition, bit_mask).otherwise(0).alias(name)
        for name, condition in subsets.items()
    ]
    return merge_words(
        messages.select(
            "partition_id",
            offset_word_index().alias("word"),
            bit_mask.alias("bits"),
            *subset_masks,
        )
    )


def merge_words(words: DataFrame) -> DataFrame:
    return words.groupBy(*WORD_KEY).agg(
        *[F.bit_or(name).alias(name) for name in words.columns if name not in WORD_KEY]
    )


def bitmap_table(
    spark: SparkSession, path: str, subsets: Sequence[str] = ()
) -> RunningTotals:
    schema = StructType.fromDDL(
        ", ".join(f"{name} bigint" for name in (*WORD_KEY, "bits", *subsets))
    )
    return RunningTotals(spark, path, schema, WORD_KEY, merge_words)


def build_partition_ranges(
    df: DataFrame, key_column: str, low: Column, high: Column
) -> DataFrame:
    """Build each row's key range from `low` to `high` within its partition, as expected by `RunningTotals.read`."""
    return df.select(
        *(F.struct("partition_id", bound.alias(key_column)) for bound in (low, high))
    ).toDF("low", "high")


def get_word_ranges(messages: DataFrame) -> DataFrame:
    """Return the range of bitmap words that `messages` span in each partition."""
    bounds = messages.groupBy("partition_id").agg(
        F.min(offset_word_index()).alias("first"),
        F.max(offset_word_index()).alias("last"),
    )
    return build_partition_ranges(bounds, "word", F.col("first"), F.col("last"))


@dataclass(frozen=True)
class OffsetRankIndex:
    """A bitmap that stores, for each word, the number of preceding messages in (partition, offset) order.

    Each row is a page of up to 64 consecutive words. If the index is too large to broadcast, the shuffle join
    co-locates a page's messages in one task, which also suits writing a table partitioned by rank.
    """

    pages: DataFrame
    n_messages: int
    is_small: bool

    @classmethod
    def of(cls, words: DataFrame) -> OffsetRankIndex:
        ranked, n_messages = add_cumulative_sum(
            words, WORD_KEY, F.bit_count("bits"), "rank"
        )
        pages = ranked.groupBy(
            "partition_id", offset_word_index("word").alias("_page")
        ).agg(
            F.bit_or(offset_bit_mask(F.col("word"))).alias("_present"),
            F.sort_array(F.collect_list(F.struct("rank", "bits"))).alias("_words"),
            F.max(F.col("rank") + F.bit_count("bits")).alias("_next_rank"),
        )
        pages, metrics = checkpoint_observing(pages, n_words=F.sum(F.size("_words")))
        return cls(
            pages,
            n_messages,
            within_broadcast_limit(
                words.sparkSession, _WORD_BYTES * (metrics["n_words"] or 0)
            ),
        )

    def around(self, rank_ranges: Sequence[range]) -> OffsetRankIndex:
        """Prune the index to pages overlapping `rank_ranges`, so its size scales with the ranges, not the topic."""
        first_rank = F.col("_words")[0]["rank"]
        overlaps = [
            (first_rank < ranks.stop) & (F.col("_next_rank") > ranks.start)
            for ranks in rank_ranges
        ]
        max_words = sum(len(ranks) + 2 * 64 for ranks in rank_ranges)
        is_small = self.is_small or within_broadcast_limit(
            self.pages.sparkSession, _WORD_BYTES * max_words
        )
        return replace(
            self,
            pages=self.pages.filter(reduce(or_, overlaps, F.lit(False))),
            is_small=is_small,
        )

    def number(self, messages: DataFrame) -> DataFrame:
        """Add each message's rank as `ordinal`, dropping messages outside the pages. Messages must be in the bitmap."""
        pages = (
            F.broadcast(self.pages)
            if self.is_small
            else self.pages.hint("shuffle_hash")
        )
        joined = messages.withColumn(
            "_page", offset_word_index(offset_word_index())
        ).join(pages, ["partition_id", "_page"])
        word = F.get(
            "_words", _count_bits_below(F.col("_present"), offset_word_index())
        )
        ordinal = word["rank"] + _count_bits_below(word["bits"], F.col("msg_offset"))
        return joined.select(*messages.columns, ordinal.alias("ordinal"))


def _count_bits_below(bits: Column, offset: Column) -> Column:
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(mask_from_offset(offset))))
