"""Detect word-level periodic runs (maximal repetitions) in text and collapse each to a single period.

A run is a maximal span of words with smallest period q. Every run has a Lyndon root that is the longest Lyndon word at
its position under either the alphabet order or its inverse (Bannai et al., 2017), which gives two candidates per
position. Each candidate is extended right using the document's suffix tree and left using the suffix tree of the
reversed document, so the cost is linear in the text length regardless of the periods. No shuffle is required.

Words are split on ASCII whitespace and compared exactly. Null text is treated as empty: it has no runs and collapses
to an empty string. Each text is processed in one piece, using about 300 bytes per word, or up to twice that for fully
repetitive text. All runs are reported, including overlapping and nested ones. Duplicate rows are processed
independently, empty input produces empty output, and result columns overwrite input columns of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    offsets_to_row_indices,
    prefix_sums,
)
from tallygraph.llm.suffix_trees import END, SuffixForest
from tallygraph.llm.tasks import (
    lists,
    apply_text_udf,
    records,
    sanitize_text,
    with_struct_fields,
)
from tallygraph.llm.words import find_byte_runs, translate

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_dropped bigint, collapsed string"
_IS_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# Small enough for a chunk's suffix trees to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_CANDIDATE_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class RepetitionConfig:
    """Run detection thresholds: a run must span at least `min_words` words and `min_repeats` periods."""

    min_words: int = 6
    min_repeats: float = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice.")

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = _split_words(texts)
        start, length, period = self.find(
            words.dictionary_encode().indices.to_numpy() + 1, offsets
        )
        text_idx = np.searchsorted(offsets, start, "right") - 1
        drop_starts, drop_ends = (
            np.bincount(start + delta, minlength=len(words) + 1)
            for delta in (period, length)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        collapsed_offsets = prefix_sums(keep_mask)[offsets]
        runs = records(start=start - offsets[text_idx], length=length, period=period)
        return records(
            runs=lists(np.searchsorted(start, offsets), runs),
            n_dropped=np.diff(offsets - collapsed_offsets),
            collapsed=pc.binary_join(
                lists(collapsed_offsets, words.filter(keep_mask)), " "
            ),
        )

    def find(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (start, length, period) for the runs in positive integer sequences, sorted by start, then period."""
        terminated = np.insert(symbols, offsets[1:], END)
        terminated_offsets = offsets + np.arange(len(offsets))
        sequence_idx = offsets_to_row_indices(terminated_offsets).astype(np.int32)
        forward = SuffixForest(terminated, terminated_offsets)
        # After reversal, the symbols before position i start at `last - i`, and each sequence still ends in END.
        last = len(terminated) - 1
        backward = SuffixForest(
            np.append(terminated[:-1][::-1], END),
            len(terminated) - terminated_offsets[::-1],
        )
        run_batches = [np.zeros((0, 3), np.int64)]
        for rank in (forward.rank, -forward.rank):
            lyndon_ends = _lyndon_ends(rank)
            roots = np.flatnonzero(lyndon_ends < terminated_offsets[sequence_idx + 1])
            for starts in np.array_split(
                roots, len(roots) // _CANDIDATE_BATCH_SIZE + 1
            ):
                ends = lyndon_ends[starts]
                period = ends - starts
                left_len = backward.common_extension(last - starts, last - ends)
                length = left_len + period + forward.common_extension(starts, ends)
                # Every occurrence of the root extends to the same run, so keep only the first.
                is_run = (left_len < period) & (
                    length >= np.maximum(self.min_words, self.min_repeats * period)
                )
                run_batches.append(
                    np.column_stack(
                        [starts - left_len - sequence_idx[starts], period, length]
                    )[is_run]
                )
        start, period, length = np.unique(np.concatenate(run_batches), axis=0).T
        return start, length, period


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig(), text: str = "text"
) -> DataFrame:
    """Add a `runs` column of (`start` word index, `length`, `period`) structs, sorted by start, then period.

    A word is dropped if it falls inside any run past that run's first period. Also adds `n_dropped`, the number of
    dropped words, and `collapsed`, the remaining words joined by single spaces.
    """
    result = apply_text_udf(
        docs.sparkSession, config, _RESULT_SCHEMA, sanitize_text(text), _CHUNK_BYTES
    )
    return with_struct_fields(docs, result, "runs", "n_dropped", "collapsed")


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_exponent)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with per-text offsets."""
    data, text_offsets = to_byte_buffer(texts)
    in_word = translate(data, _IS_NOT_SPACE).view(bool)
    words = find_byte_runs(data, in_word, text_offsets)
    return (
        from_byte_buffer(
            data[in_word], prefix_sums(words.ends - words.starts), pa.string()
        ),
        words.bounds,
    )


def _lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Return the end of the longest Lyndon word at each position, i.e. the start of the next smaller suffix."""
    padded_ranks = [*rank.tolist(), int(rank.min()) - 1]
    ends = [len(rank)] * len(rank)
    for position in reversed(range(len(rank))):
        current_rank = padded_ranks[position]
        end = position + 1
        while padded_ranks[end] > current_rank:
            end = ends[end]
        ends[position] = end
    return np.array(ends)
