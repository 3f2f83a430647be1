"""Detect benchmark contamination in documents using SimHash over sliding windows.

Texts are compared word by word, ignoring case and punctuation. In scripts written without spaces, each character is a
word. Every document window with the same word count as a benchmark item is fingerprinted and looked up in a
multi-index of the items of that size, which returns all candidates within the Hamming radius. Candidates are then
verified by exact similarity: the weight of the shared shingles divided by the weight of all the item's shingles.
Shingles are weighted by the bytes of the words they cover, so a changed word loses only its own weight rather than that
of five shingles. A window is pruned only if it overlaps the benchmark's shingles too little to pass verification.

An item shorter than the shingle width is a single shingle and matches wherever it appears in full, so an item made of
one common word flags most documents. Null text is treated as empty, and text without words never matches. A document
shorter than an item is a single window; long documents are searched in full, in 1 MB chunks. Similarity ties resolve to
the earliest window. Duplicate rows are each reported or removed, an empty table on either side produces no matches, and
other columns are never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.llm.arrays import expand, expand_in_blocks, splitmix64, prefix_sums
from tallygraph.llm.hamming import build_segments
from tallygraph.llm.tasks import lists, apply_text_udf, records, sanitize_text
from tallygraph.llm.words import find_casefolded_words, split_off_long_texts
from tallygraph.storage import stage

# Budget for item text per broadcast index. Larger benchmarks are split into chunks, with one pass per chunk.
INDEX_BYTES = 8 << 20

_BLOCKS = 8
_ITEM_OVERHEAD = 100
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. The Hamming distance is about 13 bits at the minimum similarity and about 5 for one edit."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15


class TokenizedTexts(NamedTuple):
    """A batch of texts as word `hashes`, cumulative word byte lengths (`letters`) and per-text offsets (`bounds`)."""

    hashes: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        words = find_casefolded_words(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
        return cls(words.hashes(), prefix_sums(words.ends - words.starts), words.bounds)

    @classmethod
    def overlapping(
        cls, chunks: Iterable[bytes], size: int
    ) -> Iterator[tuple[int, TokenizedTexts]]:
        """Yield (word offset, chunk) pairs for one text. Chunks overlap to cover every window of up to `size` words."""
        hashes = np.zeros(0, np.uint64)
        lengths = np.zeros(0, np.int64)
        word_offset = 0
        for chunk in chunks:
            if len(hashes) > size:
                yield word_offset, cls(
                    hashes, prefix_sums(lengths), np.array([0, len(hashes)])
                )
                hashes, lengths, word_offset = (
                    hashes[-size:],
                    lengths[-size:],
                    word_offset + len(hashes) - size,
                )
            tokenized = cls.of(pa.array([chunk], pa.string()))
            hashes = np.append(hashes, tokenized.hashes)
            lengths = np.append(lengths, np.diff(tokenized.letters))
        yield word_offset, cls(hashes, prefix_sums(lengths), np.array([0, len(hashes)]))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every shingle."""
        _, starts = expand(
            self.bounds[:-1], np.maximum(self.bounds[1:] - width + 1, self.bounds[:-1])
        )
        rolling_hashes = self.hashes
        for offset in range(1, width):
            rolling_hashes = rolling_hashes[:-1] * 0x100000001B3 + self.hashes[offset:]
        return starts, splitmix64(rolling_hashes[starts])

    def weigh(
        self, group_ids: np.ndarray, first: np.ndarray, width: int, n_groups: int
    ) -> np.ndarray:
        """Sum the bytes of the words covered by each group's shingles, which must be sorted by group and position."""
        previous_ends = np.where(
            np.diff(group_ids, prepend=-1) == 0, np.roll(first, 1) + width, 0
        )
        added_bytes = (
            self.letters[first + width] - self.letters[np.maximum(first, previous_ends)]
        )
        return np.bincount(group_ids, added_bytes, n_groups)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each word range, using prefix sums over only the covered words."""
        covered = np.flatnonzero(_coverage_mask(starts, ends, len(self.hashes)))
        hashes = self.hashes[covered]
        starts = np.searchsorted(covered, starts)
        ends = np.searchsorted(covered, ends)
        simhashes = np.zeros(len(starts), np.uint64)
        for bit in range(64):
            votes = prefix_sums(np.where((hashes >> bit) & 1, 1, -1))
            simhashes |= (votes[ends] > votes[starts]).astype(np.uint64) << bit
        return simhashes


class WindowMatches(NamedTuple):
    """Matches between document windows and benchmark items, in columnar form."""

    text: np.ndarray
    item: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    similarity: np.ndarray

    @classmethod
    def best(cls, batches: Iterable[WindowMatches]) -> WindowMatches:
        """Return the most similar window per (text, item), sorted by that key. Ties resolve to the earliest window."""
        matches = cls(*map(np.concatenate, zip(*batches)))
        order = np.lexsort(
            (matches.first_word, -matches.similarity, matches.item, matches.text)
        )
        best_indices = order[
            np.diff(matches.text[order] << 32 | matches.item[order], prepend=-1) != 0
        ]
        return cls(*(values[best_indices] for values in matches))


class BenchmarkIndex:
    """Search index over benchmark items. Call it with texts to get the best window per text and item."""

    def __init__(self, ids: pa.Array, texts: pa.Array, config: MatchConfig):
        sizes = np.diff(TokenizedTexts.of(texts).bounds)
        widths = np.minimum(sizes, config.shingle_words)
        self.ids = ids
        self.longest = sizes.max(initial=1)
        self.searches = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_rows = np.flatnonzero(widths == width)
            self.searches.append(
                (
                    item_rows,
                    WindowSearch(
                        TokenizedTexts.of(texts.take(item_rows)), width, config
                    ),
                )
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        short_texts, long_texts = split_off_long_texts(texts)
        hits = self._hits(TokenizedTexts.of(short_texts))
        for row, chunks in long_texts.items():
            for offset, chunk in TokenizedTexts.overlapping(chunks, self.longest):
                new_hits = self._hits(chunk)
                hits = WindowMatches.best(
                    [
                        hits,
                        new_hits._replace(
                            text=new_hits.text + row,
                            first_word=new_hits.first_word + offset,
                        ),
                    ]
                )
        matches = records(
            item_id=self.ids.take(hits.item),
            similarity=hits.similarity,
            first_word=hits.first_word,
            n_words=hits.n_words,
        )
        return lists(np.searchsorted(hits.text, np.arange(len(texts) + 1)), matches)

    def _hits(self, docs: TokenizedTexts) -> WindowMatches:
        hits = [WindowMatches(*np.zeros((4, 0), np.int64), np.zeros(0))]
        for item_rows, search in self.searches:
            for starts, ends, item_idx, similarity in search(docs):
                rows = np.searchsorted(docs.bounds, starts, "right") - 1
                hits.append(
                    WindowMatches(
                        rows,
                        item_rows[item_idx],
                        starts - docs.bounds[rows],
                        ends - starts,
                        similarity,
                    )
                )
        return WindowMatches.best(hits)


class WindowSearch:
    """Multi-index Hamming search over benchmark items with the same shingle `width`."""

    def __init__(self, items: TokenizedTexts, width: int, config: MatchConfig):
        self.items = items
        self.width = width
        self.matching = config
        self.shingles = pd.Index(np.unique(items.shingles(width)[1]))
        self.codes = self._codes(items)
        self.weights = np.diff(items.letters[items.bounds])
        self.prints = items.fingerprints(items.bounds[:-1], items.bounds[1:])
        sizes = np.diff(items.bounds)
        min_weights = pd.Series(self.weights).groupby(sizes).min()
        self.sizes = min_weights.index.to_numpy()
        self.needed = (config.min_similarity - 1e-9) * min_weights.to_numpy()

        # Expand the items' Hamming balls at index time so that each window needs only one lookup per block.
        self.blocks = build_segments(config.radius, _BLOCKS)
        slots = self._slots(self.prints, sizes)
        slots = np.concatenate(
            [
                slot ^ flip
                for slot, block in zip(slots, self.blocks)
                for flip in block.flips
            ]
        )
        self.slot_bounds = prefix_sums(
            np.bincount(slots, minlength=len(self.sizes) * _BLOCKS << 8)
        )
        self.slot_items = np.resize(np.arange(len(sizes), dtype=np.int32), len(slots))[
            np.argsort(slots)
        ]

    def __call__(self, docs: TokenizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, ends, item indices and similarities of windows that meet the similarity threshold."""
        codes = self._codes(docs)
        for starts, ends, sizes in self._windows(docs, np.flatnonzero(codes >= 0)):
            for window_idx, item_idx in self._within_radius(
                docs.fingerprints(starts, ends), sizes
            ):
                similarity = self._similarity(
                    docs, codes, starts[window_idx], ends[window_idx], item_idx
                )
                is_match = similarity >= self.matching.min_similarity
                yield starts[window_idx[is_match]], ends[
                    window_idx[is_match]
                ], item_idx[is_match], similarity[is_match]

    def _codes(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the index of the benchmark shingle that starts at each word, or -1 if there is none."""
        (starts, hashes), codes = texts.shingles(self.width), np.full(
            len(texts.hashes), -1
        )
        codes[starts] = self.shingles.get_indexer(hashes)
        return codes

    def _windows(
        self, docs: TokenizedTexts, hit_starts: np.ndarray, batch_size: int = 100_000
    ) -> Iterator[tuple]:
        """Yield the starts, ends and item sizes of windows that overlap benchmark shingles enough to be candidates."""
        offsets = docs.bounds
        min_weight = self.needed.min()
        cum_weights = prefix_sums(
            np.diff(docs.letters)
            * _coverage_mask(hit_starts, hit_starts + self.width, len(docs.hashes))
        )
        candidates = np.flatnonzero(np.diff(cum_weights[offsets]) >= min_weight)
        doc_idx, starts = expand(offsets[candidates], offsets[candidates + 1])
        doc_ends, is_doc_start, batch = (
            offsets[candidates + 1][doc_idx],
            starts == offsets[candidates][doc_idx],
            [],
        )
        for size, required_weight in zip(self.sizes[::-1], self.needed[::-1]):
            ends = np.minimum(starts + size, doc_ends)
            overlap = cum_weights[ends] - cum_weights[starts]
            viable = overlap >= min_weight
            eligible = (overlap >= required_weight) & (
                is_doc_start | (ends == starts + size)
            )
            batch.append(
                (starts[eligible], ends[eligible], np.full(eligible.sum(), size))
            )
            starts = starts[viable]
            doc_ends = doc_ends[viable]
            is_doc_start = is_doc_start[viable]
            if (
                size == self.sizes[0]
                or sum(len(windows[0]) for windows in batch) >= batch_size
            ):
                yield tuple(map(np.concatenate, zip(*batch)))
                batch = []

    def _slots(self, simhashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Return the index slots for each fingerprint block, keyed by item size, block index and block value."""
        base_offsets = np.searchsorted(self.sizes, sizes) * _BLOCKS
        block_values = (
            ((simhashes >> block.shift) & block.mask).astype(np.int64)
            for block in self.blocks
        )
        return [
            (base_offsets + block_idx) << 8 | value
            for block_idx, value in enumerate(block_values)
        ]

    def _within_radius(
        self, simhashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-size (window, item) pairs within the Hamming radius, in batches of bounded total word count."""
        slots = np.stack(self._slots(simhashes, sizes), axis=1).ravel()
        for lookup_idx, positions in expand_in_blocks(
            self.slot_bounds[slots], self.slot_bounds[slots + 1]
        ):
            window_idx = lookup_idx // len(self.blocks)
            item_idx = self.slot_items[positions]
            in_radius = (
                np.bitwise_count(simhashes[window_idx] ^ self.prints[item_idx])
                <= self.matching.radius
            )
            pairs = np.unique(window_idx[in_radius] << 32 | item_idx[in_radius])
            for batch in np.array_split(pairs, sizes[pairs >> 32].sum() // 500_000 + 1):
                yield batch >> 32, batch & 0xFFFFFFFF

    def _similarity(
        self,
        docs: TokenizedTexts,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the weight of the shared shingles (the lesser of window and item) divided by the item's weight."""
        doc_pair, doc_pos = expand(starts, np.maximum(ends - self.width + 1, starts))
        item_pair, item_pos = expand(
            self.items.bounds[item_idx],
            self.items.bounds[item_idx + 1] - self.width + 1,
        )
        window_keys = doc_pair << 32 | codes[doc_pos] + 1
        item_keys = item_pair << 32 | self.codes[item_pos] + 1
        in_item = np.isin(window_keys, item_keys)
        in_window = np.isin(item_keys, window_keys)
        window_overlap = docs.weigh(
            doc_pair[in_item], doc_pos[in_item], self.width, len(item_idx)
        )
        item_overlap = self.items.weigh(
            item_pair[in_window], item_pos[in_window], self.width, len(item_idx)
        )
        return np.minimum(window_overlap, item_overlap) / self.weights[item_idx]


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and matching item (`item_id`, `text`), with `similarity`, `first_word`, `n_words`."""
    match_dfs = (
        docs.select(column(key), F.inline(matches))
        for matches in _match_benchmark_chunks(items, config, text)
    )
    return reduce(DataFrame.union, match_dfs)


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop documents that contain a benchmark item. The remaining rows are unchanged and are not shuffled."""
    for chunk_idx, matches in enumerate(_match_benchmark_chunks(items, config, text)):
        # Materialize the rows between chunks so that a task never holds more than one index in memory.
        docs = (stage(docs, "decontaminated") if chunk_idx else docs).where(
            F.size(matches) == 0
        )
    return docs


def _match_benchmark_chunks(
    items: DataFrame, config: MatchConfig, text: str
) -> Iterator[Column]:
    """Split the benchmark into chunks small enough to broadcast, and yield a column of matches for each."""
    items = items.select("item_id", sanitize_text("text").alias("text")).distinct()
    n_bytes = (
        items.select(F.sum(F.octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    )
    n_chunks = math.ceil(n_bytes / INDEX_BYTES)
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, similarity: double, first_word: bigint, n_words: bigint>>"
    for i in range(n_chunks):
        chunk = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == i)
            .toArrow()
            .sort_by("item_id")
        )
        index = BenchmarkIndex(
            chunk["item_id"].combine_chunks(), chunk["text"].combine_chunks(), config
        )
        yield apply_text_udf(
            items.sparkSession, index, return_type, sanitize_text(text)
        )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Return a boolean mask of length `n` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
        )[:n]
        > 0
    )
