"""Token counting with a byte-level BPE tokenizer, vectorised across pre-tokens.

Null text is treated as empty and has zero tokens. Texts are never truncated. Every row is counted,
including duplicates, and empty input produces empty output. Output columns overwrite input columns
with the same name.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.llm.arrays import to_byte_buffer, prefix_sums
from tallygraph.llm.pretokens import TOKENIZER_CHUNK_BYTES, Tokenizer
from tallygraph.llm.tasks import lists, apply_text_udf, sanitize_text

PRETOKEN_CACHE_SIZE = 200_000

# Sentinel ranks: the pair has no merge rule, or the symbol is the last in its pre-token.
_NO_MERGE, _LAST = 2**31 - 2, 2**31 - 1


@dataclass(frozen=True)
class MergeTable:
    """A BPE model: the token id of each byte, plus the input pair and merged id for each merge rank."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added_tokens: Mapping[str, int]

    @classmethod
    def from_file(cls, path: str) -> MergeTable:
        """Load a Hugging Face `tokenizer.json`, rejecting unsupported settings that would change its output."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls.from_merges(
            [vocabulary[character] for character in _build_byte_alphabet()],
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merges
            ],
            {token["content"]: token["id"] for token in config["added_tokens"]},
        )

    @classmethod
    def from_merges(
        cls,
        byte_ids: Sequence[int],
        merges: Sequence[tuple[int, int, int]],
        added_tokens: Mapping[str, int],
    ) -> MergeTable:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        creation_rank = np.full(max([*byte_ids, *merged]) + 1, -1)
        np.maximum.at(creation_rank, merged, np.arange(len(merged)))
        if (
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError(
                "Every merge must come after the merges that make its two parts."
            )
        return cls(
            np.array(byte_ids, np.int32),
            pd.Index(left << 32 | right),
            merged.astype(np.int32),
            added_tokens,
        )

    @property
    def n_ids(self) -> int:
        return (
            int(
                max(
                    self.byte_ids.max(),
                    self.merged_ids.max(initial=0),
                    *self.added_tokens.values(),
                )
            )
            + 1
        )

    def tokenizer(self, recognise_added: bool = True) -> Tokenizer:
        """Build a tokenizer. With `recognise_added`, each added token's string (e.g. EOS) encodes to a single id."""
        if recognise_added and self.added_tokens:
            return Tokenizer(
                self._merge_around_added, list(self.added_tokens), PRETOKEN_CACHE_SIZE
            )
        return Tokenizer(self.merge, capacity=PRETOKEN_CACHE_SIZE)

    def merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to non-empty pre-tokens and return their token ids.

        All symbols are held in one flat array. Each iteration merges all occurrences of each pre-token's
        lowest-ranked pair. Pre-tokens with no mergeable pairs left are removed from the active set.
        """
        data, offsets = to_byte_buffer(pretokens)
        symbols = self.byte_ids[data]
        byte_positions = np.arange(len(data), dtype=np.int32)
        rank = self._ranks(symbols, np.roll(symbols, -1))
        rank[offsets[1:] - 1] = _LAST
        output_ids = np.full(len(data), -1, np.int32)
        while len(symbols):
            lengths = np.diff(np.flatnonzero(rank == _LAST), prepend=-1)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, prefix_sums(lengths)[:-1]), lengths
            )
            is_active = min_rank < _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            output_ids[byte_positions[finished_idx]] = symbols[finished_idx]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((rank == min_rank) & is_active)
            )
            symbols[merge_idx], rank[merge_idx] = (
                self.merged_ids[rank[merge_idx]],
                rank[merge_idx + 1],
            )
            is_active[merge_idx + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            rank = rank[active_idx]
            byte_positions = byte_positions[active_idx]
            is_merged = is_merged[active_idx]
            changed_idx = np.flatnonzero(
                (is_merged | np.roll(is_merged, -1)) & (rank != _LAST)
            )
            rank[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        token_starts = np.flatnonzero(output_ids >= 0)
        return lists(np.searchsorted(token_starts, offsets), output_ids[token_starts])

    def _merge_around_added(self, pretokens: pa.Array) -> pa.ListArray:
        added_idx = pc.index_in(
            pretokens,
            pa.array([token.encode() for token in self.added_tokens], pa.binary()),
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()],
            pa.list_(pa.int32()),
        )
        row_idx = pc.coalesce(
            added_idx,
            pa.array(np.arange(len(pretokens), dtype=np.int32) + len(added_ids)),
        )
        return pa.concat_arrays([added_ids, self.merge(pretokens)]).take(row_idx)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        ranks[ranks < 0] = _NO_MERGE
        return ranks


def count_tokens(
    docs: DataFrame, merge_table: MergeTable, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns without a shuffle. No BOS or EOS token is added."""
    n_tokens = apply_text_udf(
        docs.sparkSession,
        merge_table.tokenizer().count,
        "bigint",
        sanitize_text(text_col),
        TOKENIZER_CHUNK_BYTES,
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text(text_col)).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as `aaaa`."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) & 1 == 0
    ]


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable non-space Latin-1 to itself, the rest to U+0100 onwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split pattern and no normaliser is supported."
        )
