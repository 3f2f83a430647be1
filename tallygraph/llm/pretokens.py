"""Pre-tokenization for byte-level BPE, with caching to avoid re-encoding repeated pre-tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygraph.llm.arrays import from_byte_buffer, to_byte_buffer, prefix_sums
from tallygraph.llm.tasks import lists
from tallygraph.llm.words import translate

# Reference pattern. `PreTokenizer.split` is a vectorized equivalent that is many times faster than a regex engine.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

OTHER, LETTER, NUMBER, BLANK = range(4)

# Use large chunks, since a pre-token is looked up once per chunk that contains it.
TOKENIZER_CHUNK_BYTES = 6 << 20
MAX_CACHE_BYTES = 16 << 20


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: $TOKENIZER_DIR). Executors do not need the file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class PreTokenizer:
    """Splits valid UTF-8 texts into matches of `PRETOKEN_PATTERN`. Special tokens are matched first and never split."""

    def __init__(self, special_tokens: Sequence[str] = ()):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self.reserved = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self.ascii_kinds = bytes(_classify_code_points(np.arange(128))) + bytes(128)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens in input order, with per-text offsets."""
        data, text_offsets = to_byte_buffer(texts)
        special_spans = self._reserved_spans(data, text_offsets)
        is_hard_boundary = np.zeros(len(data) + 3, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True
        char_class, lead_idx = self._kind_of_bytes(data)

        is_boundary = is_hard_boundary.copy()
        interior = slice(1, len(data))
        is_boundary[interior] |= (char_class[1:] != char_class[:-1]) & (
            data[:-1] != ord(" ")
        )
        # Split off the last whitespace character before a word: a space prefixes the word, any other stays separate.
        is_last_whitespace = (
            (char_class[:-1] == BLANK)
            & (char_class[1:] != BLANK)
            & ~is_hard_boundary[interior]
        )
        multibyte_idx = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
        is_last_whitespace[multibyte_idx] = False
        is_boundary[: len(is_last_whitespace)] |= is_last_whitespace
        is_boundary[lead_idx[np.searchsorted(lead_idx, multibyte_idx) - 1]] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[: len(data)])
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(data)]
            for i, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + i] == byte) & ~is_hard_boundary[matches + i]
                ]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _reserved_spans(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        text_spans = (
            zip(text_offsets.tolist(), text_offsets[1:].tolist())
            if self.reserved
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self.reserved.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kind_of_bytes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the character class of each byte and the lead byte positions of multibyte characters."""
        char_class = translate(data, self.ascii_kinds)
        lead_idx = np.flatnonzero(data >= 0xC0)
        n_bytes = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        code_points = data[lead_idx] & (0x7F >> n_bytes)
        for i in range(1, 4):
            code_points[n_bytes > i] = (
                code_points[n_bytes > i] << 6 | data[lead_idx[n_bytes > i] + i] & 0x3F
            )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        class_lookup[distinct_code_points] = _classify_code_points(distinct_code_points)
        for i in range(4):
            char_class[lead_idx[n_bytes > i] + i] = class_lookup[
                code_points[n_bytes > i]
            ]
        return char_class, lead_idx


class Tokenizer:
    """Encodes texts using a function that maps pre-tokens to token IDs, caching the most frequent pre-tokens.

    The entire cache is rehashed for every chunk, so prefer a small `capacity` when the encoding function is fast.
    """

    def __init__(
        self,
        encode_pretokens: Callable[[pa.Array], pa.ListArray],
        special_tokens: Sequence[str] = (),
        capacity: int = 500_000,
    ):
        self.encode_pretokens = encode_pretokens
        self.splitter = PreTokenizer(special_tokens)
        self.capacity = capacity
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))
        self.uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        id_table, indices, offsets = self._look_up(texts)
        ids = id_table.take(indices)
        return lists(ids.offsets.to_numpy()[offsets], ids.values)

    def count(self, texts: pa.Array) -> pa.Array:
        id_table, indices, offsets = self._look_up(texts)
        return pa.array(
            np.diff(prefix_sums(id_table.value_lengths().to_numpy()[indices])[offsets])
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return a table of token IDs per distinct pre-token, each pre-token's index into it, and per-text offsets."""
        pretokens, offsets = self.splitter.split(texts)
        dict_encoded = pa.concat_arrays([self.known, pretokens]).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()[len(self.known) :]
        distinct = dict_encoded.dictionary
        id_table = pa.concat_arrays(
            [self.known_ids, self.encode_pretokens(distinct[len(self.known) :])]
        )
        use_counts = np.bincount(indices, minlength=len(distinct))
        use_counts[: len(self.uses)] += self.uses
        self._remember(distinct, id_table, use_counts)
        return id_table, indices, offsets

    def _remember(
        self, pretokens: pa.Array, ids: pa.ListArray, use_counts: np.ndarray
    ) -> None:
        if len(pretokens) > self.capacity or pretokens.nbytes > MAX_CACHE_BYTES:
            top_idx = np.argsort(-use_counts, kind="stable")[: self.capacity * 3 // 4]
            top_idx = top_idx[
                np.cumsum(pc.binary_length(pretokens).to_numpy()[top_idx])
                <= MAX_CACHE_BYTES // 2
            ]
            pretokens = pretokens.take(top_idx)
            ids = ids.take(top_idx)
            use_counts = use_counts[top_idx]
        self.known, self.known_ids, self.uses = pretokens, ids, use_counts


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array([chr(code_point) for code_point in code_points], pa.string())
    char_class = np.full(len(code_points), OTHER, np.uint8)
    char_class[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    char_class[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    char_class[np.isin(code_points, _WHITESPACE_CODE_POINTS)] = BLANK
    return char_class
