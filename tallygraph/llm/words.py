"""Vectorized word tokenization and hashing for batches of text, without creating Python strings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygraph.llm.arrays import to_byte_buffer, splitmix64

# Texts longer than this are processed in chunks to keep the intermediate arrays small.
PIECE_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")
_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Non-ASCII punctuation blocks in UTF-8, as (lead byte, min second byte, max second byte, length in bytes):
# Latin-1 symbols, general punctuation, and CJK punctuation.
_PUNCTUATION = ((0xC2, 0x80, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3))

_HASH_BASE = 0x9E3779B97F4A7C15


class WordSpans(NamedTuple):
    """Word offsets: word i is `data[starts[i]:ends[i]]`, and text j has words `bounds[j]` up to `bounds[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return SliceHasher(self.data)(self.starts, self.ends)


class SliceHasher:
    """Computes 64-bit polynomial hashes of arbitrary slices of a byte buffer using prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_compute_powers(_HASH_BASE, len(data)) * data, out=self.sums[1:])
        self.inverse = _compute_powers(pow(_HASH_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def find_byte_runs(
    data: np.ndarray, mask: np.ndarray, text_offsets: np.ndarray
) -> WordSpans:
    """Find the maximal runs of bytes selected by `mask`, splitting them at text boundaries."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[text_offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )


def find_words(texts: pa.Array) -> WordSpans:
    """Find runs of letters and digits. Non-ASCII characters count as letters, except for common punctuation."""
    data, text_offsets = to_byte_buffer(texts)
    word_mask = translate(data, _IS_WORD_BYTE).view(bool)
    lead_idx = np.flatnonzero(data >= 0xC2)
    for lead_byte, low, high, length in _PUNCTUATION:
        punct_idx = lead_idx[
            (data[lead_idx] == lead_byte)
            & (data[lead_idx + 1] >= low)
            & (data[lead_idx + 1] <= high)
        ]
        word_mask[punct_idx[:, None] + np.arange(length)] = False
    return find_byte_runs(data, word_mask, text_offsets)


def find_casefolded_words(texts: pa.Array) -> WordSpans:
    """Find words after lowercasing and mapping ß to ss, so a text and its uppercase form tokenize identically."""
    return find_words(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))


def split_off_long_texts(
    texts: pa.Array,
) -> tuple[pa.Array, dict[int, Iterator[bytes]]]:
    """Return `texts` with long entries emptied, plus their chunks keyed by row index. Chunks never split a word."""
    data, offsets = to_byte_buffer(texts)
    is_long = np.diff(offsets) > PIECE_BYTES
    chunks_by_row = {
        row: _iter_pieces(data[offsets[row] : offsets[row + 1]].data)
        for row in np.flatnonzero(is_long)
    }
    if chunks_by_row:
        texts = texts.take(pa.array(np.arange(len(texts)), mask=is_long)).fill_null("")
    return texts, chunks_by_row


def _iter_pieces(text: memoryview) -> Iterator[bytes]:
    while len(text):
        space_match = _SPACE.search(text, PIECE_BYTES)
        end = space_match.end() if space_match else len(text)
        yield bytes(text[:end])
        text = text[end:]


def _compute_powers(base: int, n: int) -> np.ndarray:
    """Return base ** 1 through base ** n, modulo 2 ** 64."""
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    high_powers = np.cumprod(
        np.concatenate([np.ones(1, np.uint64), np.full(n // 1024, low_powers[-1])])
    )
    return np.multiply.outer(high_powers, low_powers).ravel()[:n]
