"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the row offsets. `texts` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and row offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, e.g. to convert row lengths to offsets."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[starts[i], ends[i])` into parallel arrays of range indices and positions."""
    offsets = prefix_sums(ends - starts)
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def expand_in_blocks(
    starts: np.ndarray, ends: np.ndarray, size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the output of `expand` in blocks of roughly `size` positions."""
    block_ids = prefix_sums(ends - starts)[:-1] // size
    block_offsets = [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(starts)]
    for block_start, block_end in zip(block_offsets, block_offsets[1:]):
        range_indices, positions = expand(
            starts[block_start:block_end], ends[block_start:block_end]
        )
        yield range_indices + block_start, positions


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
