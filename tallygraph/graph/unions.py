"""Propagate bitmap sketches by one hop within a graph partition, using arrays inside a task.

A message lists vertices and the bits newly set in their predecessors, so each bit crosses an edge only once. A bitmap
that exceeds its lane's capacity is saturated and gives no further information, nor does any union that includes it.
Saturated bitmaps are stored with all bits set.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallygraph.graph.frontiers import (
    LETTER,
    NO_PARTITION,
    STATE,
    GraphPartition,
    to_message_table,
    find,
    pack,
    delta_encode,
    unpack,
)
from tallygraph.session import register_module_by_value

register_module_by_value(__name__)

_ALL_BITS_SET = ~np.uint64(0)


class Scale(NamedTuple):
    """Lookup tables, indexed by lane and popcount, for a bitmap's estimated `size` and whether it is `usable`.

    Size increases are summed per hop or, with `by_vertex`, per vertex and weighted by hop number.
    """

    size: np.ndarray
    usable: np.ndarray
    by_vertex: bool

    @property
    def n_words(self) -> int:
        return self.size.shape[1] // 64


class SketchPartition(GraphPartition):
    """A graph partition whose state holds, for each lane, one bitmap per vertex and the summed size increases."""

    def __init__(
        self, layout: pa.Table, rows: pa.Table | None, n_partitions: int, scale: Scale
    ):
        super().__init__(
            layout, to_message_table([]) if rows is None else rows, n_partitions
        )
        self._scale = scale

    def begin(self, seed_bits: pa.Table) -> pa.Table:
        """Set the initial `bit` of each `id` in its `lane`, and send it to the vertex's successors."""
        ids, lanes, bits = (
            seed_bits[name].to_numpy() for name in ("id", "lane", "bit")
        )
        rows = []
        for lane in range(len(self._scale.size)):
            idx = np.searchsorted(self._ids, ids[lanes == lane])
            lane_bits = bits[lanes == lane].astype(np.uint64)
            bitmaps = np.zeros((len(self._ids), self._scale.n_words), np.uint64)
            bitmaps[idx, lane_bits // 64] = np.uint64(1) << lane_bits % 64
            totals = np.zeros(len(bitmaps) if self._scale.by_vertex else 1)
            rows += [
                self._state_row(lane, bitmaps, totals),
                *self._announce(lane, idx, bitmaps[idx]),
            ]
        return to_message_table(rows)

    def unite(self, hops: int, propagate: bool) -> pa.Table:
        """Merge incoming bits into the bitmaps, and forward the newly set bits if `propagate` is true."""
        return to_message_table(
            [
                row
                for lane in self._lanes()
                for row in self._unite(lane, hops, propagate)
            ]
        )

    def growth(self) -> pa.Table:
        """Return this partition's total increase in estimated set size for each lane and number of `hops`."""
        totals = [self._state(lane)[1] for lane in self._lanes()]
        hops = np.concatenate(
            [np.arange(len(hop_totals), dtype=np.int32) for hop_totals in totals]
        )
        return pa.table({"hops": hops, "growth": np.concatenate(totals)})

    def finest_lanes(self) -> pa.Table:
        """Return the first `lane` with a usable bitmap per `id`, with its `n_set` and `total_hops` from its members."""
        is_pending, tables = self._is_home > 0, []
        for lane in self._lanes():
            bitmaps, totals = self._state(lane)
            n_set = _popcount(bitmaps)
            idx = np.flatnonzero(
                is_pending & (n_set > 0) & self._scale.usable[lane, n_set]
            )
            is_pending[idx] = False
            lanes = np.full(len(idx), lane, np.int32)
            tables.append(
                pa.table(
                    {
                        "id": self._ids[idx],
                        "lane": lanes,
                        "n_set": n_set[idx],
                        "total_hops": totals[idx],
                    }
                )
            )
        return pa.concat_tables(tables)

    def _state(self, lane: int) -> tuple[np.ndarray, np.ndarray]:
        bitmaps, totals = _decompress_bitmaps(
            self._select(STATE, lane)[0]["data"], self._scale.n_words
        )
        return bitmaps, totals.view(np.float64)

    def _state_row(self, lane: int, bitmaps: np.ndarray, totals: np.ndarray) -> tuple:
        return (
            self._number,
            STATE,
            lane,
            NO_PARTITION,
            _compress_bitmaps(bitmaps, totals),
        )

    def _unite(self, lane: int, hops: int, propagate: bool) -> Iterator[tuple]:
        if not (messages := self._select(LETTER, lane)):
            yield self._number, STATE, lane, NO_PARTITION, self._select(STATE, lane)[0][
                "data"
            ]
            return
        bitmaps, totals = self._state(lane)
        incoming_bits = np.zeros(bitmaps.shape, np.uint64)
        has_message = np.zeros(len(bitmaps), bool)
        for message in messages:
            bits, id_deltas = _decompress_bitmaps(message["data"], self._scale.n_words)
            idx, _ = find(self._ids, id_deltas.cumsum())
            incoming_bits[idx] |= bits
            has_message[idx] = True
        idx = np.flatnonzero(has_message)
        new_bits = incoming_bits[idx] & ~bitmaps[idx]
        n_new = _popcount(new_bits)
        idx = idx[n_new > 0]
        new_bits = new_bits[n_new > 0]
        n_new = n_new[n_new > 0]
        n_before = _popcount(bitmaps[idx])
        size_deltas = (
            self._scale.size[lane, n_before + n_new] - self._scale.size[lane, n_before]
        )
        is_saturated = ~self._scale.usable[lane, n_before + n_new]
        if self._scale.by_vertex:
            totals[idx] = np.where(is_saturated, 0, totals[idx] + hops * size_deltas)
        else:
            totals = np.r_[
                totals,
                np.zeros(hops - len(totals)),
                size_deltas[self._is_home[idx] > 0].sum(),
            ]
        new_bits[is_saturated] = _ALL_BITS_SET
        bitmaps[idx] |= new_bits
        yield self._state_row(lane, bitmaps, totals)
        if propagate:
            yield from self._announce(lane, idx, new_bits)

    def _announce(
        self, lane: int, idx: np.ndarray, new_bits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield messages with the `new_bits` of the vertices at positions `idx`, merged per receiver."""
        senders, receivers, bounds = self._arcs
        vertex_to_row = np.full(len(self._ids), -1)
        vertex_to_row[idx] = np.arange(len(idx))
        active_arcs = np.flatnonzero((vertex_to_row >= 0)[senders])
        offsets = np.searchsorted(active_arcs, bounds)
        for route in np.flatnonzero(np.diff(offsets)).tolist():
            arcs = active_arcs[offsets[route] : offsets[route + 1]]
            dst_ids = receivers[arcs]
            is_first = np.r_[True, dst_ids[1:] != dst_ids[:-1]]
            payload = _compress_bitmaps(
                _union_runs(new_bits[vertex_to_row[senders[arcs]]], is_first),
                delta_encode(dst_ids[is_first]),
            )
            for partition in (
                range(self._n_parts) if route == self._n_parts else [route]
            ):
                yield partition, LETTER, lane, self._number, payload


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int32)


def _union_runs(bitmaps: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the bitwise OR of each run of rows, using a pairwise tree reduction. Modifies `bitmaps` in place."""
    run_starts = np.flatnonzero(is_first)
    idx = np.flatnonzero(~is_first)
    ranks = idx - run_starts[is_first.cumsum()[idx] - 1]
    stride = 1
    while len(idx):
        should_merge = ranks & stride > 0
        bitmaps[idx[should_merge] - stride] |= bitmaps[idx[should_merge]]
        idx = idx[~should_merge]
        ranks = ranks[~should_merge]
        stride = 2 * stride
    return bitmaps[run_starts]


def _compress_bitmaps(bitmaps: np.ndarray, values: np.ndarray) -> bytes:
    """Compress bitmaps and 64-bit values. Bitmaps are deduplicated and sorted by popcount."""
    hashes = (bitmaps ^ bitmaps >> np.uint64(29)) @ np.cumprod(
        np.full(bitmaps.shape[1], 0x9E3779B97F4A7C15, np.uint64)
    )
    order = np.argsort(
        _popcount(bitmaps).astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
    )
    bitmaps, inverse_idx = bitmaps[order], np.empty(len(bitmaps), np.int64)
    is_first = np.r_[True, (bitmaps[1:] != bitmaps[:-1]).any(axis=1)]
    inverse_idx[order] = is_first.cumsum() - 1
    index = pack(inverse_idx, values)
    distinct = bitmaps[is_first].view(np.uint8).ravel()
    return (
        len(index).to_bytes(8)
        + index
        + pa.Codec("zstd", 3).compress(distinct, asbytes=True)
    )


def _decompress_bitmaps(data: bytes, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    index_end = 8 + int.from_bytes(data[:8])
    inverse_idx, values = unpack(data[8:index_end])
    distinct = pa.decompress(
        memoryview(data)[index_end:], 8 * n_words * (int(inverse_idx.max()) + 1), "zstd"
    )
    return np.frombuffer(distinct, np.uint64).reshape(-1, n_words)[inverse_idx], values
