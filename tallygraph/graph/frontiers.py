"""Multi-source BFS supersteps for a single graph partition, run on NumPy arrays within a task.

A lane is a batch of 64 searches. Partitions exchange messages containing vertex ids, a bitmask of searches per vertex,
and one value per set bit. A search therefore only incurs work on an edge in the superstep in which it traverses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallygraph.session import register_module_by_value

register_module_by_value(__name__)

LANE_WIDTH = 64
# Row `kind` values. Levels are retained for the backward pass; messages (`LETTER`) and state last for one superstep.
LETTER, STATE, LEVEL = "letter", "state", "level"
# A message's `origin` is twice the sender's partition id, plus one for hub messages. Start messages have no sender.
NO_PARTITION = -1

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "kind": pa.string(),
        "lane": pa.int32(),
        "origin": pa.int32(),
        "data": pa.binary(),
    }
)


def lay_out(arcs: pa.Table, members: pa.Table) -> pa.Table:
    """Serialize a partition's vertices and edges into one row, with the edges sorted by destination `route`."""
    members = members.sort_by("id")
    arcs = arcs.sort_by([(name, "ascending") for name in ("route", "dst", "src")])
    ids = members["id"].to_numpy()
    is_home = members["is_home"].to_numpy().astype(np.int64)
    src_indices = np.searchsorted(ids, arcs["src"].to_numpy())
    routes = arcs["route"].to_numpy().astype(np.int64)
    layout = pack(
        delta_encode(ids),
        is_home,
        src_indices,
        delta_encode(arcs["dst"].to_numpy()),
        routes,
    )
    return pa.table(
        {"part": members["part"][:1], "layout": pa.array([layout], pa.binary())}
    )


def encode_start_message(sources: list[int]) -> bytes:
    """Encode the message that starts a lane's searches. `sources` must be distinct."""
    masks = np.left_shift(1, np.arange(len(sources), dtype=np.int64))
    return pack(
        delta_encode(np.array(sorted(sources), np.int64)), masks, np.ones(len(sources))
    )


class GraphPartition:
    """A graph partition and its incoming `rows`. Each search direction has its own set of `n_partitions` partitions.

    Hubs are replicated to every partition in the set, and their edges are split across those partitions. Route
    `n_partitions` broadcasts to the whole set.
    """

    def __init__(self, layout: pa.Table, rows: pa.Table, n_partitions: int):
        self._layout, self._n_parts = layout, n_partitions
        self._rows = (
            rows.sort_by([("lane", "ascending"), ("origin", "ascending")]).to_pylist()
            if len(layout)
            else []
        )
        self._number = layout["part"][0].as_py() if len(layout) else 0
        self._first = self._number - self._number % n_partitions

    def advance(self) -> pa.Table:
        """Run a forward step: sum the path counts at newly visited vertices and send them along the outgoing edges."""
        return to_message_table(
            [row for lane in self._lanes() for row in self._advance(lane)]
        )

    def retreat(self, depth: int, by_position: bool) -> pa.Table:
        """Run a backward step: accumulate dependencies at `depth` from successors and send credits to predecessors."""
        levels = self._select(LEVEL)
        state_rows = self._select(STATE)
        if not levels:
            return to_message_table(
                [
                    (self._number, STATE, 0, NO_PARTITION, row["data"])
                    for row in state_rows
                ]
            )
        betweenness = (
            unpack(state_rows[0]["data"])[0].view(np.float64)
            if state_rows
            else np.zeros(len(self._ids))
        )
        replies, scale = [], depth if by_position else 1
        for level in levels:
            indices, masks, path_counts, *accepted = unpack(level["data"])
            indices = indices.cumsum()
            path_counts = path_counts.view(np.float64)
            cells = _set_bit_indices(indices, masks)
            credits = self._pull(level["lane"], indices, masks)
            betweenness += scale * np.bincount(
                cells // LANE_WIDTH, path_counts * credits[cells], len(betweenness)
            )
            credits[cells] += self._is_home[cells // LANE_WIDTH] / (scale * path_counts)
            if depth > 1:
                replies += self._answer(level["lane"], credits, *accepted)
        return to_message_table(
            [*replies, (self._number, STATE, 0, NO_PARTITION, pack(betweenness))]
        )

    def earnings(self) -> pa.Table:
        """Return `part`, `id` and `betweenness` for this partition's vertices with positive betweenness."""
        ids = np.zeros(0, np.int64)
        betweenness = np.zeros(0)
        for row in self._select(STATE):
            betweenness = unpack(row["data"])[0].view(np.float64)
            ids = self._ids[betweenness > 0]
            betweenness = betweenness[betweenness > 0]
        return pa.table(
            {
                "part": np.full(len(ids), self._number, np.int32),
                "id": ids,
                "betweenness": betweenness,
            }
        )

    @cached_property
    def _arrays(self) -> list[np.ndarray]:
        return unpack(self._layout["layout"][0].as_py())

    @cached_property
    def _ids(self) -> np.ndarray:
        return self._arrays[0].cumsum()

    @property
    def _is_home(self) -> np.ndarray:
        return self._arrays[1]

    @cached_property
    def _arcs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The source index and destination id of each edge, and the start offset of each route."""
        src_indices, dst_deltas, routes = self._arrays[2:]
        return (
            src_indices,
            dst_deltas.cumsum(),
            np.searchsorted(routes, np.arange(self._n_parts + 2)),
        )

    def _lanes(self) -> list[int]:
        return sorted({row["lane"] for row in self._rows})

    def _select(self, kind: str, lane: int | None = None) -> list[dict]:
        return [
            row
            for row in self._rows
            if row["kind"] == kind and lane in (None, row["lane"])
        ]

    def _advance(self, lane: int) -> Iterator[tuple]:
        messages = self._select(LETTER, lane)
        state_rows = self._select(STATE, lane)
        if not messages:
            yield self._number, STATE, lane, NO_PARTITION, state_rows[0]["data"]
            return
        visited = (
            unpack(state_rows[0]["data"])[0] if state_rows else np.zeros_like(self._ids)
        )
        frontier = np.zeros_like(visited)
        path_counts = np.zeros(len(visited) * LANE_WIDTH)
        accepted = []
        for message in messages:
            id_deltas, incoming_masks, incoming_counts = unpack(message["data"])
            indices, is_member = find(self._ids, id_deltas.cumsum())
            new_masks = np.where(is_member, incoming_masks & ~visited[indices], 0)
            is_new = _unpack_bits(new_masks)[
                np.flatnonzero(_unpack_bits(incoming_masks))
            ]
            indices = indices[new_masks != 0]
            new_masks = new_masks[new_masks != 0]
            path_counts[_set_bit_indices(indices, new_masks)] += incoming_counts.view(
                np.float64
            )[is_new]
            frontier[indices] |= new_masks
            accepted.append(
                (np.full(len(indices), message["origin"], np.int64), indices, new_masks)
            )
        yield self._number, STATE, lane, NO_PARTITION, pack(visited | frontier)
        if len(indices := np.flatnonzero(frontier)):
            origins, receiver_indices, masks = map(np.concatenate, zip(*accepted))
            level = pack(
                delta_encode(indices),
                frontier[indices],
                path_counts[_set_bit_indices(indices, frontier[indices])],
                origins,
                delta_encode(receiver_indices),
                masks,
            )
            yield self._number, LEVEL, lane, NO_PARTITION, level
            yield from self._send(lane, frontier, path_counts)

    def _send(
        self, lane: int, frontier: np.ndarray, path_counts: np.ndarray
    ) -> Iterator[tuple]:
        src_indices, dst_ids, route_offsets = self._arcs
        active_edges = np.flatnonzero((frontier != 0)[src_indices])
        active_offsets = np.searchsorted(active_edges, route_offsets)
        for route in np.flatnonzero(np.diff(active_offsets)).tolist():
            route_edges = active_edges[
                active_offsets[route] : active_offsets[route + 1]
            ]
            src = src_indices[route_edges]
            dst = dst_ids[route_edges]
            is_group_start = np.r_[True, dst[1:] != dst[:-1]]
            group_starts = np.flatnonzero(is_group_start)
            edge_masks = frontier[src]
            input_cells, output_cells = _paired_set_bit_indices(
                src, is_group_start.cumsum() - 1, edge_masks
            )
            sums = np.bincount(
                output_cells, path_counts[input_cells], len(group_starts) * LANE_WIDTH
            )
            masks = np.bitwise_or.reduceat(edge_masks, group_starts)
            payload = pack(
                delta_encode(dst[group_starts]),
                masks,
                sums[np.flatnonzero(_unpack_bits(masks))],
            )
            is_hub_route = route == self._n_parts
            for partition in range(self._n_parts) if is_hub_route else [route]:
                yield self._first + partition, LETTER, lane, 2 * self._number + is_hub_route, payload

    def _pull(self, lane: int, indices: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Sum the credits of the shortest-path successors for each vertex and search in a level."""
        src_indices, dst_ids, route_offsets = self._arcs
        frontier = np.zeros_like(self._ids)
        credit_sums = np.zeros(len(self._ids) * LANE_WIDTH)
        frontier[indices] = masks
        for message in self._select(LETTER, lane):
            id_deltas, accepted_masks, credits = unpack(message["data"])
            sender_partition, is_hub_route = divmod(message["origin"], 2)
            route = self._n_parts if is_hub_route else sender_partition - self._first
            route_edges = slice(route_offsets[route], route_offsets[route + 1])
            message_indices, in_message = find(id_deltas.cumsum(), dst_ids[route_edges])
            edge_masks = np.where(
                in_message,
                accepted_masks[message_indices] & frontier[src_indices[route_edges]],
                0,
            )
            active_edges = np.flatnonzero(edge_masks)
            dense_credits = np.empty(len(accepted_masks) * LANE_WIDTH)
            dense_credits[np.flatnonzero(_unpack_bits(accepted_masks))] = credits.view(
                np.float64
            )
            input_cells, output_cells = _paired_set_bit_indices(
                message_indices[active_edges],
                src_indices[route_edges][active_edges],
                edge_masks[active_edges],
            )
            np.add.at(credit_sums, output_cells, dense_credits[input_cells])
        return credit_sums

    def _answer(
        self,
        lane: int,
        credits: np.ndarray,
        origins: np.ndarray,
        index_deltas: np.ndarray,
        masks: np.ndarray,
    ) -> Iterator[tuple]:
        receiver_indices, (unique_origins, group_starts) = (
            index_deltas.cumsum(),
            np.unique(origins, return_index=True),
        )
        for origin, indices, accepted_masks in zip(
            unique_origins.tolist(),
            np.split(receiver_indices, group_starts[1:]),
            np.split(masks, group_starts[1:]),
        ):
            sender_partition, is_hub_route = divmod(origin, 2)
            payload = pack(
                delta_encode(self._ids[indices]),
                accepted_masks,
                credits[_set_bit_indices(indices, accepted_masks)],
            )
            yield sender_partition, LETTER, lane, 2 * self._number + is_hub_route, payload


def to_message_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_MESSAGE_ARROW_SCHEMA.names, row)) for row in rows],
        _MESSAGE_ARROW_SCHEMA,
    )


def find(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each lookup id in `sorted_ids` and a mask indicating which ids were found."""
    indices = np.minimum(np.searchsorted(sorted_ids, lookup_ids), len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == lookup_ids


def _unpack_bits(masks: np.ndarray) -> np.ndarray:
    return np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)


def _popcount(masks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(masks.view(np.uint64))


def _set_bit_indices(rows: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return the flat indices of the set bits in a matrix with `LANE_WIDTH` columns, given each mask's row."""
    return np.flatnonzero(_unpack_bits(masks)) + _row_offsets(rows, _popcount(masks))


def _paired_set_bit_indices(
    rows: np.ndarray, other_rows: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = np.flatnonzero(_unpack_bits(masks))
    bit_counts = _popcount(masks)
    return bit_indices + _row_offsets(rows, bit_counts), bit_indices + _row_offsets(
        other_rows, bit_counts
    )


def _row_offsets(rows: np.ndarray, bit_counts: np.ndarray) -> np.ndarray:
    return np.repeat((rows - np.arange(len(rows))) * LANE_WIDTH, bit_counts)


def delta_encode(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays of 64-bit values. Bytes are grouped by significance first to improve compression."""
    byte_planes = np.concatenate(
        [values.view(np.uint8).reshape(-1, 8).T.ravel() for values in arrays]
    )
    header = np.array([len(arrays), *map(len, arrays)], np.int64)
    return header.tobytes() + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack`, viewing every array as int64."""
    n_arrays = int(np.frombuffer(data, np.int64, 1)[0])
    end_offsets = 8 * np.frombuffer(data, np.int64, n_arrays, 8).cumsum()
    byte_planes = np.frombuffer(
        pa.decompress(
            memoryview(data)[8 + 8 * n_arrays :], int(end_offsets[-1]), "zstd"
        ),
        np.uint8,
    )
    return [
        np.stack(chunk.reshape(8, -1), axis=1).view(np.int64).ravel()
        for chunk in np.split(byte_planes, end_offsets[:-1])
    ]
