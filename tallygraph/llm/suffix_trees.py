"""Suffix trees for constant-time longest common extension (LCE) queries.

The trees are built with Ukkonen's algorithm (1995). The LCE of two suffixes is the string depth of their lowest common
ancestor, found with a range minimum query between their leaves on an Euler tour (Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from array import array
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallygraph.llm.arrays import prefix_sums

END = 0

_BLOCK_BITS = 3


class SuffixTreeNodes(NamedTuple):
    """Node v has path label `symbols[head[v]:head[v] + depth[v]]`. Leaf i is suffix i; internal nodes come last."""

    parent: np.ndarray
    head: np.ndarray
    depth: np.ndarray


class SuffixForest:
    """One suffix tree per sequence `symbols[bounds[i]:bounds[i + 1]]` of positive symbols terminated by `END`.

    `rank` orders the suffixes by sequence, then lexicographically.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        first_visits, tour_depths = _compute_euler_tour(
            _build_ukkonen_trees(symbols.tolist(), bounds.tolist()), symbols
        )
        self.rank = first_visits[: len(symbols)]
        self._depths = RangeMinimumQuery(tour_depths)

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same sequence."""
        first = self.rank[first]
        second = self.rank[second]
        return self._depths(np.minimum(first, second), np.maximum(first, second) + 1)


class RangeMinimumQuery:
    """Range minimum queries backed by two sparse tables: one for short spans and one over block minima."""

    def __init__(self, values: np.ndarray):
        self._short = _build_sparse_table(values, _BLOCK_BITS + 1)
        block_minima = self._short[-1, :: 1 << _BLOCK_BITS]
        self._long = _build_sparse_table(block_minima, len(block_minima).bit_length())

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        minima = _query_sparse_table(self._short, starts, ends)
        start_block = (starts >> _BLOCK_BITS) + 1
        end_block = ends >> _BLOCK_BITS
        long_idx = np.flatnonzero(start_block < end_block)
        minima[long_idx] = np.minimum(
            minima[long_idx],
            _query_sparse_table(self._long, start_block[long_idx], end_block[long_idx]),
        )
        return minima


def _build_ukkonen_trees(symbols: list[int], bounds: list[int]) -> SuffixTreeNodes:
    """Build a suffix tree per sequence under a shared super-root, which is the first node after the leaves.

    `suffix` is the longest suffix without a leaf yet, and `active_node` lies on its path. Leaf edges are open-ended.
    """
    super_root = len(symbols)
    parent = array("i", [super_root]) * (super_root + 1)
    head = array("i", range(super_root + 1))
    depth = [super_root] * super_root + [0]
    children = [None] * (super_root + 1)
    suffix_link = [super_root] * (super_root + 1)

    def add_node(
        parent_node: int, start: int, length: int, edges: dict[int, int]
    ) -> int:
        parent.append(parent_node)
        head.append(start)
        depth.append(length)
        children.append(edges)
        suffix_link.append(len(suffix_link))
        return suffix_link[-1]

    for start, stop in pairwise(bounds):
        active_node = add_node(super_root, start, 0, {})
        suffix = start
        for end in range(start, stop):
            symbol, pending_node = symbols[end], super_root
            while suffix <= end:
                length, edges, edge_symbol = (
                    end - suffix,
                    children[active_node],
                    symbols[suffix + depth[active_node]],
                )
                child = edges.get(edge_symbol)
                if child is None:
                    edges[symbol] = suffix
                    parent[suffix] = suffix_link[pending_node] = active_node
                    pending_node = super_root
                elif depth[child] <= length:
                    active_node = child
                    continue
                elif (expected := symbols[head[child] + length]) == symbol:
                    suffix_link[pending_node] = active_node
                    break
                else:
                    split_node = add_node(
                        active_node, suffix, length, {expected: child, symbol: suffix}
                    )
                    edges[edge_symbol] = parent[child] = parent[suffix] = suffix_link[
                        pending_node
                    ] = split_node
                    pending_node = split_node
                active_node = suffix_link[active_node]
                suffix = suffix + 1
    return SuffixTreeNodes(
        np.asarray(parent), np.asarray(head), np.array(depth, np.int32)
    )


def _compute_euler_tour(
    nodes: SuffixTreeNodes, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's first-visit index and the string depth at each step of a lexicographic Euler tour.

    A subtree takes two steps per node, so the visit indices can be derived from the subtree sizes.
    """
    (parent, head, depth), super_root = nodes, len(symbols)
    top_down_order = np.argsort(depth[super_root:], kind="stable")[1:].tolist()
    internal_parent = (parent[super_root:] - super_root).tolist()
    internal_steps = (
        2
        * np.bincount(parent[:super_root] - super_root, minlength=len(internal_parent))
        + 2
    ).tolist()
    for node in reversed(top_down_order):
        internal_steps[internal_parent[node]] += internal_steps[node]
    subtree_steps = np.concatenate([np.full(super_root, 2), internal_steps])

    child_ids = np.delete(np.arange(len(parent)), super_root)
    parent_ids = parent[child_ids].astype(np.int64)
    order = np.argsort(
        parent_ids << 32
        | np.where(
            parent_ids == super_root,
            child_ids,
            symbols[head[child_ids] + depth[parent_ids]],
        )
    )
    child_ids = child_ids[order]
    parent_ids = parent_ids[order]
    offsets = prefix_sums(subtree_steps[child_ids])[:-1]
    first_visits = np.zeros(len(parent), np.int32)
    first_visits[child_ids] = (
        1
        + offsets
        - np.maximum.accumulate(offsets * (np.diff(parent_ids, prepend=-1) != 0))
    )
    internal_steps = first_visits[super_root:].tolist()
    for node in top_down_order:
        internal_steps[node] += internal_steps[internal_parent[node]]
    first_visits[super_root:] = internal_steps
    first_visits[:super_root] += first_visits[parent[:super_root]]

    tour_depths = np.zeros(subtree_steps[super_root], np.int32)
    tour_depths[first_visits], tour_depths[first_visits + subtree_steps - 1] = (
        depth,
        depth[parent],
    )
    return first_visits, tour_depths


def _build_sparse_table(values: np.ndarray, n_levels: int) -> np.ndarray:
    """Build a sparse table where `table[k, i]` is the minimum of `values[i:i + 2 ** k]`."""
    table = np.tile(values, (n_levels, 1))
    for level in range(1, n_levels):
        half = 1 << (level - 1)
        table[level, -half:] = table[level - 1, -half:]
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table


def _query_sparse_table(
    table: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum over the longest precomputed prefix and suffix of each range."""
    level = np.minimum(np.frexp(ends - starts)[1] - 1, len(table) - 1)
    return np.minimum(table[level, starts], table[level, ends - (1 << level)])
