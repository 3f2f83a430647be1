"""Ordered decision diagrams over filter outcomes, weighted by document counts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add

Counts = tuple[int, ...]


@dataclass(eq=False)
class Node:
    """A diagram node. `counts` holds the document totals for one incoming path. Terminal nodes have no children."""

    counts: Counts
    passed: Node | None = None
    failed: Node | None = None


class DecisionDiagram:
    """A decision diagram in which level i tests filter `order[i]`. Bit f of a mask is set if filter f failed.

    Identical subdiagrams are shared, and no path skips a level.
    """

    def __init__(self, n_filters: int, counts: Mapping[int, Counts]):
        self.order = list(range(n_filters))
        self.levels: list[list[Node]] = []
        zero_node = Node((0,) * len(next(iter(counts.values()))))
        terminals = {zero_node.counts: zero_node}
        nodes = {
            mask: terminals.setdefault(value, Node(value))
            for mask, value in counts.items()
        }
        for level in reversed(self.order):
            cache, bit = {}, 1 << level
            nodes = {
                prefix: _get_or_create_node(
                    cache,
                    nodes.get(prefix, zero_node),
                    nodes.get(prefix | bit, zero_node),
                )
                for prefix in {mask & ~bit for mask in nodes}
            }
            zero_node = _get_or_create_node(cache, zero_node, zero_node)
            self.levels.insert(0, list(cache.values()))
        self.root = nodes[0]

    def swap(self, level: int) -> None:
        """Swap `level` with the next. Its nodes keep their semantics, so other levels are unaffected (Rudell, 1993)."""
        cache = {}
        for node in self.levels[level]:
            passed, failed = node.passed, node.failed
            node.passed = _get_or_create_node(cache, passed.passed, failed.passed)
            node.failed = _get_or_create_node(cache, passed.failed, failed.failed)
        self.levels[level + 1] = list(cache.values())
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def orders(self) -> Iterator[tuple[int, ...]]:
        """Yield every filter permutation, reordering the diagram in place with one adjacent swap per step."""
        yield tuple(self.order)
        for level in iter_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield tuple(self.order)

    def all_pass_path(self) -> Iterator[Node]:
        """Yield the node at each level reached by documents that passed all preceding filters."""
        node = self.root
        while node.passed is not None:
            yield node
            node = node.passed

    def counts_of(self, mask: int) -> Counts:
        """Return the counts for documents that fail exactly the filters set in `mask`."""
        node = self.root
        for filter_index in self.order:
            node = node.failed if mask >> filter_index & 1 else node.passed
        return node.counts


def iter_adjacent_swaps(n: int) -> Iterator[int]:
    """Yield the adjacent swap positions that visit each permutation of n items once (Steinhaus-Johnson-Trotter)."""
    if n < 2:
        return
    sweep, at_front = range(n - 2, -1, -1), True
    yield from sweep
    for position in iter_adjacent_swaps(n - 1):
        yield position + at_front
        sweep, at_front = sweep[::-1], not at_front
        yield from sweep


def _get_or_create_node(
    cache: dict[tuple[Node, Node], Node], passed: Node, failed: Node
) -> Node:
    if (passed, failed) not in cache:
        cache[passed, failed] = Node(
            tuple(map(add, passed.counts, failed.counts)), passed, failed
        )
    return cache[passed, failed]
