"""Brute-force reference implementations of the graph metrics and elastic net regression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np


class AllPairsShortestPaths:
    """Shortest-path lengths (`hops`, inf if unreachable) and counts (`n_paths`), indexed by position in `ids`."""

    def __init__(self, vertices: Iterable[int], edges: Iterable[tuple]):
        self.ids = sorted(vertices)
        self.place = {vertex: index for index, vertex in enumerate(self.ids)}
        self.successors = defaultdict(set)
        for src, dst in edges:
            if src in self.place and dst in self.place:
                self.successors[self.place[src]].add(self.place[dst])
        self.hops = np.full((len(self.ids), len(self.ids)), np.inf, np.float32)
        self.n_paths = np.zeros(self.hops.shape)
        for source in range(len(self.ids)):
            self._search(source)
        self.connected = np.isfinite(self.hops) & (self.hops > 0)

    def components(self) -> list[tuple[int, int, int]]:
        mutually_reachable = np.isfinite(self.hops) & np.isfinite(self.hops.T)
        return [
            (vertex, self.ids[row.argmax()], int(row.sum()))
            for vertex, row in zip(self.ids, mutually_reachable)
        ]

    def betweenness(self, sources: Sequence[int] | None = None) -> dict[int, float]:
        """Compute betweenness centrality. Vertex v is on a shortest s-t path if d(s, v) + d(v, t) = d(s, t)."""
        source_indices = (
            np.arange(len(self.ids))
            if sources is None
            else np.array([self.place[s] for s in sources], int)
        )
        scores = {}
        for v, vertex in enumerate(self.ids):
            s, t = source_indices[self.connected[source_indices, v]], np.flatnonzero(
                self.connected[v]
            )
            s_matches, t_matches = np.nonzero(
                self.hops[s, v][:, None] + self.hops[v, t] == self.hops[s][:, t]
            )
            s, t = s[s_matches], t[t_matches]
            scores[vertex] = float(
                (self.n_paths[s, v] * self.n_paths[v, t] / self.n_paths[s, t]).sum()
            )
        return scores

    def closeness(self, direction: str) -> dict[int, tuple[int, float]]:
        """Return each vertex's reachable vertex count and closeness centrality (that count over the total distance)."""
        axis = 0 if direction == "in" else 1
        counts = self.connected.sum(axis)
        total_distances = np.where(self.connected, self.hops, 0).sum(axis, np.float64)
        return {
            vertex: (int(n), float(n / total) if n else 0.0)
            for vertex, n, total in zip(self.ids, counts, total_distances)
        }

    def n_pairs_within(self, max_hops: int) -> int:
        return int((self.connected & (self.hops <= max_hops)).sum())

    def _search(self, source: int) -> None:
        frontier = {source: 1.0}
        visited = set()
        distance = 0
        while frontier:
            visited.update(frontier)
            self.hops[source, list(frontier)], self.n_paths[source, list(frontier)] = (
                distance,
                list(frontier.values()),
            )
            next_frontier = defaultdict(float)
            for vertex, count in frontier.items():
                for neighbor in self.successors[vertex] - visited:
                    next_frontier[neighbor] += count
            frontier, distance = next_frontier, distance + 1


def elastic_net_objective(
    x: np.ndarray,
    y: np.ndarray,
    coefficients,
    intercept: float,
    reg_param=0.3,
    l1_ratio=0.8,
) -> float:
    scaled_coefs = np.asarray(coefficients) * x.std(axis=0)
    l2_penalty = (scaled_coefs**2).sum() / (2 * y.std()) if y.std() else 0
    mse = ((y - x @ np.asarray(coefficients) - intercept) ** 2).mean()
    return mse / 2 + reg_param * (
        l1_ratio * np.abs(scaled_coefs).sum() + (1 - l1_ratio) * l2_penalty
    )


def elastic_net(
    x: np.ndarray, y: np.ndarray, reg_param=0.3, l1_ratio=0.8
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimise `elastic_net_objective`, using proximal gradient descent."""
    feature_std = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / feature_std
    gram = z.T @ z / len(y)
    target_cov = z.T @ (y - y.mean()) / len(y)
    l2_weight = reg_param * (1 - l1_ratio) / (y.std() or 1)
    step_size = 1 / (x.shape[1] + l2_weight)
    scaled_coefs = np.zeros(x.shape[1])
    for _ in range(5000):
        updated_coefs = scaled_coefs - step_size * (
            gram @ scaled_coefs - target_cov + l2_weight * scaled_coefs
        )
        scaled_coefs = np.sign(updated_coefs) * np.maximum(
            np.abs(updated_coefs) - step_size * reg_param * l1_ratio, 0
        )
    return scaled_coefs / feature_std, y.mean() - x.mean(axis=0) @ (
        scaled_coefs / feature_std
    )
