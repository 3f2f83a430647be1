"""NumPy kernels that process a subgraph of bounded size within a single Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallygraph.session import register_module_by_value

register_module_by_value(__name__)

COMPONENT_SCHEMA = "id bigint, component bigint, component_size bigint"
PATH_SUM_SCHEMA = "id bigint, betweenness double, n_reaching bigint, hops_in bigint, n_reached bigint, hops_out bigint"

# Sources are searched in batches, using arrays of about this many cells so that they fit in the CPU cache.
_MAX_BATCH_CELLS = 1 << 17


def components_of_piece(edges: pa.Table) -> pa.Table:
    """Find the strongly connected components with more than one vertex using Kosaraju's two-pass DFS."""
    ids, src, dst = _reindex_vertices(_trim_acyclic_vertices(edges))
    successors = _to_adjacency_lists(src, dst, len(ids))
    predecessors = _to_adjacency_lists(dst, src, len(ids))
    visited = [False] * len(ids)
    postorder = [
        vertex
        for root in range(len(ids))
        for vertex in _dfs_postorder(root, successors, visited)
    ]
    visited = [False] * len(ids)
    min_member = np.zeros(len(ids), np.int64)
    sizes = np.zeros(len(ids), np.int64)
    for root in reversed(postorder):
        members = list(_dfs_postorder(root, predecessors, visited))
        if len(members) > 1:
            min_member[members], sizes[members] = min(members), len(members)
    on_cycle = sizes > 0
    return pa.table(
        {
            "id": ids[on_cycle],
            "component": ids[min_member[on_cycle]],
            "component_size": sizes[on_cycle],
        }
    )


def compute_subgraph_path_sums(edges: pa.Table, betweenness: bool) -> pa.Table:
    """Compute each vertex's centrality contributions, searching from the `src` of rows flagged `is_source`.

    If `betweenness` is false, the backward pass is skipped and that sum stays 0. When the optional weight columns are
    present, a source represents `src_n_in` incoming paths of total length `src_hops_in`, and a target represents
    `dst_n_out` outgoing paths of total length `dst_hops_out`.
    """
    ids, src, dst = _reindex_vertices(edges)
    n = len(ids)
    offsets, targets = _to_csr(src, dst, n)
    sources = np.unique(src[edges["is_source"].to_numpy()])
    n_in = _get_vertex_weights(edges, "src_n_in", src, n, 1)
    hops_in = _get_vertex_weights(edges, "src_hops_in", src, n, 0)
    n_out = _get_vertex_weights(edges, "dst_n_out", dst, n, 1)
    hops_out = _get_vertex_weights(edges, "dst_hops_out", dst, n, 0)
    sums = {"betweenness": np.zeros(n)}
    sums |= {
        name: np.zeros(n, np.int64)
        for name in ("n_reaching", "hops_in", "n_reached", "hops_out")
    }
    batch_size = max(1, _MAX_BATCH_CELLS // max(n, len(targets) // 8))
    for batch_start in range(0, len(sources), batch_size):
        batch = sources[batch_start : batch_start + batch_size]
        hops, dependency = _search(
            offsets, targets, batch, n_out if betweenness else None
        )
        reached = hops > 0
        sums["betweenness"] += np.einsum("s,sv", n_in[batch], dependency)
        sums["n_reaching"] += n_in[batch] @ reached
        sums["hops_in"] += n_in[batch] @ hops + hops_in[batch] @ reached
        sums["n_reached"][batch] = reached @ n_out
        sums["hops_out"][batch] = hops @ n_out + reached @ hops_out
    return pa.table({"id": ids, **sums})


def _get_vertex_weights(
    edges: pa.Table, weight_col: str, endpoints: np.ndarray, n: int, default: int
) -> np.ndarray:
    """Map `weight_col` to the vertices at `endpoints`, or return `default` for every vertex if the column is absent."""
    if weight_col not in edges.column_names:
        return np.broadcast_to(np.int64(default), n)
    weights = np.zeros(n, np.int64)
    weights[endpoints] = edges[weight_col].to_numpy()
    return weights


def _search(
    offsets: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute BFS hop distances (0 if unreachable) and, given target `weights`, dependencies (Brandes 2001).

    Both arrays have one row per source.
    """
    n = len(offsets) - 1
    source_cells = np.arange(len(sources)) * n + sources
    path_counts = np.zeros(len(sources) * n)
    dependency = np.zeros(len(sources) * n)
    hops = np.zeros(len(path_counts), np.int32)
    last_occurrence = np.empty(len(path_counts), np.int64)
    path_counts[source_cells] = 1
    frontier, levels = source_cells, []
    while len(frontier):
        vertices = frontier % n
        out_degrees = offsets[vertices + 1] - offsets[vertices]
        edge_indices = np.arange(out_degrees.sum()) + np.repeat(
            offsets[vertices + 1] - np.cumsum(out_degrees), out_degrees
        )
        dst = np.repeat(frontier - vertices, out_degrees) + targets[edge_indices]
        is_unvisited = path_counts[dst] == 0
        src = np.repeat(frontier, out_degrees)[is_unvisited]
        dst = dst[is_unvisited]
        np.add.at(path_counts, dst, path_counts[src])
        levels.append((src, dst))
        positions = np.arange(len(dst))
        last_occurrence[dst] = positions
        frontier = dst[last_occurrence[dst] == positions]
        hops[frontier] = len(levels)
    tiled_weights = np.tile(weights, len(sources)) if weights is not None else None
    for src, dst in reversed(levels[1:] if tiled_weights is not None else []):
        np.add.at(
            dependency,
            src,
            path_counts[src]
            / path_counts[dst]
            * (tiled_weights[dst] + dependency[dst]),
        )
    return hops.reshape(-1, n), dependency.reshape(-1, n)


def _trim_acyclic_vertices(edges: pa.Table) -> pa.Table:
    """Iteratively remove vertices with zero in- or out-degree, which cannot lie on a cycle.

    Stops once an iteration removes less than 10% of the remaining edges.
    """
    ids, src, dst = _reindex_vertices(edges)
    remaining, n_before = np.arange(len(edges)), np.inf
    while 0 < len(remaining) <= 0.9 * n_before:
        has_outgoing, has_incoming = (
            np.bincount(endpoints[remaining], minlength=len(ids)) > 0
            for endpoints in (src, dst)
        )
        remaining, n_before = remaining[
            has_incoming[src[remaining]] & has_outgoing[dst[remaining]]
        ], len(remaining)
    return edges.take(remaining)


def _dfs_postorder(
    root: int, neighbors: list[list[int]], visited: list[bool]
) -> Iterator[int]:
    if visited[root]:
        return
    visited[root] = True
    stack = [(root, iter(neighbors[root]))]
    while stack:
        for vertex in stack[-1][1]:
            if not visited[vertex]:
                visited[vertex] = True
                stack.append((vertex, iter(neighbors[vertex])))
                break
        else:
            yield stack.pop()[0]


def _reindex_vertices(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids, and each edge's source and destination as indices into them."""
    ids, indices = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    return ids.astype(np.int64), indices[: len(edges)], indices[len(edges) :]


def _to_csr(src: np.ndarray, dst: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return CSR arrays `(offsets, targets)`, where vertex v's neighbours are `targets[offsets[v]:offsets[v + 1]]`."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(src, minlength=n))])
    return offsets, dst[np.lexsort((dst, src))]


def _to_adjacency_lists(src: np.ndarray, dst: np.ndarray, n: int) -> list[list[int]]:
    offsets, targets = (array.tolist() for array in _to_csr(src, dst, n))
    return [targets[offsets[vertex] : offsets[vertex + 1]] for vertex in range(n)]
