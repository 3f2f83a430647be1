"""Find near-duplicate embeddings with a pivot-permutation index (Chávez et al., 2008; Téllez et al., 2011).

Each vector's descriptor lists its nearest pivots in order, and the vector is added to the inverted lists of the leading
ones. A bit signature summarizes the rest of the permutation: one bit per pair of random reference points records which
is closer. Two vectors in a list are candidates if they share enough pivots and their signatures are nearly identical.
The lists store only descriptors; full vectors are joined in only where they have a candidate. Candidates are linked if
their double-precision cosine similarity meets the threshold, so there are no false positives, and `measure_recall`
estimates how many links are missed. Tasks never emit candidate pairs, identical vectors are deduplicated by a 128-bit
digest, and long lists are split into tiles.

Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Neither are vectors of
different dimensions. Each row counts as a separate vector, even with duplicate rows or ids; a null id is the component
id only if the component has no other id. Empty input produces empty output, and other columns are never read.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.llm.arrays import from_byte_buffer, expand, to_byte_buffer
from tallygraph.llm.components import find_component_roots, compute_spanning_links
from tallygraph.llm.sampling import take_bounded_sample
from tallygraph.llm.tasks import lists, records, broadcast_with_code, with_struct_fields
from tallygraph.operators.joins import checkpoint_and_check_size, lookup_join
from tallygraph.storage import stage

TILE_ROWS = 1024

_BLOCK_ROWS = 256
_TILE_KEYS = ("pivot", "length", "low", "high")


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. `max_components` caps the vector components in the pivot sample, and so the broadcast size.

    Signatures have `order_words` * 64 bits. Filtering on them misses a fraction of about `order_misses` of the links
    at the similarity threshold.
    """

    nearest: int = 8
    min_shared: int = 2
    max_components: int = 1 << 21
    order_words: int = 2
    order_misses: float = 0.0005

    def max_swaps(self, threshold: float) -> int:
        """Return the maximum Hamming distance between signatures. Each bit differs with probability angle / pi."""
        n_bits = 64 * self.order_words
        flip_prob = math.acos(min(max(threshold, -1), 1)) / math.pi
        pmf = (
            math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
            for n in range(n_bits)
        )
        return sum(cdf < 1 - self.order_misses for cdf in itertools.accumulate(pmf))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: PivotIndex = PivotIndex(),
    key: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Return each row's `key`, `n_links`, `component_id` (the smallest key in its component) and `kept` flag.

    Heavily duplicated vectors and large components cause skew, so the joins distribute their rows across tasks.
    """
    rows = vectors.select(
        column(key).alias("id"),
        _valid_vector_or_null(column(embedding_col)).alias("vector"),
    )
    digest = F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), "vector")), 16, "0")
                for seed in (1, 2)
            )
        )
    )
    valid_rows = rows.filter("vector IS NOT NULL").withColumn("digest", digest)
    pivots = choose_pivots(valid_rows, threshold, index)
    n_nearest = min(index.nearest, len(pivots))
    nodes = _build_vector_descriptors(valid_rows, pivots, n_nearest, index.order_words)
    prefilter = _CandidateFilter(
        n_nearest // 2 + 1, min(index.min_shared, n_nearest), index.max_swaps(threshold)
    )
    links = stage(_search(nodes, valid_rows, prefilter, threshold), "vector-links")

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = nodes.join(degrees, "node", "left").join(
        find_component_roots(links.filter("parent < node")), "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    linked = linked.select(
        "digest",
        "first",
        n_links.alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    linked = stage(linked.filter("n_links > 0"), "linked")
    component_ids, is_small = checkpoint_and_check_size(
        linked.groupBy("root").agg(F.min("first").alias("leader"))
    )
    join_keys = F.xxhash64("digest").alias("digest_hash"), "digest"
    components = lookup_join(linked, component_ids, "root", "inner", is_small).select(
        *join_keys, "n_links", "leader"
    )
    components, is_small = checkpoint_and_check_size(components)

    row_digests = stage(valid_rows.select("id", *join_keys), "vector-digests")
    labeled = lookup_join(
        row_digests, components, "digest_hash", "left", is_small, also=["digest"]
    )
    component_id = (
        F.when(F.isnull("n_links"), F.col("id"))
        .otherwise(F.col("leader"))
        .alias("leader")
    )
    labeled = labeled.select("id", "n_links", component_id).fillna(0, ["n_links"])
    labeled = labeled.union(rows.filter("vector IS NULL").select("id", F.lit(0), "id"))
    is_kept = F.col("id").eqNullSafe(F.col("leader"))
    return labeled.select(
        F.col("id").alias(key),
        "n_links",
        F.col("leader").alias("component_id"),
        is_kept.alias("kept"),
    )


def choose_pivots(rows: DataFrame, threshold: float, index: PivotIndex) -> np.ndarray:
    """Select well-separated unit vectors as pivots from a bounded sample, falling back to random vectors.

    Multiple pivots inside a dense cluster would split its members at random. Keeping pivots ten times as far apart as
    linked vectors, in cosine distance, makes recall roughly independent of the data. About 8 * sqrt(n) pivots balance
    the cost of computing descriptors against that of searching the inverted lists.
    """
    length_counts = rows.groupBy(F.size("vector").alias("length")).count()
    length, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    n_pivots = max(
        1,
        min(
            math.ceil(index.nearest * math.sqrt(n_rows)), index.max_components // length
        ),
    )
    modal_length_rows = rows.select("id", "vector").filter(F.size("vector") == length)
    sample = take_bounded_sample(modal_length_rows, n_rows, n_pivots, "id").toArrow()[
        "vector"
    ]
    candidates = np.vstack(
        [
            to_normalized_matrix(sample.combine_chunks(), length),
            _random_unit_vectors(0, n_pivots, length),
        ]
    )

    pivots = np.zeros((0, length), np.float32)
    max_cosine = 1 - 10 * (1 - threshold)
    for start in range(0, len(candidates), _BLOCK_ROWS):
        block = candidates[start : start + _BLOCK_ROWS].astype(np.float32)
        eligible = ~(block @ pivots.T > max_cosine).any(axis=1)
        too_close = block @ block.T > max_cosine
        for row in range(len(block)):
            eligible[row] &= not too_close[row, :row][eligible[:row]].any()
        pivots = np.vstack([pivots, block[eligible]])
        if len(pivots) >= n_pivots:
            break
    return pivots[:n_pivots]


def nearest_pivots(vectors: pa.ListArray, pivots: np.ndarray, n: int) -> pa.ListArray:
    """Return the indices of each vector's `n` nearest pivots, nearest first."""
    cosines = (
        to_normalized_matrix(vectors, pivots.shape[1]).astype(np.float32) @ pivots.T
    )
    nearest = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
    order = np.argsort(
        -np.take_along_axis(cosines, nearest, axis=1), axis=1, kind="stable"
    )
    return lists(
        np.arange(len(vectors) + 1) * n,
        np.take_along_axis(nearest, order, axis=1).ravel().astype(np.int32),
    )


def compute_bit_signatures(vectors: pa.ListArray, ref_pairs: np.ndarray) -> pa.Array:
    """Return each vector's signature. Bit i is set if it is closer to `ref_pairs[0][i]` than to `ref_pairs[1][i]`."""
    bits = np.packbits(
        to_normalized_matrix(vectors, ref_pairs.shape[2])
        @ (ref_pairs[0] - ref_pairs[1]).T
        > 0,
        axis=1,
    )
    return from_byte_buffer(bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1])


def to_normalized_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncated or zero-padded to `length` and L2-normalized."""
    starts = vectors.offsets.to_numpy()[:-1].astype(np.int64)
    row, position = expand(
        starts, starts + np.minimum(vectors.value_lengths().to_numpy(), length)
    )
    matrix = np.zeros((len(vectors), length))
    matrix[row, position - starts[row]] = vectors.values.to_numpy(zero_copy_only=False)[
        position
    ]
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = 0.95,
    n_queries: int = 1000,
    key: str = "vec_id",
    embedding_col: str = "embedding",
) -> float:
    """Estimate the link recall of `result` by comparing a sample of query vectors with all vectors by brute force.

    Keys must be unique. Returns 1.0 if the sample has no true links.
    """
    rows = vectors.select(
        column(key).alias("id"),
        _valid_vector_or_null(column(embedding_col)).alias("vector"),
    ).dropna()
    rows_with_counts = rows.join(
        result.select(column(key).alias("id"), "n_links"), "id"
    )
    queries = take_bounded_sample(
        rows_with_counts, rows.count(), n_queries, "id"
    ).toArrow()
    lengths = pc.list_value_length(queries["vector"]).to_numpy()
    by_length = {
        n: to_normalized_matrix(
            queries["vector"].filter(lengths == n).combine_chunks(), n
        )
        for n in set(lengths)
    }
    broadcast_queries = broadcast_with_code(vectors.sparkSession, by_length)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, matrix in broadcast_queries.value.items():
                candidates = batch["vector"].filter(
                    batch["vector"].value_lengths().to_numpy() == length
                )
                yield pa.record_batch(
                    {
                        "n": [
                            np.count_nonzero(
                                to_normalized_matrix(candidates, length) @ matrix.T
                                >= threshold
                            )
                        ]
                    }
                )

    n_true_links = (
        rows.mapInArrow(count_matches, "n bigint").select(F.sum("n")).first()[0] or 0
    ) - len(queries)
    return pc.sum(queries["n_links"]).as_py() / n_true_links if n_true_links else 1.0


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _random_unit_vectors(seed: int, *shape: int) -> np.ndarray:
    points = np.random.default_rng(seed).standard_normal(shape)
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def _search(
    nodes: DataFrame, rows: DataFrame, prefilter: _CandidateFilter, threshold: float
) -> DataFrame:
    """Find links per tile, returning each linked `node`, its partial `n_links` and a `parent` in its component."""
    tiled = _assign_tiles(
        nodes.select("node", "length", "pivots", "order"), prefilter.n_leading
    )
    candidates = tiled.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: prefilter.survivors(tile), tiled.schema.toNullable()
    )
    candidates = stage(candidates, "vector-candidates").join(
        nodes.select("node", "copies", "digest"), "node"
    )
    with_vectors = candidates.join(
        rows.select("digest", "vector").dropDuplicates(["digest"]), "digest"
    ).drop("digest")
    return with_vectors.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _verify_candidates(tile, prefilter, threshold),
        "node bigint, n_links bigint, parent bigint",
    )


def _build_vector_descriptors(
    rows: DataFrame, pivots: np.ndarray, nearest: int, order_words: int
) -> DataFrame:
    """Deduplicate vectors by `digest` and assign each a `node` id.

    Each row also has the `length`, nearest `pivots`, signature (`order`), row count (`copies`) and min id (`first`).
    """
    broadcast_refs = broadcast_with_code(
        rows.sparkSession,
        (pivots, _random_unit_vectors(1, 2, 64 * order_words, pivots.shape[1])),
    )

    def compute_descriptors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivot_matrix, ref_pairs = broadcast_refs.value
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch[start : start + _BLOCK_ROWS]
                yield records(
                    pivots=nearest_pivots(block, pivot_matrix, nearest),
                    order=compute_bit_signatures(block, ref_pairs),
                )

    descriptor = F.arrow_udf(compute_descriptors, "pivots array<int>, order binary")(
        "vector"
    )
    descriptors = with_struct_fields(rows, descriptor, "pivots", "order").withColumn(
        "length", F.size("vector")
    )
    agg_exprs = [F.first(name).alias(name) for name in ("length", "pivots", "order")]
    deduped = descriptors.groupBy("digest").agg(
        *agg_exprs, F.count("*").alias("copies"), F.min("id").alias("first")
    )
    return stage(
        deduped.withColumn("node", F.monotonically_increasing_id()), "described"
    )


def _assign_tiles(descriptors: DataFrame, n_leading: int) -> DataFrame:
    """Build the inverted lists, splitting long ones into slices with one tile per (`low`, `high`) slice pair."""
    postings = descriptors.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, n_leading))
    )
    # Safe to broadcast: at most one row per pivot.
    slice_counts = postings.groupBy("pivot").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("n_slices")
    )
    return (
        postings.join(F.broadcast(slice_counts), "pivot")
        .withColumn("slice", F.pmod(F.xxhash64("node"), F.col("n_slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("n_slices", "other")
    )


@dataclass(frozen=True)
class _CandidateFilter:
    """Selects the candidate pairs in a tile using only the vector descriptors."""

    n_leading: int
    min_shared: int
    max_swaps: int

    def survivors(self, tile: pa.Table) -> pa.Table:
        return tile.filter(
            np.bincount(np.concatenate(self.candidates(tile)), minlength=len(tile)) > 0
        )

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate row pairs between slices `low` and `high`.

        To avoid double counting, a pair is returned only for the lowest-numbered inverted list that contains both rows.
        """
        pivot, _, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
        left, right = (
            np.flatnonzero(tile["slice"].to_numpy() == slice_id)
            for slice_id in (low, high)
        )
        signatures = (
            to_byte_buffer(tile["order"].combine_chunks())[0]
            .view(np.uint64)
            .reshape(len(tile), -1)
        )
        distances = sum(
            np.bitwise_count(word[left, None] ^ word[right]).astype(np.uint16)
            for word in signatures.T
        )
        is_similar = distances <= self.max_swaps
        if low == high:
            is_similar = np.triu(is_similar, 1)
        row_mask = is_similar.any(axis=1)
        col_mask = is_similar.any(axis=0)
        left, right = left[row_mask], right[col_mask]

        # Store the right side's inverted lists as bitmaps; summing over a left row's pivots counts the shared pivots.
        pivot_ids, pivots = np.unique(
            pc.list_flatten(tile["pivots"]).to_numpy(), return_inverse=True
        )
        pivots, right_idx = (
            pivots.reshape(len(tile), -1),
            np.arange(len(right))[:, None],
        )
        leading = pivots[:, : self.n_leading]
        bitmaps, earlier_bitmaps = np.zeros((2, len(pivot_ids), len(right)), np.uint8)
        bitmaps[pivots[right], right_idx] = 1
        earlier_bitmaps[leading[right], right_idx] = pivot_ids[leading[right]] < pivot
        n_shared = sum(bitmaps[pivot_idx] for pivot_idx in pivots[left].T)
        n_earlier = sum(earlier_bitmaps[pivot_idx] for pivot_idx in leading[left].T)
        row, col = np.nonzero(
            is_similar[row_mask][:, col_mask]
            & (n_shared >= self.min_shared)
            & (n_earlier == 0)
        )
        return left[row], right[col]


def _verify_candidates(
    tile: pa.Table, prefilter: _CandidateFilter, threshold: float
) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = prefilter.candidates(tile)
    unit_vectors = to_normalized_matrix(
        tile["vector"].combine_chunks(), tile["length"][0].as_py()
    )
    is_match = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
    left, right = left[is_match], right[is_match]
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    children, roots = compute_spanning_links(left, right)
    parents = nodes.copy()
    parents[children] = nodes[roots]
    return pa.table(
        {"node": nodes, "n_links": n_links.astype(np.int64), "parent": parents}
    ).filter(n_links > 0)
