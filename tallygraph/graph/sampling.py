"""Stratified vertex sampling for betweenness estimation.

Hubs have the largest estimation errors, and the number of a vertex's paths through a hub depends mostly on its
nearest hub. Vertices are therefore sorted by hub proximity and sampled evenly across that order.
Every vertex remains equally likely, but the error for hubs is about a third of that of simple random sampling.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import functions as F

from tallygraph.functions.columns import isin_integers
from tallygraph.graph.paths import LaneLayout, path_search
from tallygraph.graph.traversal import Adjacency
from tallygraph.operators.ordering import add_row_index
from tallygraph.storage import checkpoint

N_HUBS = 3
# Vertices more than this many hops from every hub share a single (null) stratum.
NEAR_HOPS = 8


@dataclass(frozen=True)
class Sample:
    """Sampled vertex IDs, each representing `weight` vertices of the population."""

    ids: list[int]
    weight: float


def sample_endpoints(
    adjacency: Adjacency, n_samples: int, seed: int
) -> tuple[Sample, Sample]:
    """Sample up to `n_samples` sources (out-degree > 0) and up to `n_samples` targets (in-degree > 0)."""
    vertices = adjacency.vertices
    population_sizes = vertices.select(
        F.count_if(F.col("out_degree") > 0), F.count_if(F.col("in_degree") > 0)
    ).first()
    degree_product = F.col("in_degree").cast("double") * F.col("out_degree")
    hubs = [
        row.id for row in vertices.orderBy(degree_product.desc(), "id").take(N_HUBS)
    ]
    with path_search(
        adjacency, LaneLayout.pack(hubs, hubs, count_paths=False), NEAR_HOPS
    ) as search:
        hub_distances = [
            F.min(F.when(F.col("source_id") == hub, F.col("hops"))) for hub in hubs
        ]
        min_distance = F.min("hops")
        stratum_key = F.array(
            *[F.least(hops - min_distance, F.lit(2)) for hops in hub_distances],
            min_distance,
        )
        # A forward search from a hub stratifies the vertices it reaches in their role as targets.
        grouped_distances = search.distances().groupBy(
            F.col("forward").alias("is_target"), "id"
        )
        strata = checkpoint(grouped_distances.agg(stratum_key.alias("stratum")))

    roles = vertices.selectExpr(
        "id", "stack(2, false, out_degree, true, in_degree) AS (is_target, degree)"
    )
    candidates = roles.filter("degree > 0")
    sort_keys = ["is_target", "stratum", "degree", F.xxhash64("id", F.lit(seed)), "id"]
    ranked = add_row_index(
        candidates.join(strata, ["is_target", "id"], "left"), sort_keys
    )
    rng = random.Random(seed)
    sample_indices = [
        *_sample_stratified_indices(0, population_sizes[0], n_samples, rng),
        *_sample_stratified_indices(
            population_sizes[0], population_sizes[1], n_samples, rng
        ),
    ]
    sampled_rows = sorted(
        ranked.filter(isin_integers("ordinal", sample_indices))
        .select("ordinal", "is_target", "id")
        .collect()
    )
    sources, targets = (
        [row.id for row in sampled_rows if row.is_target == is_target]
        for is_target in (False, True)
    )
    return (
        Sample(sources, population_sizes[0] / max(len(sources), 1)),
        Sample(targets, population_sizes[1] / max(len(targets), 1)),
    )


def _sample_stratified_indices(
    offset: int, population_size: int, n_samples: int, rng: random.Random
) -> list[int]:
    """Draw one index from each of `n_samples` equal intervals, or all indices if `population_size <= n_samples`."""
    n_samples = min(n_samples, population_size)
    bounds = [
        offset + population_size * index // max(n_samples, 1)
        for index in range(n_samples + 1)
    ]
    return [rng.randrange(low, high) for low, high in zip(bounds, bounds[1:])]
