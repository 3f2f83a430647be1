"""Gradient-boosted trees for a single bounded-size batch, trained and applied within one Spark task.

MLlib runs a Spark job for every level of every tree, which is too slow for a stream that needs a model
every few thousand messages. This module implements the same algorithm in NumPy: the first tree fits the
labels encoded as -1 and 1, and later trees fit the gradient of the logistic loss with shrinkage. Split
finding is histogram-based.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygraph.learning.binning import even_edges
from tallygraph.session import register_module_by_value

register_module_by_value(__name__)

# Stores each feature's categories or bin edges, and each tree's splits (in level order) and leaf values.
MODEL_TYPE = (
    "struct<categories: array<array<string>>, edges: array<array<double>>,"
    " split_features: array<array<int>>, goes_left: binary, leaf_values: array<array<double>>>"
)


def fit_trees(
    features: pa.Table,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    bins: int,
    even_bins: bool = False,
) -> dict:
    """Fit a model on 0/1 labels and return it as a `MODEL_TYPE` dict. String columns are unordered categoricals.

    If `even_bins` is set, numeric features use the same binning as `gbt_fit`.
    """
    compute_edges = _equal_width_bin_edges if even_bins else _quantile_bin_edges
    is_categorical = np.array(
        [
            pa.types.is_string(dtype) or pa.types.is_large_string(dtype)
            for dtype in features.schema.types
        ]
    )
    model = {
        "categories": [
            _categories_by_frequency(values) if categorical else None
            for values, categorical in zip(features, is_categorical)
        ],
        "edges": [
            None if categorical else compute_edges(values.to_numpy(), bins)
            for values, categorical in zip(features, is_categorical)
        ],
    }
    binned = _bin_features(features, model)
    signed_labels = 2.0 * labels - 1
    margin, trees = np.zeros(len(signed_labels)), []
    for index in range(n_trees):
        target = (
            signed_labels
            if index == 0
            else 4 * signed_labels / (1 + np.exp(2 * signed_labels * margin))
        )
        split_features, goes_left, leaf = _grow_tree(
            binned, target, is_categorical, depth, _count_bins(model)
        )
        means = np.bincount(leaf, target, 2**depth) / np.maximum(
            np.bincount(leaf, minlength=2**depth), 1
        )
        values = means if index == 0 else learning_rate * means
        margin += values[leaf]
        trees.append((split_features.tolist(), goes_left, values.tolist()))
    split_features, goes_left, leaf_values = zip(*trees)
    packed = np.packbits(np.array(goes_left)).tobytes()
    return {
        **model,
        "split_features": list(split_features),
        "goes_left": packed,
        "leaf_values": list(leaf_values),
    }


def predict_probabilities(model: dict, features: pa.Table) -> np.ndarray:
    """Return the probability of class 1 for each row."""
    binned = _bin_features(features, model)
    rows = np.arange(len(features))
    split_features = np.array(model["split_features"])
    shape = (*split_features.shape, _count_bins(model))
    goes_left = np.unpackbits(
        np.frombuffer(model["goes_left"], np.uint8), count=int(np.prod(shape))
    ).reshape(shape)
    n_splits, margin = shape[1], np.zeros(len(rows))
    for tree, leaf_values in enumerate(np.array(model["leaf_values"])):
        node = np.zeros(len(rows), np.int64)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 2
                - goes_left[tree, node, binned[rows, split_features[tree, node]]]
            )
        margin += leaf_values[node - n_splits]
    return 1 / (1 + np.exp(-2 * margin))


def _grow_tree(
    binned: np.ndarray,
    target: np.ndarray,
    is_categorical: np.ndarray,
    depth: int,
    n_bins: int,
):
    """Grow a regression tree to full depth. A node with no split gain sends all its rows to the left child."""
    rows = np.arange(len(binned))
    n_features = binned.shape[1]
    flat_bins = binned + n_bins * np.arange(n_features)
    weights = np.repeat(target, n_features)
    node = np.zeros(len(rows), np.int64)
    split_features = []
    goes_left = []
    for level in range(depth):
        shape = (2**level, n_features, n_bins)
        nodes = np.arange(2**level)
        histogram_indices = (flat_bins + (node * n_features * n_bins)[:, None]).ravel()
        counts = np.bincount(histogram_indices, minlength=np.prod(shape)).reshape(shape)
        sums = np.bincount(histogram_indices, weights, np.prod(shape)).reshape(shape)
        # For unordered categoricals, the optimal split is a threshold on the categories sorted by mean target.
        means = np.where(counts > 0, sums / np.maximum(counts, 1), np.inf)
        order = np.argsort(
            np.where(is_categorical[:, None], means, np.arange(n_bins)),
            axis=2,
            kind="stable",
        )
        n_left, sum_left = (
            np.take_along_axis(histogram, order, 2).cumsum(2)
            for histogram in (counts, sums)
        )
        n_right = n_left[..., -1:] - n_left
        sum_right = sum_left[..., -1:] - sum_left
        mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(
            n_right, 1
        )
        gain = (mean_diff**2 * n_left * n_right).reshape(len(nodes), -1)
        best_feature, best_threshold = np.divmod(gain.argmax(1), n_bins)
        left_mask = (
            np.argsort(order[nodes, best_feature], axis=1) <= best_threshold[:, None]
        ) | (gain.max(1) < 1e-18)[:, None]
        node = 2 * node + ~left_mask[node, binned[rows, best_feature[node]]]
        split_features.append(best_feature)
        goes_left.append(left_mask)
    return np.concatenate(split_features), np.concatenate(goes_left), node


def _categories_by_frequency(values: pa.ChunkedArray) -> list[str]:
    value_counts = sorted(
        pc.value_counts(values).to_pylist(),
        key=lambda entry: (-entry["counts"], entry["values"]),
    )
    return [entry["values"] for entry in value_counts]


def _quantile_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Return bin upper bounds. Half are quantiles of the distinct values, so one frequent value can't collapse all bins."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        quantile_levels = np.arange(1, bins) / bins
        distinct = np.union1d(
            *[
                np.quantile(sample, quantile_levels, method="lower")
                for sample in (values, distinct)
            ]
        )
    return distinct.astype(float).tolist()


def _equal_width_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Return upper bounds just below the equal-width edges, since a value on an edge belongs to the next bin."""
    return np.nextafter(
        even_edges(values, np.ones(len(values)), bins), -np.inf
    ).tolist()


def _bin_features(features: pa.Table, model: dict) -> np.ndarray:
    """Map each value to its bin index. Unseen categories get the index after the last known category."""
    columns = [
        (
            np.searchsorted(edges, values.to_numpy())
            if categories is None
            else pc.index_in(values, pa.array(categories, values.type))
            .fill_null(len(categories))
            .to_numpy()
        )
        for values, categories, edges in zip(
            features, model["categories"], model["edges"]
        )
    ]
    return np.stack(columns, axis=1).astype(np.int64)


def _count_bins(model: dict) -> int:
    return 1 + max(
        len(values)
        for values in (*model["categories"], *model["edges"])
        if values is not None
    )
