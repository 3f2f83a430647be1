"""Elastic-net solver that works from means and covariances, the sufficient statistics for squared-error loss."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallygraph.session import register_module_by_value

register_module_by_value(__name__)

_MAX_SWEEPS = 20_000
_TOLERANCE = 1e-11


class Solutions(NamedTuple):
    """Solver results, with one entry per problem. Coefficients are on the original feature scale."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    mean_square_errors: np.ndarray
    objectives: np.ndarray


def solve_elastic_nets(
    means: np.ndarray, covariances: np.ndarray, strength: float, l1_share: float
) -> Solutions:
    """Solve a batch of elastic-net problems by coordinate descent (Friedman, Hastie and Tibshirani 2010).

    The first axis indexes the problems; the remaining axes hold the features followed by the label.
    Raises `ArithmeticError` if any problem fails to converge.
    """
    stddevs = np.sqrt(np.einsum("gii->gi", covariances))
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    gram = covariances[:, :-1, :-1] * scale[:, :-1, None] * scale[:, None, :-1]
    label_cov = covariances[:, :-1, -1] * scale[:, :-1]
    l1 = strength * l1_share
    l2 = strength * (1 - l1_share) * scale[:, -1]

    weights = np.zeros_like(label_cov)
    active = np.arange(len(label_cov))
    for _ in range(_MAX_SWEEPS):
        active_weights = weights[active]
        active_gram = gram[active]
        for feature in range(active_weights.shape[1]):
            active_weights[:, feature] = 0
            residual_cov = label_cov[active, feature] - (
                active_gram[:, feature] * active_weights
            ).sum(axis=1)
            active_weights[:, feature] = (
                np.sign(residual_cov)
                * np.maximum(np.abs(residual_cov) - l1, 0)
                / (1 + l2[active])
                + 0.0
            )
        not_converged = (
            np.abs(active_weights - weights[active]).max(axis=1)
            > _TOLERANCE * stddevs[active, -1]
        )
        weights[active] = active_weights
        active = active[not_converged]
        if not len(active):
            break
    else:
        raise ArithmeticError(
            f"{len(active)} elastic nets had not converged after {_MAX_SWEEPS} sweeps."
        )

    explained_variance = 2 * (label_cov * weights).sum(axis=1) - np.einsum(
        "gi,gij,gj->g", weights, gram, weights
    )
    mse = np.maximum(covariances[:, -1, -1] - explained_variance, 0)
    objectives = (
        mse / 2 + l1 * np.abs(weights).sum(axis=1) + l2 / 2 * (weights**2).sum(axis=1)
    )
    coefficients = weights * scale[:, :-1]
    return Solutions(
        coefficients,
        means[:, -1] - (coefficients * means[:, :-1]).sum(axis=1),
        mse,
        objectives,
    )
