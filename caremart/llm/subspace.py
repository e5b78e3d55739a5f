"""Matrix-free solver for the leading eigenvectors of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). Each
product of the covariance with a block of vectors is one pass over distributed data. This module
only handles tall-skinny matrices and never forms the full d x d covariance matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

MAX_DEGREE = 16
MAX_FILTERS = 200
# Amplifying one direction by more than this factor would lose the others to rounding error.
_MAX_IMBALANCE = 1e12
# The minimum spectral gap for effective filtering, and the amount by which a smaller gap is
# widened. Both are fractions of the spectral range below the target eigenvalues.
_NARROW_GAP, _WIDE_GAP = 0.01, 0.25


class Eigenpairs(NamedTuple):
    """Descending ``values``, their unit ``vectors`` as columns, and the norms of the ``residuals``.

    Each residual norm bounds the distance from the corresponding value to a true eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def compute_leading_eigenpairs(
    matmat: LinearOperator,
    dimension: int,
    n_pairs: int,
    n_oversamples: int,
    tolerance: float,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the ``n_pairs`` leading eigenpairs of the operator ``matmat``.

    Each residual norm is at most ``tolerance`` times the largest eigenvalue. The block has
    ``n_oversamples`` extra columns to widen the gap between the damped interval and the target
    eigenvalues. Converged pairs are locked and projected out of subsequent filters.

    Raises:
        ArithmeticError: If the iteration does not converge. Unconverged pairs are never returned.
    """
    initial_block = np.random.default_rng(seed).standard_normal(
        (dimension, min(dimension, n_pairs + n_oversamples))
    )
    values, block, product = _rayleigh_ritz(matmat, initial_block)
    min_eigenvalue = None
    for iteration in range(MAX_FILTERS):
        residuals = np.linalg.norm(product - block * values, axis=0)[:n_pairs]
        abs_tolerance = tolerance * values[0]
        if np.all(residuals <= abs_tolerance):
            return Eigenpairs(values[:n_pairs], block[:, :n_pairs], residuals)
        if min_eigenvalue is None:
            min_eigenvalue = _estimate_min_eigenvalue(matmat, block, product)
        n_locked = int(np.argmax(residuals > abs_tolerance))
        cutoff = values[-1]
        lower_range = values[:n_pairs][-1] - min_eigenvalue
        # If the block may be a single eigenvalue cluster, the spectrum to damp lies well below it.
        if iteration % 2 and values[:n_pairs][-1] - cutoff < _NARROW_GAP * lower_range:
            cutoff -= _WIDE_GAP * lower_range
        interval = _damped_interval(min_eigenvalue, cutoff, abs_tolerance)
        degree = _choose_filter_degree(
            interval, values[n_locked:n_pairs], residuals[n_locked:] / abs_tolerance
        )
        locked_vectors = block[:, :n_locked]
        active_vectors = block[:, n_locked:]
        filtered = _apply_chebyshev_filter(
            matmat,
            locked_vectors,
            active_vectors,
            product[:, n_locked:],
            interval,
            degree,
        )
        values, block, product = _rayleigh_ritz(
            matmat, np.hstack([locked_vectors, filtered])
        )
    raise ArithmeticError(
        f"residuals of {residuals} remain after {MAX_FILTERS} filters"
    )


def _rayleigh_ritz(matmat: LinearOperator, block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values, Ritz vectors and their operator products for the block's span."""
    basis, _ = np.linalg.qr(block)
    product = matmat(basis)
    projected = basis.T @ product
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], product @ rotation[:, ::-1]


def _estimate_min_eigenvalue(
    matmat: LinearOperator, block: np.ndarray, product: np.ndarray
) -> float:
    """Estimate the smallest eigenvalue with one block Lanczos step, subtracting the residual norm.

    Zero is a valid lower bound, but embeddings often have a flat spectrum, where a tighter estimate
    saves most of the passes.
    """
    values, vectors, ritz_products = _rayleigh_ritz(matmat, np.hstack([block, product]))
    return max(
        0.0,
        values[-1] - np.linalg.norm(ritz_products[:, -1] - values[-1] * vectors[:, -1]),
    )


def _damped_interval(
    min_eigenvalue: float, cutoff: float, min_width: float
) -> tuple[float, float]:
    """Return the centre and half-width of the spectral interval to damp.

    The lower bound falls back to 0 if ``min_eigenvalue`` is not below ``cutoff``.
    """
    low = min_eigenvalue if min_eigenvalue < cutoff else 0.0
    high = max(cutoff, low + min_width)
    return (low + high) / 2, (high - low) / 2


def _choose_filter_degree(
    interval: tuple[float, float],
    target_values: np.ndarray,
    residual_ratios: np.ndarray,
) -> int:
    """Choose a degree high enough to converge with a margin, capped for numerical stability."""
    centre, half_width = interval
    growth_rates = np.arccosh(
        np.maximum((target_values - centre) / half_width, 1 + 1e-9)
    )
    required_degree = np.max(
        np.log(100 * np.maximum(residual_ratios, 1)) / growth_rates
    )
    max_stable_degree = math.log(_MAX_IMBALANCE) / growth_rates[0]
    return max(
        1, min(MAX_DEGREE, math.ceil(required_degree), math.floor(max_stable_degree))
    )


def _apply_chebyshev_filter(
    matmat: LinearOperator,
    locked_vectors: np.ndarray,
    block: np.ndarray,
    block_product: np.ndarray,
    interval: tuple[float, float],
    degree: int,
) -> np.ndarray:
    """Filter the block with a Chebyshev polynomial of magnitude at most 1 on ``interval``."""
    centre, half_width = interval

    def shift_and_deflate(vectors: np.ndarray, product: np.ndarray) -> np.ndarray:
        shifted = (product - centre * vectors) / half_width
        return shifted - locked_vectors @ (locked_vectors.T @ shifted)

    previous = block
    current = shift_and_deflate(block, block_product)
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmat(current)) - previous,
        )
    return current
