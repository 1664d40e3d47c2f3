"""Batched operations on lag polynomials and small matrices.

Arrays have the time or lag axis first and the batch axis last, so operations use contiguous memory.
A lag polynomial ``1 - a1*L - a2*L^2 ...`` is stored as its zero-padded coefficients ``a``.
Padding only ever adds exact zeros, so each result is independent of the rest of the batch.
Only basic arithmetic is used, so values may be complex, long double or decimal.
"""

from decimal import Decimal

import numpy as np


def zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Return zeros, using ``Decimal`` for object arrays so that division preserves the type."""
    return (
        np.full(shape, Decimal(), object) if dtype == object else np.zeros(shape, dtype)
    )


def pad_or_truncate(series: np.ndarray, length: int) -> np.ndarray:
    """Return a copy of ``series``, zero-padded or truncated to ``length`` along the first axis."""
    result = np.empty((length, *series.shape[1:]), series.dtype)
    result[: len(series)] = series[:length]
    result[len(series) :] = zeros((), series.dtype)
    return result


def from_partials(partials: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations in (-1, 1) to a stationary polynomial (Monahan, 1984)."""
    terms = partials.copy()
    for lag in range(1, len(terms)):
        step_up(terms, lag)
    return terms


def to_partials(terms: np.ndarray) -> np.ndarray:
    """Invert :func:`from_partials`; all results lie in (-1, 1) if and only if stationary."""
    partials = terms.copy()
    for lag in range(len(terms) - 1, 0, -1):
        step_down(partials, lag)
    return partials


def step_up(terms: np.ndarray, lag: int) -> None:
    """Apply one Levinson-Durbin step in place, with partial autocorrelation ``terms[lag]``."""
    terms[:lag] -= terms[lag] * terms[:lag][::-1]


def step_down(terms: np.ndarray, lag: int) -> None:
    """Invert :func:`step_up`."""
    terms[:lag] += terms[lag] * terms[:lag][::-1]
    terms[:lag] *= 1 / (1 - terms[lag] ** 2)


def variance(terms: np.ndarray) -> np.ndarray:
    """Return the variance of the AR process with these terms and unit innovation variance."""
    return 1 / np.prod(np.maximum(1 - to_partials(terms) ** 2, 0), axis=0)


def to_lag_polynomial(terms: np.ndarray) -> np.ndarray:
    """Return the full coefficient sequence ``1, -a1, -a2 ...``."""
    return np.concatenate([zeros((1, *terms.shape[1:]), terms.dtype) + 1, -terms])


def multiply(
    nonseasonal: np.ndarray, seasonal: np.ndarray, season: np.ndarray, n_lags: int
) -> np.ndarray:
    """Multiply a polynomial in L by one in L^season; the product has at most ``n_lags`` lags."""
    product = pad_or_truncate(nonseasonal, n_lags + len(nonseasonal) + 1)
    nonseasonal_poly = to_lag_polynomial(nonseasonal)
    for power, term in enumerate(seasonal, start=1):
        lag_idx = (
            np.minimum(power * season - 1, n_lags)
            + np.arange(len(nonseasonal_poly))[:, None]
        )
        product[lag_idx, np.arange(len(season))] += term * nonseasonal_poly
    return product[:n_lags]


def apply(
    terms: np.ndarray, data: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Apply a lag polynomial to ``data``, with zero initial conditions."""
    result = np.empty(data.shape, data.dtype) if out is None else out
    acc = data
    for lag, term in enumerate(terms[: len(data) - 1], start=1):
        if term.any():
            result[:lag] = acc[:lag]
            np.subtract(acc[lag:], term * data[:-lag], out=result[lag:])
            acc = result
    result[...] = acc
    return result


def apply_inverse(terms: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Invert :func:`apply`."""
    result = pad_or_truncate(data.reshape(len(data), -1), len(data) + len(terms))
    if terms.any():
        terms = np.concatenate([terms] * (result.shape[1] // terms.shape[1]), axis=1)
        for t, previous in enumerate(result[: len(data) - 1], start=1):
            window = result[t : t + len(terms)]
            window += terms * previous
    return result[: len(data)].reshape(data.shape)


def impulse_response(terms: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` terms of the polynomial's inverse (its impulse response)."""
    return apply_inverse(terms, pad_or_truncate(to_lag_polynomial(terms)[:1], length))


def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products along the first axis, summed in order if there are at least two."""
    return np.einsum("t...,t...->...", left, right)


def lagged_dots(left: np.ndarray, right: np.ndarray, n_lags: int) -> np.ndarray:
    """Compute the inner products of ``left`` with ``right`` lagged by 1 to ``n_lags``."""
    dots = [dot(left[lag:], right[:-lag]) for lag in range(1, n_lags + 1)]
    return np.reshape(dots, (n_lags, *left.shape[1:]))


def batch_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two batches of matrices."""
    if not len(right):
        return zeros((len(left), *right.shape[1:]), np.result_type(left, right))
    result = np.multiply(left[:, :1], right[0], order="C")
    for k in range(1, len(right)):
        result += left[:, k, None] * right[k]
    return result


def solve(matrix: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return solutions and pivots by Gauss-Jordan elimination; padding does not affect rounding."""
    augmented = np.ascontiguousarray(np.concatenate([matrix, rhs], axis=1))
    for k in range(len(augmented)):
        magnitudes = np.abs(augmented[k:, k])
        if len(swap_idx := np.flatnonzero(magnitudes[0] != magnitudes.max(axis=0))):
            pivot_idx = k + magnitudes[:, swap_idx].argmax(axis=0)
            augmented[k, :, swap_idx], augmented[pivot_idx, :, swap_idx] = (
                augmented[pivot_idx, :, swap_idx],
                augmented[k, :, swap_idx],
            )
        row = augmented[k, k + 1 :] / augmented[k, k]
        augmented[:, k + 1 :] -= augmented[:, k, None] * row
        augmented[k, k + 1 :] = row
    return augmented[:, len(augmented) :], augmented[np.diag_indices(len(augmented))]
