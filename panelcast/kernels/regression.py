"""Ordinary least squares for the unit-root tests."""

from collections import defaultdict

import numpy as np

_COLLINEARITY_TOLERANCE = 1e-10
_PERFECT_FIT_TOLERANCE = 1e-18


def first_slope_tests(tables: list[np.ndarray]) -> np.ndarray:
    """Return the first regressor's t-statistic and the residual sum of squares for each table.

    A table's first row is the response and the others are regressors. Both results are NaN if the
    regressors are collinear, there are no residual degrees of freedom, or the fit is perfect.
    """
    indices_by_shape = defaultdict(list)
    for index, table in enumerate(tables):
        indices_by_shape[table.shape].append(index)
    results = np.full((len(tables), 2), np.nan)
    for (n_rows, n_obs), indices in indices_by_shape.items():
        dof = n_obs - (n_rows - 1)
        if dof > 0:
            with np.errstate(all="ignore"):
                results[indices] = _solve_least_squares(
                    np.array([tables[index] for index in indices]), dof
                )
    return results


def _solve_least_squares(tables: np.ndarray, dof: int) -> np.ndarray:
    response, design = tables[:, 0], tables[:, 1:]
    norms = np.linalg.norm(design, axis=2, keepdims=True)
    u, singular_values, vt = np.linalg.svd(
        design / np.where(norms, norms, 1), full_matrices=False
    )
    projection = np.einsum("bkn,bn->bk", vt, response)
    rss = np.sum((response - np.einsum("bkn,bk->bn", vt, projection)) ** 2, axis=1)
    weights = u[:, 0] / singular_values
    standard_error = np.sqrt(np.sum(weights**2, axis=1) * rss / dof)
    t_stat = np.sum(weights * projection, axis=1) / standard_error
    is_valid = (singular_values[:, -1] > _COLLINEARITY_TOLERANCE) & (
        rss > _PERFECT_FIT_TOLERANCE * np.sum(response**2, axis=1)
    )
    return np.where(is_valid[:, None], np.column_stack([t_stat, rss]), np.nan)
