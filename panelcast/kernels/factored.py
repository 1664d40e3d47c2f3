"""Exact likelihood and gradient of a seasonal ARMA process, computed factor by factor.

The expanded polynomials have as many lags as the season has periods, so filtering with them costs
that much per period. Instead, the non-seasonal factor is inverted with zero initial conditions.
This yields the seasonal process, which is filtered across years, plus a transient from the few
presample values. Those are marginalised out with the Woodbury identity, so the cost is independent
of the season length.

The gradient is computed by reverse-mode differentiation of these steps. Only the small,
data-independent :class:`_CovarianceStructure` is differentiated in forward mode.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np

from panelcast.kernels import arma
from panelcast.kernels import polynomials as poly

_TINY = 1e-40


class _CovarianceStructure(NamedTuple):
    gains: np.ndarray
    """Per year, the seasonal filter's innovation variance, then its weights for later years."""
    yearly: np.ndarray
    """Autocovariances of the seasonal process, indexed by lag in years."""
    profiles: np.ndarray
    """Weights by which the non-seasonal AR factor spreads each autocovariance over a year."""
    prior: np.ndarray
    """Initial-state prior. With its columns Z, the covariance is the seasonal one + Z prior Z'."""


class FactoredCovariance:
    """Factored covariance of a batch of processes that share a season length.

    ``data`` is indexed by ``[time, column, batch]``, and ``length`` gives each series' length.

    Attributes:
        moments: Inner products of the data columns under the inverse covariance matrix.
        log_determinant: Log-determinant of the covariance matrix.
    """

    def __init__(self, process: arma.Process, data: np.ndarray, length: np.ndarray):
        (ar, ma, seasonal_ar, _), season = process.factors, int(process.season[0])
        self.is_seasonal = bool(process.orders[2:].any())
        self.process = process
        self.length = length
        self.years = -(-length.max() // season)
        self.structure = gains, yearly, profiles, prior = _build_structure(
            process, self.years
        )
        periods = self.years * season
        self.reach = max(len(ar), len(ma))
        n_initial = len(prior)

        self.data = poly.pad_or_truncate(data, periods)
        impulse = poly.pad_or_truncate(np.ones((1, 1, len(length))), periods)
        self.inverted = poly.apply_inverse(
            ma, np.hstack([impulse, poly.apply(ar, self.data)])
        )
        self.columns = np.empty((periods, n_initial + data.shape[1], len(length)))
        self.columns[: self.reach] = 0
        self.columns[:, n_initial:] = self.inverted[:, 1:]
        for lag in range(self.reach):
            self.columns[lag:, lag] = self.inverted[: periods - lag, 0]

        errors = self.columns
        n_columns = self.columns.shape[1]
        if self.is_seasonal:
            cross_cov = _cross_covariances(yearly, profiles, periods + self.reach)
            for lag in range(n_initial - self.reach):
                self.columns[:, self.reach + lag] = cross_cov[
                    lag + 1 : lag + 1 + periods
                ]
            errors = poly.apply(seasonal_ar, self._by_year(self.columns))
            self.weights = _prediction_weights(gains)
            for year, target_year, weight in self.weights:
                errors[target_year] -= weight * errors[year]
        self.errors = errors.reshape(self.columns.shape)
        variance = gains[:, 0].repeat(season, 0)
        observed = np.arange(periods)[:, None] < length
        self.precision = observed / variance
        self.gram = np.empty((n_columns, n_columns, len(length)))
        for row in range(n_columns):
            weighted = (self.errors[:, row] * self.precision)[:, None]
            self.gram[row, row:] = self.gram[row:, row] = poly.dot(
                weighted, self.errors[:, row:]
            )

        is_used = np.resize(np.arange(self.reach), n_initial)[:, None] < process.orders[
            :2
        ].max(0)
        self.gram[:n_initial] *= is_used[:, None]
        self.gram[:, :n_initial] *= is_used
        prior_gram = poly.batch_matmul(prior, self.gram[:n_initial])
        initial = slice(n_initial)
        system = np.eye(n_initial)[:, :, None] + prior_gram[:, initial]
        solution, pivots = poly.solve(
            system, np.hstack([prior, prior_gram[:, n_initial:]])
        )
        self.posterior = solution[:, initial]
        self.start_values = solution[:, n_initial:]
        explained = poly.batch_matmul(self.gram[n_initial:, initial], self.start_values)
        self.moments = self.gram[n_initial:, n_initial:] - explained
        obs_per_year = observed.reshape(self.years, season, -1).sum(axis=1, dtype=float)
        self.log_determinant = poly.dot(obs_per_year, np.log(gains[:, 0])) + sum(
            np.log(abs(pivots))
        )

    def slope(self, column_weights: np.ndarray, sigma2: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient for a weighted sum of the data columns.

        The combined column overwrites the data in place, so this can be called only once.
        """
        ar, ma, seasonal_ar, _ = self.process.factors
        _, yearly, profiles, prior = self.structure
        n_initial = len(prior)
        max_lag = self.reach
        periods = len(self.data)
        initial = slice(n_initial)
        initial_state = poly.batch_matmul(self.start_values, column_weights[:, None])[
            :, 0
        ]
        all_weights = np.vstack([-initial_state, column_weights])

        def combine_in_place(columns: np.ndarray) -> np.ndarray:
            columns[:, n_initial] = _combine_columns(columns, all_weights)
            return columns[:, : n_initial + 1]

        errors = combine_in_place(self.errors)
        grad_errors = np.empty(errors.shape)
        np.einsum(
            "ijb,tjb->tib",
            self.posterior,
            errors[:, initial],
            out=grad_errors[:, initial],
        )
        grad_errors[:, n_initial] = errors[:, n_initial] / sigma2
        grad_errors *= self.precision[:, None]
        grad_columns = grad_errors
        grad_seasonal_ar = 0 * seasonal_ar
        if self.is_seasonal:
            grad_columns, grad_gains, grad_seasonal_ar = self._back_across_years(
                grad_errors, errors, combine_in_place(self.columns)
            )

        grad_columns[:, initial] -= initial_state * grad_columns[:, n_initial:]
        grad_inverted = np.zeros((periods, 2, len(sigma2)))
        grad_inverted[:, 1] = grad_columns[:, n_initial]
        for lag in range(max_lag):
            grad_inverted[: periods - lag, 0] += grad_columns[lag:, lag]
        grad_inverted = poly.apply_inverse(ma, grad_inverted[::-1])[::-1]
        inverted = np.stack(
            [
                self.inverted[:, 0],
                _combine_columns(self.inverted[:, 1:], column_weights),
            ],
            axis=1,
        )
        grad_ar = -poly.lagged_dots(
            grad_inverted[:, 1], _combine_columns(self.data, column_weights), len(ar)
        )
        grad_ma = poly.lagged_dots(grad_inverted, inverted, len(ma)).sum(axis=1)

        gram = self.gram[initial, initial]
        residual_moments = poly.batch_matmul(self.gram[initial], all_weights[:, None])
        grad_prior = gram - poly.batch_matmul(
            gram, poly.batch_matmul(self.posterior, gram)
        )
        grad_prior = (
            grad_prior - residual_moments * residual_moments[:, 0] / sigma2
        ) / 2
        grad_structure = _CovarianceStructure(None, None, None, grad_prior)
        if self.is_seasonal:
            grad_cross_cov = np.zeros((periods + max_lag, len(sigma2)))
            for lag in range(n_initial - max_lag):
                grad_cross_cov[lag + 1 : lag + 1 + periods] += grad_columns[
                    :, max_lag + lag
                ]
            grad_yearly, grad_profiles = _backprop_cross_covariances(
                yearly, profiles, grad_cross_cov
            )
            grad_structure = _CovarianceStructure(
                grad_gains, grad_yearly, grad_profiles, grad_prior
            )

        # Without seasonal terms only the prior depends on the coefficients, and one year suffices.
        years = self.years if self.is_seasonal else 1
        gradient = complex_step(
            partial(_structure_derivatives, grad_structure, years), self.process
        )
        gradient[: len(ar) + len(ma) + len(seasonal_ar)] += np.vstack(
            [grad_ar, grad_ma, grad_seasonal_ar]
        )
        return gradient

    def _back_across_years(
        self, grad_errors: np.ndarray, errors: np.ndarray, columns: np.ndarray
    ):
        """Backpropagate from the seasonal filter's errors to its input, gains and AR terms."""
        seasonal_ar = self.process.factors[2]
        gains = self.structure.gains
        shape = errors.shape
        grad_errors, errors, columns, precision = map(
            self._by_year, (grad_errors, errors, columns, self.precision)
        )
        grad_gains = np.zeros(gains.shape)
        grad_gains[:, 0] = (
            precision.sum(axis=1)
            - _yearly_inner_products(grad_errors, errors) / gains[:, 0]
        ) / 2
        for year, target_year, weight in reversed(self.weights):
            grad_errors[year] -= weight * grad_errors[target_year]
        for lag in range(1, gains.shape[1]):
            end_year = (
                self.years if lag <= len(self.process.factors[3]) else len(seasonal_ar)
            )
            grad_targets = grad_errors[lag:end_year]
            grad_gains[: len(grad_targets), lag] = -_yearly_inner_products(
                grad_targets, errors[: len(grad_targets)]
            )
        grad_seasonal_ar = np.zeros(seasonal_ar.shape)
        for lag, grad_term in enumerate(grad_seasonal_ar, start=1):
            grad_term -= sum(_yearly_inner_products(grad_errors[lag:], columns[:-lag]))
        grad_columns = poly.apply(
            seasonal_ar, grad_errors[::-1], np.empty(grad_errors.shape)[::-1]
        )[::-1]
        return grad_columns.reshape(shape), grad_gains, grad_seasonal_ar

    def _by_year(self, columns: np.ndarray) -> np.ndarray:
        return columns.reshape(self.years, -1, *columns.shape[1:])


def complex_step(imaginary_part: Callable, process: arma.Process) -> np.ndarray:
    """Compute exact coefficient gradients by the complex-step method (Squire and Trapp, 1998).

    ``imaginary_part`` receives copies of the processes, each with one coefficient perturbed, and
    the batch index of each copy's original.
    """
    widths = list(map(len, process.factors))
    is_active = np.vstack(
        [np.arange(width)[:, None] < n for width, n in zip(widths, process.orders)]
    )
    term_idx, batch_idx = (
        np.resize(index, max(len(index), 2)) for index in np.nonzero(is_active)
    )
    terms = np.vstack(process.factors).take(batch_idx, axis=1).astype(complex)
    terms[term_idx, np.arange(len(batch_idx))] += 1j * _TINY
    fields = {
        name: getattr(process, name)[..., batch_idx]
        for name in ("orders", "season", "periods")
    }
    perturbed = replace(
        process, factors=np.split(terms, np.cumsum(widths)[:-1]), **fields
    )
    gradient = np.zeros(is_active.shape)
    gradient[term_idx, batch_idx] = imaginary_part(perturbed, batch_idx) / _TINY
    return gradient


def _build_structure(process: arma.Process, years: int) -> _CovarianceStructure:
    (gains, yearly), profiles = _seasonal_gains_and_covariances(
        process, years
    ), _compute_profiles(process, _seasonal_transition(process))
    return _CovarianceStructure(
        gains,
        yearly,
        profiles,
        _initial_state_prior(process, *_initial_lag_terms(process, yearly, profiles)),
    )


def _structure_derivatives(
    grads: _CovarianceStructure, years: int, perturbed: arma.Process, at: np.ndarray
):
    """Sum the imaginary parts of each perturbed structure, weighted by its original's ``grads``.

    ``at`` holds the batch index of each copy's original. Each component is computed only for the
    copies that differ in a factor it depends on.
    """
    total = np.zeros(len(at))

    def accumulate(
        component: np.ndarray, grad: np.ndarray | None, copy_idx: np.ndarray | slice
    ) -> None:
        if grad is not None and grad.size:
            products = grad.take(at[copy_idx], axis=-1)
            products *= component.imag
            products = products.reshape(-1, component.shape[-1])
            products[0] += total[copy_idx]
            total[copy_idx] = products.sum(axis=0)

    unique_idx, yearly_idx = _deduplicate_by_factors(perturbed.factors[2:], at)
    gains, yearly = _seasonal_gains_and_covariances(perturbed.take(unique_idx), years)
    accumulate(gains, grads.gains, unique_idx)
    accumulate(yearly, grads.yearly, unique_idx)

    unique_idx, transition_idx = _deduplicate_by_factors(perturbed.factors[:1], at)
    transition = _seasonal_transition(perturbed.take(unique_idx))
    unique_idx, profile_idx = _deduplicate_by_factors(perturbed.factors[::2], at)
    profiles = _compute_profiles(
        perturbed.take(unique_idx), transition.take(transition_idx[unique_idx], axis=-1)
    )
    accumulate(profiles, grads.profiles, unique_idx)

    yearly, profiles = _initial_lag_terms(perturbed, yearly, profiles)
    prior = _initial_state_prior(
        perturbed, yearly.take(yearly_idx, axis=-1), profiles.take(profile_idx, axis=-1)
    )
    accumulate(prior, grads.prior, slice(None))
    return total


def _deduplicate_by_factors(
    factors: list[np.ndarray], at: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the copies that differ in ``factors``, and the inverse mapping."""
    is_perturbed = np.vstack(factors).imag.any(axis=0)
    indices = np.arange(len(at))
    unperturbed_idx = np.zeros(at.max() + 1, int)
    unperturbed_idx[at[~is_perturbed]] = indices[~is_perturbed]
    representatives = np.where(is_perturbed, indices, unperturbed_idx[at])
    is_representative = representatives == indices
    return indices[is_representative], is_representative.cumsum()[representatives] - 1


def _seasonal_gains_and_covariances(
    process: arma.Process, years: int
) -> tuple[np.ndarray, np.ndarray]:
    ar, ma, seasonal_ar, seasonal_ma = process.factors
    max_lag = max(len(ar), len(ma))
    numerator = arma.numerator(seasonal_ar, seasonal_ma)
    gains = np.zeros((years, *numerator[1:].shape), ar.dtype)
    covariances = arma.Autocovariances(numerator, seasonal_ar, *process.orders[2:])
    for year, gain in enumerate(arma.gains(covariances, years)):
        gains[year, : len(gain)] = gain
    gains[:, 1:] /= gains[:, :1]
    yearly = poly.apply_inverse(
        seasonal_ar, poly.pad_or_truncate(numerator, years + max_lag + len(numerator))
    )
    yearly[0] *= 2
    return gains, yearly


def _seasonal_transition(process: arma.Process) -> np.ndarray:
    ar = process.factors[0]
    return arma.advance_matrix(ar, max(len(ar), 1), process.season)


def _compute_profiles(process: arma.Process, transition: np.ndarray) -> np.ndarray:
    """Compute the within-year weights of each seasonal autocovariance.

    Only a few are needed: later years follow from the seasonal AR recursion, which sums their
    contributions in closed form.
    """
    (ar, _, seasonal_ar, seasonal_ma), season = process.factors, int(process.season[0])
    seasonal_poly = poly.to_lag_polynomial(seasonal_ar)
    impulse = poly.pad_or_truncate(seasonal_poly[:1, None], len(transition))
    responses = [impulse]
    if len(seasonal_ar):
        responses[0], _ = poly.solve(
            arma.evaluate_matrix_polynomial(seasonal_poly, transition), impulse
        )
    for year in range(1, max(len(seasonal_ar), len(seasonal_ma)) + 1):
        responses.append(
            poly.batch_matmul(transition, responses[-1])
            * (year <= process.orders[2:].max(axis=0))
        )
    responses = poly.apply(seasonal_ar, np.array(responses[::-1])[:, :, 0])[::-1]
    return poly.apply_inverse(
        ar, poly.pad_or_truncate(responses.swapaxes(0, 1), season)
    )[::-1]


def _initial_lag_terms(process: arma.Process, yearly: np.ndarray, profiles: np.ndarray):
    """Select the yearly autocovariances and profiles needed for the non-seasonal lags."""
    years, periods = _lag_positions(process)
    return yearly[: years[-1] + profiles.shape[1]], profiles[periods]


def _lag_positions(process: arma.Process) -> tuple[np.ndarray, np.ndarray]:
    max_lag = max(map(len, process.factors[:2]))
    season = process.season[0]
    return np.divmod(np.arange(max_lag + 1) + season - 1, season)


def _initial_state_prior(
    process: arma.Process, yearly: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Compute the initial-state prior from the output of :func:`_initial_lag_terms`."""
    (ar, ma, *_), (years, _), max_lag = (
        process.factors,
        _lag_positions(process),
        len(profiles) - 1,
    )
    cross_cov = sum(
        yearly[years + offset] * profiles[:, offset]
        for offset in range(profiles.shape[1])
    )
    autocov = arma.yule_walker(ar, cross_cov)
    lags = np.arange(max_lag)
    bezoutian = _bezoutian(ar, ma)
    nonseasonal_prior = poly.batch_matmul(
        bezoutian, poly.batch_matmul(autocov[abs(lags - lags[:, None])], bezoutian)
    )
    if profiles.shape[1] == 1:
        return nonseasonal_prior
    prior = np.zeros((2 * max_lag, 2 * max_lag, ar.shape[1]), ar.dtype)
    prior[:max_lag, :max_lag] = nonseasonal_prior
    prior[:max_lag, max_lag:] = prior[max_lag:, :max_lag] = bezoutian
    return prior


def _bezoutian(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Build the Bezout matrix, mapping presample AR values to the terms a zero start omits."""
    max_lag = max(len(ar), len(ma))
    ar, ma = (
        poly.pad_or_truncate(poly.to_lag_polynomial(terms), 2 * max_lag + 1)
        for terms in (ar, ma)
    )
    matrix = np.zeros((max_lag, max_lag, ar.shape[1]), ar.dtype)
    lags = np.arange(max_lag)
    for low in lags:
        high = lags[low:, None] + lags[low:] + 1 - low
        matrix[low:, low:] += ar[low] * ma[high] - ma[low] * ar[high]
    return matrix


def _cross_covariances(
    yearly: np.ndarray, profiles: np.ndarray, n_lags: int
) -> np.ndarray:
    """Return the AR part's covariances with the seasonal process 0 to ``n_lags - 1`` steps later."""
    season, n_profiles, batch_size = profiles.shape
    years = (n_lags + season - 2) // season + 1
    cov_by_year = sum(
        yearly[offset : offset + years, None] * profiles[:, offset]
        for offset in range(n_profiles)
    )
    return cov_by_year.reshape(-1, batch_size)[season - 1 :][:n_lags]


def _backprop_cross_covariances(
    yearly: np.ndarray, profiles: np.ndarray, grad: np.ndarray
):
    """Backpropagate a gradient through :func:`_cross_covariances` to its two array inputs."""
    season, n_profiles, batch_size = profiles.shape
    grad_by_year = np.pad(grad, ((season - 1, (1 - len(grad)) % season), (0, 0)))
    grad_by_year = grad_by_year.reshape(-1, season, batch_size)
    grad_yearly = np.zeros(yearly.shape)
    grad_profiles = np.empty(profiles.shape)
    for offset in range(n_profiles):
        years = slice(offset, offset + len(grad_by_year))
        grad_yearly[years] += np.einsum("ytb,tb->yb", grad_by_year, profiles[:, offset])
        grad_profiles[:, offset] = poly.dot(grad_by_year, yearly[years, None])
    return grad_yearly, grad_profiles


def _prediction_weights(gains: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """List ``(year, target_year, weight)`` for predicting later years from each year's errors."""
    nonzero_idx = np.argwhere(gains[:, 1:].any(axis=2)).tolist()
    return [(year, year + 1 + lag, gains[year, 1 + lag]) for year, lag in nonzero_idx]


def _yearly_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ytib,ytib->yb", left, right)


def _combine_columns(columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("tib,ib->tb", columns, weights)
