"""Batched exact Gaussian likelihood for regressions with seasonal ARIMA errors.

The likelihood is evaluated on the differenced series. The innovation variance and the regression
effects are profiled out in closed form, so it depends only on the ARMA coefficients.
"""

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np

from panelcast.kernels import arma
from panelcast.kernels import polynomials as poly
from panelcast.kernels.factored import FactoredCovariance, complex_step
from panelcast.kernels.records import Fit, FitTask

FACTORS = ("p", "q", "sp", "sq")

_ROUNDING_NOISE = 1e-12
_LONG_SEASON_THRESHOLD = 16
_ROWS_IN_CACHE, _VALUES_IN_CACHE = 400, 50_000
# Tolerances on the amplified rounding error, for likelihood comparisons and for final results. The
# error in a log-likelihood can be up to a thousand times larger.
_COMPARISON_NOISE, _RESULT_NOISE = 3e-6, 1e-9


class _FilterResult(NamedTuple):
    """Optimal regression effects at given coefficients, and the resulting one-step errors."""

    ar: np.ndarray
    surprises: np.ndarray
    effects: np.ndarray
    sigma2: np.ndarray
    loglik: np.ndarray


class LikelihoodBatch:
    """Likelihood evaluator over the differenced, zero-padded series of a batch of tasks.

    Each column of ``terms`` holds one task's AR, MA, seasonal AR and seasonal MA polynomials, each
    zero-padded to the longest in the batch. ``rows`` maps each column to its task.
    Tasks with the same series and differencing share a ``source`` index into ``data``.
    """

    def __init__(self, tasks: list[FitTask], kind: type[arma.Process]):
        self.tasks, self.kind = tasks, kind
        fields = (*FACTORS, "d", "sd", "s", "constant")
        orders = np.array(
            [[task.params.get(name, 0) for task in tasks] for name in fields], int
        )
        self.orders, (d, sd, season, self.constant) = orders[:4], orders[4:]
        self.season = np.where(
            self.orders[2:].any(axis=0), season, _LONG_SEASON_THRESHOLD
        )
        n_dropped = d + sd * season
        self.length = np.array([len(task.history) for task in tasks]) - n_dropped
        self.periods = self.length + [task.steps for task in tasks]

        (p, q, sp, sq), length_bucket = self.orders, np.frexp(self.length + 64)[1]
        sort_keys = (
            self.length,
            p,
            q,
            sp,
            sq,
            np.maximum(p, q),
            length_bucket,
            self.season,
        )
        self.likeness = np.argsort(np.lexsort(sort_keys))

        widths = self.orders.max(axis=1)
        self.cuts = np.cumsum(widths)[:-1]
        self.factor = np.repeat(np.arange(len(FACTORS)), widths)
        self.lag = np.concatenate([np.arange(1, width + 1) for width in widths])[
            :, None
        ]
        self.is_ar = self.factor[:, None] % 2 == 0
        self.listed = self.lag <= self.orders[self.factor]

        self.steps = max(task.steps for task in tasks)
        self.difference = poly.multiply(
            _differencing_polynomials(d),
            _differencing_polynomials(sd),
            season,
            n_dropped.max(),
        )
        differencing = zip(
            d.tolist(), sd.tolist(), n_dropped.tolist(), self.constant.tolist()
        )
        unique_rows, self.source = _deduplicate_series(tasks, differencing)
        n_columns = 1 + tasks[0].regressors.shape[1] + self.constant.any()
        data = np.zeros((len(unique_rows), self.length.max() + self.steps, n_columns))
        gram = np.empty((len(unique_rows), n_columns - 1, n_columns - 1))
        scale = np.empty(len(unique_rows))
        for source_idx, row in enumerate(unique_rows):
            task = tasks[row]
            values = np.column_stack(
                [np.append(task.history, [0] * task.steps), task.regressors]
            )
            for lag in [1] * d[row] + [season[row]] * sd[row]:
                values = values[lag:] - values[:-lag]
            data[source_idx, :, values.shape[1] :] = self.constant[row]
            data[source_idx, : len(values), : values.shape[1]] = values
            design = data[source_idx, : self.length[row], 1:]
            gram[source_idx], scale[source_idx] = (
                design.T @ design,
                np.abs(task.history).max(),
            )
        self.data, self.varies = (
            data.transpose(1, 2, 0).copy(),
            gram.any(axis=1)[self.source].T,
        )
        null_projector = (
            np.eye(len(self.varies)) - np.linalg.pinv(gram, 1e-10, True) @ gram
        )
        self.undetermined = null_projector[self.source]

        errors = np.zeros(data.shape[:2])
        loglik = np.empty(len(unique_rows))
        for chunk in self._pieces(unique_rows):
            columns = self._columns(unique_rows[chunk])
            ols_fit = self._regress(
                unique_rows[chunk], np.empty(0), columns, np.ones(columns.shape[::2])
            )
            errors[chunk, : len(columns)], loglik[chunk] = (
                ols_fit.surprises.T,
                ols_fit.loglik,
            )
        errors *= np.arange(data.shape[1]) < self.length[unique_rows, None]
        self.plain_errors, self.plain_loglik = errors[self.source], loglik[self.source]
        self.is_perfect = (np.abs(errors).max(axis=1) <= _ROUNDING_NOISE * scale)[
            self.source
        ]

    def each_polynomial(self, transform: Callable, values: np.ndarray) -> np.ndarray:
        return np.concatenate([transform(part) for part in np.split(values, self.cuts)])

    def partials(self, terms: np.ndarray) -> np.ndarray:
        return self.each_polynomial(
            poly.to_partials, terms.astype(np.longdouble)
        ).astype(float)

    def loglik(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood with adaptive precision; NaN outside the feasible region."""
        loglik, rounding_error = np.full((2, len(rows)), np.nan)
        is_feasible = (np.abs(self.partials(terms)) < 1).all(axis=0)
        rounding_error[is_feasible] = self.rounding_noise(
            terms[:, is_feasible], rows[is_feasible], _RESULT_NOISE
        )
        use_factored = (rounding_error <= _RESULT_NOISE) & (self.kind is arma.Process)
        for chunk in self._pieces(rows, use_factored, by_season=True):
            loglik[chunk] = self._factored(terms[:, chunk], rows[chunk])[0]
        for chunk, filtered in self._filter_precisely(
            terms, rows, rounding_error / _COMPARISON_NOISE, ~use_factored
        ):
            loglik[chunk] = filtered.loglik
        return loglik

    def local_shape(
        self, terms: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the log-likelihood, its negative gradient and Fisher information, in float64."""
        loglik = np.empty(len(rows))
        gradient = np.zeros(terms.shape)
        information = np.zeros((len(terms), *terms.shape))
        use_factored = self.kind is arma.Process
        for chunk in self._pieces(rows, by_season=use_factored):
            evaluate = self._factored if use_factored else self._whole
            active_idx = self._used(rows[chunk])
            loglik[chunk], compute_gradient = evaluate(terms[:, chunk], rows[chunk])
            gradient[np.ix_(active_idx, chunk)] = compute_gradient()
        for chunk in self._pieces(rows):
            process = self._process(terms[:, chunk], rows[chunk])
            active_idx = self._used(rows[chunk])
            information[np.ix_(active_idx, active_idx, chunk)] = process.information(
                self.length[rows[chunk]]
            )
        return loglik, np.where(self.listed[:, rows], gradient, 0), information

    def rounding_noise(
        self, terms: np.ndarray, rows: np.ndarray, tolerance: float
    ) -> np.ndarray:
        """Estimate a float64 filter's relative error, using an upper bound if within tolerance."""
        amplification = (
            self._process(terms, rows).amplification_bound()
            if len(rows)
            else np.empty(0)
        )
        for chunk in self._pieces(
            rows, ~(amplification * np.finfo(float).eps <= tolerance)
        ):
            amplification[chunk] = self._process(
                terms[:, chunk], rows[chunk]
            ).amplification()
        return np.nan_to_num(amplification, nan=np.inf) * np.finfo(float).eps

    def results(self, terms: np.ndarray, converged: np.ndarray) -> list[Fit]:
        """Return fitted values, forecasts and statistics for every task at the given terms."""
        rows = np.arange(len(self.tasks))
        horizons = np.arange(self.steps)[:, None]
        effects = np.empty(self.varies.shape)
        innovations = np.empty(self.plain_errors.shape)
        (sigma2, loglik), future = np.empty((2, len(rows))), np.empty(
            (self.steps, len(rows))
        )
        error_ratio = self.rounding_noise(terms, rows, _RESULT_NOISE) / _RESULT_NOISE
        for chunk, filtered in self._filter_precisely(terms, rows, error_ratio):
            ar, errors, effects[:, chunk], sigma2[chunk], loglik[chunk] = filtered
            innovations[chunk, : len(errors)] = errors.T
            # Future values were zero-padded, so the innovations there are the negated forecasts,
            # filtered by the differencing and AR polynomials.
            future_errors = np.take_along_axis(
                errors, self.length[chunk] + horizons, axis=0
            )
            future[:, chunk] = poly.apply_inverse(
                ar[: self.steps].astype(float), future_errors
            )
        forecasts = 0 - poly.apply_inverse(self.difference[: self.steps], future)
        coefficients = np.where(self.is_ar, terms, 0 - terms)
        n_params = (
            self.listed.sum(axis=0)
            + self.tasks[0].regressors.shape[1]
            + self.constant
            + 1
        )
        return [
            Fit(
                fitted=task.history[-length:] - innovations[row, :length],
                forecast=forecasts[: task.steps, row],
                coefficients=coefficients[self.listed[:, row], row],
                effects=effects[: task.regressors.shape[1], row],
                estimates=(
                    {"constant": effects[-1, row]} if self.constant[row] else None
                ),
                sigma2=0.0 if is_perfect else sigma2[row],
                loglik=None if is_perfect else loglik[row],
                aic=None if is_perfect else 2 * (n_params[row] - loglik[row]),
                converged=bool(converged[row]),
            )
            for row, task, length, is_perfect in zip(
                rows, self.tasks, self.length, self.is_perfect
            )
        ]

    def _used(self, rows: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.listed.take(rows, axis=1).any(axis=1))

    def _process(self, terms: np.ndarray, rows: np.ndarray) -> arma.Process:
        orders = self.orders.take(rows, axis=1)
        factors = [
            part[: n.max()].copy()
            for part, n in zip(np.split(terms, self.cuts), orders)
        ]
        return self.kind(factors, orders, self.season[rows], self.periods[rows])

    def _columns(self, rows: np.ndarray) -> np.ndarray:
        """Return the differenced series and their regressors as ``[time, column, row]``."""
        return self.data[: self.length[rows].max() + self.steps].take(
            self.source[rows], axis=2
        )

    def _pieces(
        self, rows: np.ndarray, mask: np.ndarray | bool = True, by_season: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield the selected indices into ``rows`` in cache-sized chunks of similar orders.

        A single index is duplicated, because NumPy sums a single column in a different order.
        """
        order = np.argsort(self.likeness[rows])
        season = self.season[rows]
        order = order[np.broadcast_to(mask, order.shape)[order]]
        for group in np.split(
            order, np.flatnonzero(np.diff(season[order]) * by_season) + 1
        ):
            chunk_size = max(_ROWS_IN_CACHE, _VALUES_IN_CACHE // len(self.data))
            for chunk in (
                np.array_split(group, -(-len(group) // chunk_size))
                if len(group)
                else ()
            ):
                yield np.resize(chunk, max(len(chunk), 2))

    def _factored(
        self, terms: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the log-likelihood and a gradient callback for tasks with one season length."""
        length = self.length[rows]
        factored = FactoredCovariance(
            self._process(terms, rows), self._columns(rows), length
        )
        column_weights = np.vstack(
            [np.ones(len(rows)), -self._effects(rows, factored.moments[1:])]
        )
        sigma2 = sum(factored.moments[0] * column_weights) / length
        loglik = _loglik(sigma2, factored.log_determinant, length)
        return loglik, lambda: factored.slope(column_weights, sigma2)

    def _whole(
        self, terms: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Like :meth:`_factored`, but use the lattice filter, for seasons longer than the series."""
        filtered = self._filter(terms, rows)
        residuals = _regression_residuals(self._columns(rows), filtered.effects)[
            :, None
        ].astype(complex)

        def imaginary_part(
            perturbed: arma.Process, batch_idx: np.ndarray
        ) -> np.ndarray:
            length = self.length[rows[batch_idx]]
            errors, variance = arma.innovations(
                perturbed.covariances(), residuals.take(batch_idx, 2), length
            )
            return -_variance_and_loglik(errors[:, 0], variance, length)[1].imag

        return filtered.loglik, lambda: complex_step(
            imaginary_part, self._process(terms, rows)
        )

    def _filter_precisely(
        self, terms: np.ndarray, rows: np.ndarray, error_ratio: np.ndarray, mask=True
    ) -> Iterator[tuple[np.ndarray, _FilterResult]]:
        """Yield indices and filter results, computed in float64, long double or decimal.

        The precision depends on ``error_ratio``, the float64 rounding error over its tolerance.
        """
        required_level = np.searchsorted(
            [1, np.finfo(float).eps / np.finfo(np.longdouble).eps], error_ratio
        )
        for level, upcast in enumerate(
            (np.asarray, np.longdouble, np.frompyfunc(Decimal, 1, 1))
        ):
            for chunk in self._pieces(
                rows, mask & (required_level == level) & ~np.isnan(error_ratio)
            ):
                yield chunk, self._filter(terms[:, chunk], rows[chunk], upcast)

    def _filter(
        self, terms: np.ndarray, rows: np.ndarray, upcast=np.asarray
    ) -> _FilterResult:
        covariances = self._process(upcast(terms), rows).covariances()
        filtered = arma.innovations(
            covariances, upcast(self._columns(rows)), self.length[rows]
        )
        return self._regress(
            rows, covariances.ar, *(np.asarray(part, float) for part in filtered)
        )

    def _regress(
        self, rows: np.ndarray, ar: np.ndarray, errors: np.ndarray, variance: np.ndarray
    ) -> _FilterResult:
        length = self.length[rows]
        weights = np.where(np.arange(len(errors))[:, None] < length, 1 / variance, 0)
        moments = np.einsum("tib,tjb->ijb", errors[:, 1:] * weights[:, None], errors)
        effects = self._effects(rows, moments)
        innovations = _regression_residuals(errors, effects)
        return _FilterResult(
            ar,
            innovations,
            effects,
            *_variance_and_loglik(innovations, variance, length),
        )

    def _effects(self, rows: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Solve for the minimum-norm generalised least squares effects from regressor moments."""
        gram = moments[:, 1:].T + self.undetermined[rows]
        gram[~(np.linalg.det(gram) > 0)] = np.nan
        effects = np.linalg.solve(gram, moments[:, 0].T[:, :, None])[:, :, 0].T
        return np.where(self.varies[:, rows], effects, 0).copy()


def _deduplicate_series(
    tasks: list[FitTask], differencing: Iterable[tuple]
) -> tuple[np.ndarray, ...]:
    """Return the first task index per distinct series and differencing, and the inverse mapping."""
    seen = {}
    first_rows = [
        seen.setdefault(
            (id(task.history), id(task.regressors), task.steps, diff_key), row
        )
        for row, (task, diff_key) in enumerate(zip(tasks, differencing))
    ]
    return np.unique(first_rows, return_inverse=True)


def _variance_and_loglik(errors: np.ndarray, variance: np.ndarray, length: np.ndarray):
    """Return the maximum likelihood innovation variance and the corresponding log-likelihood."""
    observed = np.arange(len(errors))[:, None] < length
    sigma2 = np.where(observed, errors**2 / variance, 0).sum(axis=0) / length
    return sigma2, _loglik(
        sigma2, np.where(observed, np.log(variance), 0).sum(axis=0), length
    )


def _loglik(
    sigma2: np.ndarray, log_determinant: np.ndarray, length: np.ndarray
) -> np.ndarray:
    return -(length * (np.log(2 * np.pi * sigma2) + 1) + log_determinant) / 2


def _regression_residuals(data: np.ndarray, effects: np.ndarray) -> np.ndarray:
    return data[:, 0] - sum(
        data[:, 1 + index] * effect for index, effect in enumerate(effects)
    )


def _differencing_polynomials(orders: np.ndarray) -> np.ndarray:
    """Build the polynomials ``(1 - L)^order``, whose partial autocorrelations are 1, -1, 1, ..."""
    lags = np.arange(orders.max())[:, None]
    return poly.from_partials((-1.0) ** lags * (lags < orders))
