"""TBATS model fitting (De Livera, Hyndman and Snyder, 2011).

The state vector holds the level, the trend, two terms per seasonal harmonic and the expected ARMA
errors. Errors are linear in the initial state, so it is estimated by least squares and only the
smoothing parameters are optimized, using their exact gradient.
"""

from collections import defaultdict
from collections.abc import Mapping
from itertools import count
from math import prod
from typing import NamedTuple

import numpy as np

from panelcast.kernels import polynomials as poly
from panelcast.kernels.descent import minimize
from panelcast.kernels.records import Fit, FitTask

_TOLERANCE = 0.01
_PERFECT_FIT_VARIANCE = 1e-16
# Stability check: over 1,024 periods, the effect of a past error may grow by at most 1% per period.
_STABILITY_HORIZON = 1024
_MAX_GROWTH = 1.01**_STABILITY_HORIZON
_VALUES_PER_CHUNK = 200_000
_ROWS_PER_FFT = 8
_TINY = 1e-40

Harmonics = Mapping[int, tuple[int, ...]]
"""Maps each seasonal period to its harmonics, as multiples of the fundamental frequency."""


class _ModelFlags(NamedTuple):
    box_cox: np.ndarray
    trend: np.ndarray
    damped: np.ndarray


class _StateSpaceModel(NamedTuple):
    """State space form: ``y = readout . x + e`` and ``next x = transition @ x + gain * e``."""

    readout: np.ndarray
    transition: np.ndarray
    gain: np.ndarray


class _FilterResult(NamedTuple):
    """The optimal initial state ``seed`` and its one-step ``errors`` (NaN for unstable models).

    ``echo[row, time, state]`` is the impulse response of later predictions to a change in the
    state. The seed is estimated by regression on ``design``, a slice of ``echo`` whose Gram matrix
    is ``gram``.
    """

    seed: np.ndarray
    errors: np.ndarray
    echo: np.ndarray
    design: np.ndarray
    gram: np.ndarray


def fit_tbats(tasks: list[FitTask], available: Harmonics, max_steps: int) -> list[Fit]:
    """Fit one TBATS model specification per task.

    Each task's ``params`` holds the three model flags, the ARMA orders ``p`` and ``q``, and
    ``harmonics``, the number of ``available`` harmonics to use for each season.
    """
    groups, fits = defaultdict(list), {}
    for row, (history, _, params, steps, *_) in enumerate(tasks):
        n_lags = max(params["p"], params["q"], 1)
        groups[len(history), steps, tuple(params["harmonics"]), n_lags].append(row)
    with np.errstate(all="ignore"):
        for (_, steps, counts, n_lags), rows in groups.items():
            harmonics = {
                season: available[season][:n]
                for season, n in zip(available, counts)
                if n
            }
            batch = TbatsBatch([tasks[row] for row in rows], harmonics, n_lags)
            fits |= zip(rows, batch.fit(steps, max_steps))
    return [fits[row] for row in range(len(tasks))]


def harmonic_residual_variances(
    history: np.ndarray, harmonics: Harmonics
) -> np.ndarray:
    """Return relative residual variances for a linear trend plus the first 0, 1, ... harmonics."""
    time = np.arange(len(history))
    fourier_terms = np.exp(1j * np.outer(time, _angular_frequencies(harmonics))).view(
        float
    )
    design = np.column_stack([np.ones(len(time)), time, fourier_terms])
    is_used = np.abs(design).max(axis=0, initial=0) > 1e-6
    values = history / (np.linalg.norm(history) or 1)
    basis = np.linalg.qr(design[:, is_used])[0]
    weights = values @ basis
    explained = np.zeros(design.shape[1] + 1)
    explained[np.flatnonzero(is_used)[: len(weights)]] = weights**2
    explained[-1] = np.sum((values - basis @ weights) ** 2)
    return np.cumsum(explained[::-1])[::-1][2::2] + _PERFECT_FIT_VARIANCE


def _angular_frequencies(harmonics: Harmonics) -> np.ndarray:
    return np.array(
        [2 * np.pi * j / season for season, orders in harmonics.items() for j in orders]
    )


def _propagate_state(start: np.ndarray, matrix: np.ndarray, n: int, min_power: int = 0):
    """Return ``start @ matrix^t`` for t < ``n``, and ``matrix^k`` for some k >= ``min_power``."""
    trajectory, periods = start[:, None], 1
    while periods < max(n, min_power):
        if periods < n:
            trajectory = np.concatenate(
                [trajectory, trajectory[:, : n - periods] @ matrix], axis=1
            )
        matrix, periods = matrix @ matrix, 2 * periods
    return trajectory, matrix


def _causal_convolve(weights: np.ndarray, signal: np.ndarray) -> np.ndarray:
    """Return the lag-weighted sum of strictly earlier signal values along the last (time) axis.

    NumPy runs FFTs on several rows at a time and rounds leftover rows differently, so the row
    count is padded to a multiple of ``_ROWS_PER_FFT``.
    """
    *batch_shape, n = weights.shape
    n_rows = prod(batch_shape)
    fft_size = min(odd << (2 * n // odd).bit_length() for odd in (1, 3, 5, 9))
    padded = np.zeros((2, n_rows + -n_rows % _ROWS_PER_FFT, fft_size))
    inputs = padded[:, :n_rows].reshape(2, *batch_shape, fft_size)
    inputs[0, ..., 1:n], inputs[1, ..., :n] = weights[..., :-1], signal
    convolved = np.fft.irfft(np.multiply(*np.fft.rfft(padded)), fft_size)
    return convolved[:n_rows, :n].reshape(weights.shape)


class TbatsBatch:
    """A batch of series with the same length, harmonics and number of ARMA states.

    Values are scaled by their geometric mean (mean absolute value if some are not positive), which
    makes likelihoods comparable across Box-Cox lambdas without a Jacobian term. Each optimizer
    point holds the three optional parameters (lambda, beta and phi), the level gain, two gains per
    season, and the ARMA partial autocorrelations.
    """

    def __init__(self, tasks: list[FitTask], harmonics: Harmonics, n_lags: int):
        *model_flags, p, q = np.array(
            [
                [task.params[name] for task in tasks]
                for name in (*_ModelFlags._fields, "p", "q")
            ]
        )
        values = np.array([task.history for task in tasks])
        box_cox, trend, damped = np.bool(model_flags)
        self.on = _ModelFlags(box_cox & (values.min(axis=1) > 0), trend, damped & trend)
        self.harmonics = harmonics
        self.angles = _angular_frequencies(harmonics)
        self.n_lags = n_lags
        magnitude = np.where(
            self.on.box_cox, np.exp(np.log(values).mean(1)), np.abs(values).mean(1)
        )
        self.scale = np.where(magnitude > 0, magnitude, 1)[:, None]
        self.values = values / self.scale
        self.logs = np.log(self.values)
        self.used = dict(zip(("box_cox_lambda", "beta", "phi"), self.on))
        for name, order in (("ar", p), ("ma", q)):
            self.used |= {f"{name}{lag}": order >= lag for lag in range(1, n_lags + 1)}
        used_masks = list(self.used.values())
        always_free = np.ones((len(tasks), 1 + 2 * len(harmonics)), bool)
        self.free = np.column_stack([*used_masks[:3], always_free, *used_masks[3:]])

    def fit(self, steps: int, max_steps: int) -> list[Fit]:
        n_rows, n = self.values.shape
        gains = [
            x
            for orders in self.harmonics.values()
            for x in (0.2 / np.sqrt(len(orders)), 0)
        ]
        start = self.free * np.array(
            [0.8, 0.3, 0.8, 0.5, *gains, *[0, 0] * self.n_lags]
        )

        def evaluate_in_chunks(
            points: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            chunk_size = 1 + _VALUES_PER_CHUNK // (n * (3 + 2 * len(self.angles)))
            chunks = (slice(i, i + chunk_size) for i in range(0, len(rows), chunk_size))
            results = [self.shape(points.T[chunk], rows[chunk]) for chunk in chunks]
            return tuple(np.concatenate(parts).T for parts in zip(*results))

        best, converged = minimize(
            evaluate_in_chunks, start.T, np.full(n_rows, _TOLERANCE / n), max_steps
        )
        return self._results(best.T, converged, steps)

    def _parameters(
        self, points: np.ndarray, rows: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map unconstrained coordinates to model parameters within their usual bounds.

        Each season's two gains are parameterized as a magnitude and an angle centred on the phase
        of its harmonics, where the model is stable.
        """
        sines = np.sin(points.T)
        unit = sines**2
        params = {
            "box_cox_lambda": np.maximum(unit[0], 1e-6),
            "alpha": unit[3],
            "beta": unit[1] * unit[3],
            "phi": np.where(
                self.on.damped[rows], 0.8 + 0.18 * unit[2], self.on.trend[rows]
            ),
        }
        for index, (season, orders) in zip(count(4, 2), self.harmonics.items()):
            angle = 2 * np.pi * np.mean(orders) / season + sines[index + 1]
            params[f"gamma1_{season}"] = unit[index] / 2 * np.cos(angle)
            params[f"gamma2_{season}"] = -unit[index] / 2 * np.sin(angle)
        for name, partials in zip(("ar", "ma"), np.split(sines[-2 * self.n_lags :], 2)):
            coefs = poly.from_partials(0.9999 * partials)
            params |= {f"{name}{lag}": coef for lag, coef in enumerate(coefs, start=1)}
        return params

    def _gains(self, params: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the state gains for the expected ARMA error and for the one-step error."""
        seasonal = [
            params[f"gamma{component}_{season}"]
            for season, orders in self.harmonics.items()
            for component in (1, 2) * len(orders)
        ]
        lags = range(1, self.n_lags + 1)
        ar, ma = ([params[f"{name}{lag}"] for lag in lags] for name in ("ar", "ma"))
        smoothing = [params["alpha"], params["beta"], *seasonal]
        return tuple(
            np.array([*smoothing, *arma]).T.copy() for arma in (ar, np.add(ar, ma))
        )

    def _system(self, params: dict[str, np.ndarray]) -> _StateSpaceModel:
        angles, (arma_gain, gain) = self.angles, self._gains(params)
        seasonal = 2 + 2 * np.arange(len(angles))
        arma = 2 + 2 * len(angles) + np.arange(self.n_lags)
        readout = np.zeros_like(gain)
        readout[:, [0, *seasonal, arma[0]]] = 1
        transition = np.zeros((*gain.shape, gain.shape[1]))
        transition[:, 0, 0] = transition[:, arma[:-1], arma[1:]] = 1
        transition[:, 0, 1] = transition[:, 1, 1] = readout[:, 1] = params["phi"]
        transition[:, seasonal, seasonal] = transition[
            :, seasonal + 1, seasonal + 1
        ] = np.cos(angles)
        transition[:, seasonal, seasonal + 1] = np.sin(angles)
        transition[:, seasonal + 1, seasonal] = -np.sin(angles)
        transition[:, :, arma[0]] = arma_gain
        return _StateSpaceModel(readout, transition, gain)

    def _transformed(self, lmbda: np.ndarray, rows: np.ndarray) -> np.ndarray:
        transformed = np.expm1(lmbda[:, None] * self.logs[rows]) / lmbda[:, None]
        return np.where(self.on.box_cox[rows, None], transformed, self.values[rows])

    def _filter(self, system: _StateSpaceModel, series: np.ndarray) -> _FilterResult:
        readout, transition, gain = system
        discount = transition - gain[:, :, None] * readout[:, None, :]
        response, discount_power = _propagate_state(
            readout, discount, series.shape[1], _STABILITY_HORIZON
        )
        first_value = series[:, :1]
        errors = series - first_value
        errors -= _causal_convolve((response @ gain[:, :, None])[:, :, 0], errors)
        is_stable = np.abs(discount_power).max(axis=(1, 2)) <= _MAX_GROWTH
        design = np.where(is_stable[:, None, None], response[:, :, : -self.n_lags], 0)
        gram = design.mT @ design
        gram += (1e-10 * gram + 1e-10) * np.eye(gram.shape[1])
        initial_state = np.linalg.solve(gram, design.mT @ errors[:, :, None])
        errors -= (design @ initial_state)[:, :, 0]
        initial_state[:, 0] += first_value
        errors[~is_stable] = np.nan
        return _FilterResult(initial_state[:, :, 0], errors, response, design, gram)

    def shape(self, points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the objective ``log(SSE) / 2``, its gradient and its approximate Hessian.

        Each coordinate perturbs the state along one direction, in proportion to one signal, and
        the impulse response propagates this to later errors. The part that refitting the initial
        state would absorb is projected out (Kaufman, 1975). The Box-Cox lambda and the damping
        parameter also affect the errors directly.
        """
        axes = np.eye(points.shape[1])
        perturbed_points = (points[:, None] + 1j * _TINY * axes).reshape(-1, len(axes))
        perturbed_params = self._parameters(perturbed_points, rows.repeat(len(axes)))
        derivatives = {
            name: value.imag / _TINY for name, value in perturbed_params.items()
        }
        params = {
            name: value.real[:: len(axes)] for name, value in perturbed_params.items()
        }
        lmbda = params["box_cox_lambda"]
        system = self._system(params)
        series = self._transformed(lmbda, rows)
        initial_state, errors, response, design, gram = self._filter(system, series)
        trend, arma_errors = self._slow_states(system, initial_state, errors)

        directions = self._gains(derivatives)[1].reshape(len(rows), len(axes), -1)
        directions[:, [0, 2]] = system.gain[:, None]
        directions[:, 2, :2] -= 1
        signals = np.repeat(arma_errors[:, None], len(axes), axis=1)
        box_cox_derivative = (
            self.logs[rows] * series + (self.logs[rows] - series) / lmbda[:, None]
        )
        signals[:, 0] = (
            box_cox_derivative * derivatives["box_cox_lambda"][0 :: len(axes), None]
        )
        signals[:, 2] = -trend * derivatives["phi"][2 :: len(axes), None]
        signals[:, -self.n_lags :] = errors[:, None]

        jacobian = -_causal_convolve(directions @ response.mT, signals)
        jacobian[:, [0, 2]] += signals[:, [0, 2]]
        jacobian[~self.free[rows]] = 0
        jacobian -= np.linalg.solve(gram, (jacobian @ design).mT).mT @ design.mT
        sse = (errors**2).sum(axis=1)
        gradient = (jacobian @ errors[:, :, None])[:, :, 0] / sse[:, None]
        return np.log(sse) / 2, gradient, jacobian @ jacobian.mT / sse[:, None, None]

    def _slow_states(
        self, system: _StateSpaceModel, initial_state: np.ndarray, errors: np.ndarray
    ):
        """Return the trend and ARMA error for each period; they depend on no other state."""
        indices = [1, *range(-self.n_lags, 0)]
        n = errors.shape[1]
        transition = np.ascontiguousarray(
            system.transition[:, indices][:, :, indices].mT
        )
        responses, _ = _propagate_state(
            np.ascontiguousarray(system.gain[:, indices]), transition, n
        )
        paths = _causal_convolve(responses.mT[:, :2], errors[:, None])
        damped_initial_trend = initial_state[:, 1:2] * transition[
            :, 0, :1
        ] ** np.arange(n)
        return paths[:, 0] + damped_initial_trend, paths[:, 1] + errors

    def _results(
        self, points: np.ndarray, converged: np.ndarray, steps: int
    ) -> list[Fit]:
        n_rows, n = self.values.shape
        params = self._parameters(points, np.arange(n_rows))
        system = readout, transition, gain = self._system(params)
        series = self._transformed(params["box_cox_lambda"], np.arange(n_rows))
        initial_state, errors, *_ = self._filter(system, series)
        states = [np.pad(initial_state, ((0, 0), (0, self.n_lags)))]
        for error in np.pad(errors, ((0, 0), (0, steps - 1))).T:
            states.append(
                np.einsum("bij,bj->bi", transition, states[-1]) + gain * error[:, None]
            )
        predictions = np.einsum("bi,tbi->bt", readout, np.array(states))

        box_cox = self.on.box_cox[:, None]
        lmbda = params["box_cox_lambda"][:, None]
        back_transformed = np.exp(np.log1p(np.maximum(lmbda * predictions, -1)) / lmbda)
        predictions = self.scale * np.where(box_cox, back_transformed, predictions)
        state_scale = np.where(box_cox, self.scale**lmbda, self.scale)
        final_state = states[n] * state_scale
        final_state[:, :1] += box_cox * (state_scale - 1) / lmbda
        variance = np.mean(errors**2, axis=1)
        loglik = -n / 2 * (np.log(2 * np.pi * variance * self.scale[:, 0] ** 2) + 1)
        n_initial_states = initial_state.shape[1] - ~self.on.trend
        n_params = self.free.sum(axis=1) + n_initial_states + 1
        aic = 2 * (n_params - loglik)
        has_arma = self.used["ar1"] | self.used["ma1"]
        harmonic_counts = {
            f"harmonics_{season}": len(orders)
            for season, orders in self.harmonics.items()
        }

        def build_fit(row):
            if n <= (n_params if has_arma[row] else n_initial_states)[row]:
                return Fit(error="too_short")
            is_perfect_fit = variance[row] <= _PERFECT_FIT_VARIANCE
            return Fit(
                fitted=predictions[row, :n],
                forecast=predictions[row, n:],
                states=final_state[row],
                estimates=harmonic_counts
                | {
                    name: column[row]
                    for name, column in params.items()
                    if name not in self.used or self.used[name][row]
                },
                sigma2=(
                    0.0 if is_perfect_fit else variance[row] * state_scale[row, 0] ** 2
                ),
                loglik=None if is_perfect_fit else loglik[row],
                aic=None if is_perfect_fit else aic[row],
                converged=bool(converged[row] or is_perfect_fit),
            )

        return [build_fit(row) for row in range(n_rows)]
