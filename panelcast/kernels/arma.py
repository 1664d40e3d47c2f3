"""Autocovariances and exact one-step prediction errors for seasonal ARMA processes."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelcast.kernels import polynomials as poly


class Autocovariances(NamedTuple):
    """Autocovariances g, as the rational function ``g0/2 + g1*L + g2*L^2 ... = numerator / ar``.

    ``ma_lags`` is the maximum lag with nonzero autocovariance after applying the ``ar`` filter.
    """

    numerator: np.ndarray
    ar: np.ndarray
    ar_lags: np.ndarray
    ma_lags: np.ndarray


@dataclass(frozen=True)
class Process:
    """A batch of seasonal ARMA processes, each evaluated over ``periods`` time steps.

    ``factors`` holds the AR, MA, seasonal AR and seasonal MA coefficients of the given ``orders``.
    """

    factors: list[np.ndarray]
    orders: np.ndarray
    season: np.ndarray
    periods: np.ndarray

    def take(self, indices: np.ndarray) -> "Process":
        """Select the processes at the given batch indices."""
        factors = [factor.take(indices, axis=1) for factor in self.factors]
        orders = self.orders.take(indices, axis=1)
        return type(self)(factors, orders, self.season[indices], self.periods[indices])

    def covariances(self) -> Autocovariances:
        ar, ma = self._product(0), self._product(1)
        return Autocovariances(numerator(ar, ma), ar, self._lags(0), self._lags(1))

    def information(self, length: np.ndarray) -> np.ndarray:
        """Compute the coefficients' Fisher information over ``length`` periods from a zero state.

        Each coefficient perturbs the innovations through the impulse response of its own factor
        (Box and Jenkins).
        """
        lags = np.arange(length.max() + 1)[:, None]
        seasonal_lags = (
            np.arange(1 + (length // self.season).max())[:, None] * self.season
        )
        nonseasonal = _lagged_impulse_responses(*self.factors[:2], len(lags))
        seasonal = [
            np.take_along_axis(irf, np.minimum(seasonal_lags, length), 0)
            for irf in nonseasonal
        ]
        seasonal += _lagged_impulse_responses(*self.factors[2:], len(seasonal_lags))
        fisher = np.empty((len(seasonal), len(seasonal), len(length)))
        for responses, lag_grid, start in (
            (nonseasonal, lags, 0),
            (seasonal, seasonal_lags, len(nonseasonal)),
        ):
            remaining_periods = np.maximum(length - lag_grid, 0.0)
            for row in range(start, len(responses)):
                weighted = responses[row] * remaining_periods
                for col in range(row + 1):
                    fisher[row, col] = fisher[col, row] = poly.dot(
                        weighted, responses[col]
                    )
        return fisher

    def amplification(self) -> np.ndarray:
        """Estimate the factor by which filtering amplifies rounding errors.

        Errors scale with the process variance and grow when the MA polynomial is inverted.
        """
        time = np.arange(self.periods.max())[:, None]
        seasonal_response = self._yearly_echo()
        impulses = np.zeros((len(time) + 1, len(self.season)))
        seasonal_lags = np.arange(len(seasonal_response))[:, None] * self.season
        np.put_along_axis(
            impulses, np.minimum(seasonal_lags, len(time)), seasonal_response, axis=0
        )
        response = poly.apply_inverse(self.factors[1], impulses[:-1]) * (
            time < self.periods
        )
        return self._ar_variance() * self._ma_variance() * poly.dot(response, response)

    def amplification_bound(self) -> np.ndarray:
        """Compute a cheap upper bound on :meth:`amplification`, treating each factor separately."""
        ar, ma, seasonal_ar, _ = self.factors
        stability_margin = 1 - np.minimum(np.abs(poly.to_partials(seasonal_ar)), 1)
        peak_gain = np.abs(self._yearly_echo()).cumsum(axis=0)[-1] / np.prod(
            stability_margin, axis=0
        )
        return (
            poly.variance(ar) * self._ma_variance() * poly.variance(ma) * peak_gain**2
        )

    def _yearly_echo(self) -> np.ndarray:
        n_seasons = self.periods // self.season
        response = poly.impulse_response(self.factors[3], n_seasons.max() + 1)
        return response * (np.arange(len(response))[:, None] <= n_seasons)

    def _ar_variance(self) -> np.ndarray:
        return poly.variance(self._product(0))

    def _ma_variance(self) -> np.ndarray:
        return (1 + sum(self.factors[1] ** 2)) * (1 + sum(self.factors[3] ** 2))

    def _lags(self, kind: int) -> np.ndarray:
        return self.orders[kind] + self.orders[kind + 2] * self.season

    def _product(self, kind: int) -> np.ndarray:
        return poly.multiply(
            *self.factors[kind::2], self.season, self._lags(kind).max()
        )


class LongSeasonProcess(Process):
    """A batch of processes evaluated over at most one season, which may be arbitrarily long.

    The polynomial product is never expanded. Only autocovariances within ``periods`` are computed:
    those of the non-seasonal factor, plus their contributions at multiples of the season length.
    """

    def covariances(self) -> Autocovariances:
        ar, ma, seasonal_ar, seasonal_ma = self.factors
        nonseasonal = numerator(ar, ma)
        seasonal = numerator(seasonal_ar, seasonal_ma)
        seasonal_tail = seasonal[1:] + seasonal[0] * poly.pad_or_truncate(
            seasonal_ar, len(seasonal) - 1
        )
        transition = advance_matrix(ar, len(nonseasonal), self.season)
        tail = poly.batch_matmul(
            evaluate_matrix_polynomial(seasonal_tail, transition), nonseasonal[:, None]
        )
        tail, _ = poly.solve(
            evaluate_matrix_polynomial(poly.to_lag_polynomial(seasonal_ar), transition),
            tail,
        )
        tail = poly.batch_matmul(
            advance_matrix(ar, len(nonseasonal), self.season - self.periods), tail
        )

        lags = np.arange(self.periods.max() + 1)[:, None]
        batch_idx = np.arange(len(self.season))
        tail = poly.apply_inverse(ar, poly.pad_or_truncate(tail[:, 0], 2 * len(lags)))
        series = (
            tail[self.periods - lags, batch_idx] + tail[self.periods + lags, batch_idx]
        )
        series[0] /= 2
        series += (
            2
            * seasonal[0]
            * poly.apply_inverse(ar, poly.pad_or_truncate(nonseasonal, len(lags)))
        )
        series[lags >= self.periods] *= 0
        return Autocovariances(series, ar[:0], 0 * self.periods, self.periods - 1)

    def _ar_variance(self) -> np.ndarray:
        nonseasonal, seasonal = map(poly.variance, self.factors[::2])
        return (
            nonseasonal * seasonal * np.minimum(1 + nonseasonal / self.season, seasonal)
        )


def gains(covariances: Autocovariances, periods: int) -> Iterator[np.ndarray]:
    """Yield each period's prediction error variance and its covariances with subsequent values.

    Implements the lattice form of the Kalman filter (Melard, 1984) for AR-filtered values. Beyond
    the AR lags, the cost per period is linear in the number of MA lags.
    """
    gain = covariances.numerator.copy()
    ar = covariances.ar
    p = len(ar)
    q = covariances.ma_lags.max()
    batch_idx = np.arange(gain.shape[1])
    lagged = poly.pad_or_truncate(gain[1:], periods + len(gain))
    lagged[:p] += gain[0] * ar
    gain[1 : p + 1] -= gain[0] * ar
    gain[0] *= 2
    for t in range(periods):
        if t < p:
            # Each process's highest-lag AR term has just cancelled; zero out its rounding error.
            gain[
                np.maximum(covariances.ma_lags + 1, covariances.ar_lags - t), batch_idx
            ] = 0
        current_gain = gain[: min(max(q, p - t) + 1, periods - t)]
        yield current_gain
        if len(current_gain) > 1:
            lagged_window = lagged[t : t + len(current_gain)]
            reflection = (lagged_window[:1] / current_gain[:1]).repeat(
                len(current_gain), axis=0
            )
            update = reflection * lagged_window
            lagged_window -= reflection * current_gain
            current_gain -= update


def innovations(
    covariances: Autocovariances, data: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prediction errors for ``data[time, column, batch]`` and their variances.

    Variances assume unit noise variance. Only the first ``length`` periods update the predictions.
    """
    errors = poly.apply(covariances.ar, data)
    variance = np.empty_like(data[:, 0])
    observed = (np.arange(len(data))[:, None] < length).astype(int)
    for t, gain in enumerate(gains(covariances, len(data))):
        variance[t] = gain[0]
        if len(gain) > 1:
            future_errors = errors[t + 1 : t + len(gain)]
            future_errors -= gain[1:, None] * (errors[t] * (observed[t] / gain[0]))
    return errors, variance


def numerator(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Compute the :class:`Autocovariances` numerator (Wilson, 1979), with one trailing zero."""
    p = len(ar)
    max_lag = max(len(ar), len(ma))
    coeffs = ar.copy()
    result = poly.pad_or_truncate(
        poly.apply(ma, poly.to_lag_polynomial(ma)[::-1])[::-1], max_lag + 2
    )
    for lag in range(max_lag - 1, 0, -1) if p else ():
        if lag < p:
            poly.step_down(coeffs, lag)
        order = min(lag, p)
        result[lag + 1 - order : lag + 1] += result[lag + 1] * coeffs[:order][::-1]
    result[0] /= 2
    _apply_reflections(result, coeffs, range(p))
    return result


def yule_walker(ar: np.ndarray, cross_cov: np.ndarray) -> np.ndarray:
    """Compute an AR process's autocovariances from its cross-covariances with future inputs."""
    p = len(ar)
    coeffs = poly.to_partials(ar)
    result = cross_cov.copy()
    _apply_reflections(result, coeffs, range(p)[::-1])
    for lag in range(1, len(result) - 1):
        order = min(lag, p)
        result[lag + 1] += sum(result[lag + 1 - order : lag + 1] * coeffs[:order][::-1])
        if lag < p:
            poly.step_up(coeffs, lag)
    return result


def advance_matrix(ar: np.ndarray, size: int, periods: np.ndarray) -> np.ndarray:
    """Return the transition matrix that advances a numerator over ``ar`` by ``periods`` steps."""
    zeros = poly.zeros((size, size, len(periods)), ar.dtype)
    power, companion = (
        zeros + np.eye(size, k=offset, dtype=int)[:, :, None] for offset in (0, 1)
    )
    companion[: len(ar), 0] = ar
    top_bit = int(periods.max() >> 1).bit_length()
    power = np.where(periods >> top_bit & 1, companion, power)
    for bit in range(top_bit)[::-1]:
        power = poly.batch_matmul(power, power)
        if (is_set := periods >> bit & 1).any():
            power = np.where(is_set, poly.batch_matmul(companion, power), power)
    return power


def evaluate_matrix_polynomial(series: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Evaluate the polynomial with coefficients ``series`` at ``matrix`` using Horner's method."""
    identity = np.eye(len(matrix), dtype=int)[:, :, None]
    result = series[-1] * identity
    for coeff in series[-2::-1]:
        result = poly.batch_matmul(matrix, result) + coeff * identity
    return result


def _apply_reflections(series: np.ndarray, partials: np.ndarray, lags: range) -> None:
    scale = 1 / np.maximum(1 - partials**2, 0)
    for lag in lags:
        series[: lag + 2] += partials[lag] * series[: lag + 2][::-1]
        series[: lag + 2] *= scale[lag]


def _lagged_impulse_responses(
    ar: np.ndarray, ma: np.ndarray, count: int
) -> list[np.ndarray]:
    """For each coefficient, return its factor's impulse response delayed to that term's lag."""
    responses, max_lag = [], max(len(ar), len(ma))
    stacked = poly.impulse_response(
        np.hstack(
            [poly.pad_or_truncate(ar, max_lag), poly.pad_or_truncate(ma, max_lag)]
        ),
        count,
    )
    for coeffs, sign, response in zip((ar, ma), (1, -1), np.hsplit(stacked, 2)):
        padded = np.vstack([0 * coeffs, sign * response])
        responses += [
            padded[start : start + count] for start in reversed(range(len(coeffs)))
        ]
    return responses
