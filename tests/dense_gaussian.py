"""Slow, dense-matrix reference implementations of SARIMA likelihoods and unit-root tests."""

from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np


class Order(NamedTuple):
    p: int
    d: int
    q: int
    sp: int = 0
    sd: int = 0
    sq: int = 0
    s: int = 12


class Evaluation(NamedTuple):
    loglik: float
    sigma2: float
    effects: np.ndarray
    fitted: np.ndarray
    forecast: np.ndarray


def factors(order: Order, coefficients) -> list[np.ndarray]:
    """Return the AR, MA, seasonal AR and seasonal MA polynomials, each in its own lag operator."""
    parts = np.split(np.asarray(coefficients), np.cumsum([order.p, order.q, order.sp]))
    return [np.r_[1, sign * part] for sign, part in zip((-1, 1, -1, 1), parts)]


def is_stationary_and_invertible(order: Order, coefficients) -> bool:
    """Return whether the model is stationary and invertible."""
    return all(
        (np.abs(np.roots(factor)) < 1).all() for factor in factors(order, coefficients)
    )


def evaluate_likelihood(
    y, order: Order, coefficients, regressors=None, constant=False, steps=3
) -> Evaluation:
    """Compute the exact likelihood, profiling out the regression effects and variance."""
    y = np.asarray(y, float)
    diff_poly = np.ones(1)
    for lag in [1] * order.d + [order.s] * order.sd:
        diff_poly = np.convolve(
            diff_poly, _expand_seasonal_polynomial(np.array([1, -1]), lag)
        )
    y_diff = np.convolve(y, diff_poly, "valid")
    n = len(y_diff)
    columns = (
        [] if regressors is None else np.asarray(regressors, float)[: len(y) + steps].T
    )
    columns = [np.convolve(column, diff_poly, "valid") for column in columns]
    design = (
        np.array(columns + [np.ones(n + steps)] * constant).reshape(-1, n + steps).T
    )

    chol, whitened = _whiten(
        order, coefficients, np.column_stack([y_diff, design[:n]]), steps
    )
    effects = np.linalg.lstsq(whitened[:, 1:], whitened[:, 0], rcond=1e-9)[0]
    residuals = whitened[:, 0] - whitened[:, 1:] @ effects
    scales = np.diag(chol)[:n]
    sigma2 = np.mean(residuals**2)
    with np.errstate(divide="ignore"):
        loglik = -n / 2 * (np.log(2 * np.pi * sigma2) + 1) - np.log(scales).sum()

    y_extended = list(y)
    for diff_forecast in design[n:] @ effects + chol[n:, :n] @ residuals:
        y_extended.append(
            diff_forecast - diff_poly[1:] @ y_extended[: -len(diff_poly) : -1]
        )
    fitted = y[-n:] - residuals * scales
    return Evaluation(loglik, sigma2, effects, fitted, np.array(y_extended[len(y) :]))


def max_perturbation_gain(y, order: Order, coefficients, regressors=None) -> float:
    """Return the largest log-likelihood gain from a feasible 0.01 step in any one coefficient."""
    baseline = evaluate_likelihood(y, order, coefficients, regressors).loglik
    gain = 0.0
    for step in (
        np.vstack([np.eye(len(coefficients)), -np.eye(len(coefficients))]) * 0.01
    ):
        if is_stationary_and_invertible(order, coefficients + step):
            gain = max(
                gain,
                evaluate_likelihood(y, order, coefficients + step, regressors).loglik
                - baseline,
            )
    return gain


def dickey_fuller_order(y) -> tuple[int, float | None, float]:
    """Return the differencing order and the last ADF test's statistic and critical value."""
    values = np.rint(np.asarray(y) * 100)
    for d in range(3):
        sample_sizes = [25, 50, 100, 250, 500]
        critical_values = [-3.60, -3.50, -3.45, -3.43, -3.42]
        statistic = _dickey_fuller_statistic(values)
        critical = np.interp(len(values) - 1, sample_sizes, critical_values)
        if statistic is None or statistic <= critical:
            break
        values = np.diff(values)
    return d, statistic, critical


def seasonal_unit_root_test(
    y, period: int = 12, max_lags: int = 3
) -> tuple[float, int]:
    """Return the t-statistic of the seasonally lagged difference and the AIC-selected lag order."""
    y = np.rint(np.asarray(y) * 100)

    def double_difference(t):
        return y[t] - y[t - 1] - y[t - period] + y[t - period - 1]

    t = np.arange(period + 1 + max_lags, len(y))
    results = []
    for n_lags in range(max_lags + 1):
        lagged = [double_difference(t - lag - 1) for lag in range(n_lags)]
        diffs = [y[t - period] - y[t - period - 1], y[t - 1] - y[t - period - 1]]
        design = np.column_stack(diffs + lagged)
        design_pinv = np.linalg.pinv(design)
        slopes = design_pinv @ double_difference(t)
        rss = np.sum((double_difference(t) - design @ slopes) ** 2)
        t_stat = slopes[0] / np.sqrt(
            rss / (len(t) - len(slopes)) * np.sum(design_pinv[0] ** 2)
        )
        results.append((len(t) * np.log(rss) + 2 * n_lags, t_stat, n_lags))
    return min(results)[1:]


def mape(actual, predicted) -> tuple[float | None, int]:
    """Return the mean absolute percentage error over non-zero actuals, and their count."""
    errors = [
        100 * abs(y - yhat) / abs(y)
        for y, yhat in zip(actual, predicted, strict=True)
        if y
    ]
    return (np.mean(errors) if errors else None), len(errors)


def _dickey_fuller_statistic(values: np.ndarray) -> float | None:
    diffs = np.diff(values)
    k = max(lags for lags in range(len(values)) if lags**3 <= len(diffs))
    rows = [[values[t], 1, t, *diffs[t - k : t]] for t in range(k, len(diffs))]
    design = np.array(rows, float)
    response = diffs[k:]
    if len(rows) <= k + 3 or not design.any(axis=0).all():
        return None
    design /= np.linalg.norm(design, axis=0)
    slopes, _, rank, _ = np.linalg.lstsq(design, response, rcond=1e-11)
    rss = np.sum((response - design @ slopes) ** 2)
    if rank < k + 3 or rss <= 1e-18 * response @ response:
        return None
    return slopes[0] / np.sqrt(
        rss / (len(rows) - rank) * np.sum(np.linalg.pinv(design)[0] ** 2)
    )


def _expand_seasonal_polynomial(polynomial: np.ndarray, period: int) -> np.ndarray:
    result = np.zeros((len(polynomial) - 1) * period + 1, polynomial.dtype)
    result[::period] = polynomial
    return result


def _whiten(order: Order, coefficients, data: np.ndarray, steps: int):
    """Return the Cholesky factor of the joint history and forecast covariance, and whitened data.

    Falls back to high-precision decimals when the covariance is too ill-conditioned for doubles.
    """
    n = len(data)
    coefficients = np.asarray(coefficients, float)
    if not order.p:
        # Without non-seasonal AR terms, any period at least this long gives the same covariances.
        order = order._replace(s=min(order.s, n + steps + order.q + 1))
    lags = np.abs(np.subtract.outer(np.arange(n + steps), np.arange(n + steps)))
    covariance = _autocovariances(order, coefficients, n + steps)[lags]
    if np.linalg.cond(covariance[:80, :80]) < 1e8 or n > 200:
        chol = np.linalg.cholesky(covariance)
        return chol, np.linalg.solve(chol[:n, :n], data)
    with localcontext(prec=60):
        as_decimal = np.vectorize(Decimal, otypes=[object])
        schur = _autocovariances(order, as_decimal(coefficients), n + steps)[lags]
        chol, whitened = np.zeros_like(schur), as_decimal(data)
        for j in range(n):
            chol[j:, j] = schur[j:, j] / schur[j, j].sqrt()
            schur[j:, j:] -= np.outer(chol[j:, j], chol[j:, j])
            whitened[j] /= chol[j, j]
            whitened[j + 1 :] -= np.outer(chol[j + 1 : n, j], whitened[j])
    return chol.astype(float), whitened.astype(float)


def _autocovariances(order: Order, coefficients: np.ndarray, n_lags: int) -> np.ndarray:
    """Solve the Yule-Walker equations of the ARMA process, then extend by recursion."""
    ar, ma, seasonal_ar, seasonal_ma = factors(order, coefficients)
    ar = np.convolve(ar, _expand_seasonal_polynomial(seasonal_ar, order.s))
    ma = np.convolve(ma, _expand_seasonal_polynomial(seasonal_ma, order.s))
    psi = []
    for term in ma:
        psi.append(term - sum(a * weight for a, weight in zip(ar[1:], psi[::-1])))
    size = max(len(ar), len(ma))
    system = np.full((size, size + 1), 0 * coefficients.sum())
    for lag in range(size):
        np.add.at(system[lag], np.abs(lag - np.arange(len(ar))), ar)
        system[lag, size] = sum(m * weight for m, weight in zip(ma[lag:], psi))
    if system.dtype == float:
        system[:, size] = np.linalg.solve(system[:, :size], system[:, size])
    for j in range(size) if system.dtype == object else ():
        pivot = j + np.abs(system[j:, j]).argmax()
        row = system[pivot] / system[pivot, j]
        system[pivot] = system[j]
        system -= np.outer(system[:, j], row)
        system[j] = row
    result = list(system[:, size])
    while len(result) < n_lags:
        result.append(-ar[1:] @ result[: -len(ar) : -1])
    return np.array(result)
