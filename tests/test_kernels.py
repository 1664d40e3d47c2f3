"""Numerical tests for the fitting kernels, using series simulated from known models."""

import resource
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from itertools import product
from multiprocessing import get_context

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast import Fit, FitTask, Sarima, Tbats
from panelcast.kernels import arma
from panelcast.kernels import polynomials as poly
from panelcast.kernels.likelihood import LikelihoodBatch
from panelcast.kernels.tbats import TbatsBatch, fit_tbats
from panelcast.models.grids import sarima_grid
from tests.dense_gaussian import (
    Order,
    max_perturbation_gain,
    evaluate_likelihood,
    is_stationary_and_invertible,
)

LINEAR_TREND_PARAMS = {
    "box_cox": 0,
    "trend": 1,
    "damped": 0,
    "harmonics": [1, 1],
    "p": 0,
    "q": 0,
}
TBATS = partial(fit_tbats, available=Tbats().harmonics, max_steps=Tbats.max_steps)
TBATS_STRUCTURES = [
    LINEAR_TREND_PARAMS | {"box_cox": box_cox, "damped": damped, "p": p, "q": q}
    for box_cox, damped, p, q in product(range(2), range(2), range(3), range(2))
]


def make_fit_task(history, params: dict, regressors=None) -> FitTask:
    regressors = np.empty((len(history) + 3, 0)) if regressors is None else regressors
    return FitTask(np.asarray(history, float), regressors, params, 3)


def fit(history, order: Order, regressors=None) -> Fit:
    return Sarima().kernel()([make_fit_task(history, order._asdict(), regressors)])[0]


def simulate_arma(
    n: int, ar: float = 0.0, ma: float = 0.0, seed: int = 1
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n + 1)
    values = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        values.append(ar * values[-1] + shock + ma * prev_shock)
    return np.array(values[1:])


def make_holiday_counts() -> np.ndarray:
    minor = [1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0]
    major = [1, 0, 0, 0, 1, 0, 1, 0, 1, 0, 1, 1]
    observed = np.arange(63) % 17 == 6
    return np.column_stack(
        [np.resize(minor, 63), np.resize(major, 63), observed]
    ).astype(float)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.floats(-0.95, 0.95), min_size=1, max_size=5))
def test_partial_autocorrelations_round_trip_through_stationary_polynomials(partials):
    coeffs = poly.from_partials(np.array(partials)[:, None])
    assert is_stationary_and_invertible(Order(len(partials), 0, 0), coeffs[:, 0])
    np.testing.assert_allclose(poly.to_partials(coeffs)[:, 0], partials, atol=1e-8)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.sampled_from(list(sarima_grid().values())), st.integers(0, 99), st.booleans())
def test_fit_matches_dense_likelihood_at_fitted_coefficients(
    params, seed, with_regressors
):
    order = Order(**params)
    y = 50 + simulate_arma(60, ar=0.6, ma=0.3, seed=seed)
    regressors = (
        np.random.default_rng(seed)
        .poisson(0.5, (63, 3 * with_regressors))
        .astype(float)
    )
    result = fit(y, order, regressors)
    expected = evaluate_likelihood(y, order, result.coefficients, regressors)
    assert result.loglik == pytest.approx(expected.loglik, abs=1e-4)
    for name in ("effects", "fitted", "forecast"):
        np.testing.assert_allclose(
            getattr(result, name), getattr(expected, name), atol=1e-4
        )


def test_recovers_known_coefficients():
    assert fit(
        simulate_arma(500, ar=0.7), Order(1, 0, 0)
    ).coefficients == pytest.approx([0.7], abs=0.08)
    assert fit(
        simulate_arma(500, ma=0.5), Order(0, 0, 1)
    ).coefficients == pytest.approx([0.5], abs=0.08)


def test_duplicate_or_zero_regressors_give_minimum_norm_effects():
    flag = (np.arange(303) % 7 == 0).astype(float)
    regressors = np.column_stack([flag, flag, 0 * flag])
    effects = fit(
        10 * flag[:300] + simulate_arma(300, ar=0.5), Order(1, 0, 0), regressors
    ).effects
    assert effects == pytest.approx([5, 5, 0], abs=0.2) and effects[2] == 0


def test_perfect_fit_has_no_likelihood_and_forecasts_constant_value():
    result = fit([1234.56] * 20, Order(1, 1, 1))
    assert (result.sigma2, result.loglik, result.aic) == (0, None, None)
    assert list(result.forecast) == [1234.56] * 3


@pytest.mark.parametrize("with_holidays", [False, True])
@pytest.mark.parametrize(
    "order", [Order(3, 0, 0, 2, 0, 0), Order(2, 0, 1, 1, 0, 1), Order(3, 0, 3, 2, 0, 2)]
)
@pytest.mark.parametrize("shape", ["flat", "straight", "cyclic", "nearly flat"])
def test_low_noise_series_converge_to_local_maximum(shape, order, with_holidays):
    y = {
        "flat": np.full(60, 1234.56),
        "straight": 100 + 7.5 * np.arange(60),
        "cyclic": 500.0 + np.resize([0, 10, 40, 20, 5, -30, 60, 0, 1, 2, 90, -8], 60),
        "nearly flat": 100_000 + simulate_arma(60),
    }[shape]
    regressors = make_holiday_counts() if with_holidays else None
    result = fit(y, order, regressors)
    assert result.converged and is_stationary_and_invertible(order, result.coefficients)
    expected = evaluate_likelihood(y, order, result.coefficients, regressors)
    assert result.loglik == pytest.approx(expected.loglik, abs=1e-4)
    assert max_perturbation_gain(y, order, result.coefficients, regressors) <= 0.05


@pytest.mark.parametrize("with_holidays", [False, True])
@pytest.mark.parametrize("noise", [0, 1])
@pytest.mark.parametrize(
    "order", [Order(1, 0, 0, 1, 0, 0, 600), Order(1, 0, 0, 0, 0, 1, 600)]
)
def test_fits_seasonal_period_ten_times_series_length(order, noise, with_holidays):
    y = 100_000 + noise * simulate_arma(60)
    regressors = make_holiday_counts() if with_holidays else None
    result = fit(y, order, regressors)
    assert (
        result.converged
        and is_stationary_and_invertible(order, result.coefficients)
        and result.coefficients[1]
    )
    expected = evaluate_likelihood(y, order, result.coefficients, regressors)
    assert [result.loglik, *result.forecast] == pytest.approx(
        [expected.loglik, *expected.forecast]
    )
    assert max_perturbation_gain(y, order, result.coefficients, regressors) <= 0.05


@pytest.mark.parametrize(
    "kind, season",
    [(arma.Process, 4), (arma.Process, 26), (arma.LongSeasonProcess, 70)],
)
def test_gradient_matches_dense_likelihood_gradient(kind, season):
    y = 50 + simulate_arma(60, ar=0.6)
    regressors = make_holiday_counts()
    rows = np.arange(1)
    order = Order(3, 1, 2, 2, 0, 1, season)
    batch = LikelihoodBatch([make_fit_task(y, order._asdict(), regressors)], kind)
    partials = np.array([[0.98, -0.5, 0.3, 0.9, -0.4, 0.7, 0.2, -0.8]]).T
    coeffs = batch.each_polynomial(poly.from_partials, partials)
    loglik, gradient, _ = batch.local_shape(coeffs, rows)

    def dense_loglik(delta: np.ndarray | float = 0) -> float:
        signed_coeffs = np.where(batch.is_ar[:, 0], 1, -1) * (coeffs[:, 0] + delta)
        return evaluate_likelihood(y, order, signed_coeffs, regressors).loglik

    expected = [
        (dense_loglik(-step) - dense_loglik(step)) / 2e-6
        for step in 1e-6 * np.eye(len(coeffs))
    ]
    assert [*loglik, *gradient[:, 0]] == pytest.approx(
        [dense_loglik(), *expected], rel=1e-5, abs=1e-4
    )


def test_warm_started_fit_is_no_worse_than_nested_fits_and_reproducible_without_search():
    y = 50 + simulate_arma(60, ar=0.6, ma=0.3)
    model = Sarima()
    params = Order(3, 0, 2, 2, 0, 1, 6)._asdict()
    warm_starts = [
        {"params": nested, **fit(y, Order(**nested))._asdict()}
        for nested in model.nested(params)
    ]
    (result,) = model.kernel()([make_fit_task(y, params)._replace(starts=warm_starts)])
    assert len(warm_starts) == 2 and result.loglik >= max(
        start["loglik"] for start in warm_starts
    )
    assert max_perturbation_gain(y, Order(**params), result.coefficients) <= 0.05
    saved_fits = [{"params": params, "coefficients": result.coefficients}]
    (reproduced,) = model.kernel()(
        [make_fit_task(y, params)._replace(starts=saved_fits, search=False)]
    )
    assert [*reproduced.fitted, *reproduced.forecast] == [
        *result.fitted,
        *result.forecast,
    ]


def test_reports_non_convergence_at_iteration_limit():
    constant_task = make_fit_task([7.0] * 60, Order(3, 0, 3, 2, 0, 2)._asdict())
    assert Sarima(max_turns=1).kernel()([constant_task])[0].converged is False
    random_walk_task = make_fit_task(
        100 + simulate_arma(60).cumsum(), LINEAR_TREND_PARAMS
    )
    assert [
        TBATS([random_walk_task], max_steps=steps)[0].converged for steps in (1, 200)
    ] == [False, True]


def test_long_seasonal_period_reaches_local_maximum_of_exact_likelihood():
    noise = simulate_arma(250, ar=0.5)
    order = Order(1, 0, 1, 1, 0, 1, 26)
    y = noise[26:] + 0.6 * noise[:-26]
    result = fit(y, order)
    assert result.loglik == pytest.approx(
        evaluate_likelihood(y, order, result.coefficients).loglik, abs=1e-6
    )
    assert max_perturbation_gain(y, order, result.coefficients) <= 0.005


@pytest.mark.parametrize(
    "kernel, grid", [(Sarima().kernel(), sarima_grid()), (TBATS, TBATS_STRUCTURES)]
)
def test_batched_and_individual_forecasts_are_identical(kernel, grid):
    sampled_keys = np.random.default_rng(0).choice(len(grid), 12, replace=False)
    tasks = [
        make_fit_task(30 + simulate_arma(40 + key % 3, ar=0.8, seed=key), grid[key])
        for key in sampled_keys
    ]
    for task, batched_fit in zip(tasks, kernel(tasks)):
        assert list(kernel([task])[0].forecast) == list(batched_fit.forecast)


@pytest.mark.parametrize("n_periods", [17, 64, 300])
@pytest.mark.parametrize(
    "params", [*TBATS_STRUCTURES[1::3], LINEAR_TREND_PARAMS | {"trend": 0, "q": 2}]
)
def test_tbats_gradient_matches_central_differences(params, n_periods):
    history = 40 + 0.1 * np.arange(n_periods) + simulate_arma(n_periods, ar=0.6)
    batch = TbatsBatch(
        [make_fit_task(history, params)], {3: (1,), 12: (1, 2)}, n_lags=2
    )
    free_mask = batch.free[0]
    point = (
        free_mask * np.r_[0.7, 0.2, 0.6, 0.4, 0.15, 0.1, 0.1, -0.1, 0.3, -0.2, 0.2, 0.1]
    )
    steps = 1e-5 * np.diag(free_mask)
    points = np.vstack([point, point + steps, point - steps])
    values, gradients, _ = batch.shape(points, np.zeros(len(points), int))
    forward, backward = np.split(values[1:], 2)
    assert gradients[0] == pytest.approx((forward - backward) / 2e-5, abs=1e-6)


def test_tbats_forecasts_trend_with_two_seasonalities():
    time = np.arange(75)
    signal = (
        1000
        + 5 * time
        + 80 * np.sin(time * np.pi / 6)
        + 30 * np.cos(time * np.pi / 1.5)
    )
    (result,) = TBATS(
        [make_fit_task(signal[:72] + 3 * simulate_arma(72), LINEAR_TREND_PARAMS)]
    )
    assert result.forecast == pytest.approx(signal[72:], abs=5)
    assert result.states[:2] == pytest.approx([1355, 5], rel=0.02)


def test_box_cox_log_transforms_exponential_growth_and_skips_series_with_zeros():
    growth = np.exp(5 + 0.06 * np.arange(63) + 0.005 * simulate_arma(63))
    with_zero = np.r_[0, growth[1:60]]
    params = LINEAR_TREND_PARAMS | {"box_cox": 1}
    positive_fit, with_zero_fit = TBATS(
        [make_fit_task(growth[:60], params), make_fit_task(with_zero, params)]
    )
    assert positive_fit.estimates["box_cox_lambda"] < 0.05
    assert positive_fit.forecast == pytest.approx(growth[60:], rel=0.03)
    assert "box_cox_lambda" not in with_zero_fit.estimates


def page_faults_per_fit() -> float:
    params = Order(2, 1, 2, 2, 0, 1, 12)._asdict()
    tasks = [
        make_fit_task(50 + simulate_arma(69, ar=0.6, seed=seed), params)
        for seed in range(600)
    ]
    faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    Sarima().kernel()(tasks)
    return (resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before) / len(
        tasks
    )


def test_optimizer_reuses_memory_across_iterations():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(page_faults_per_fit).result() < 50


def test_nonseasonal_gradient_computes_seasonal_gains_for_one_cycle_only(monkeypatch):
    batch = LikelihoodBatch(
        [make_fit_task(simulate_arma(800, ar=0.6), Order(1, 0, 1)._asdict())],
        arma.Process,
    )
    cycle_counts, original_gains = [], arma.gains

    def spy_gains(covariances, periods):
        cycle_counts.extend([periods] if np.iscomplexobj(covariances.numerator) else [])
        return original_gains(covariances, periods)

    monkeypatch.setattr(arma, "gains", spy_gains)
    coeffs = np.array([[0.4], [0.1]])
    steps = 1e-6 * np.eye(2)
    rows = np.zeros(2, int)
    _, gradient, _ = batch.local_shape(coeffs, rows[:1])
    expected = (
        batch.loglik(coeffs - steps, rows) - batch.loglik(coeffs + steps, rows)
    ) / 2e-6
    assert gradient[:, 0] == pytest.approx(expected, rel=1e-5) and cycle_counts == [1]
