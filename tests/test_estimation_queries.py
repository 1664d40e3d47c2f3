"""Tests of model families fitted on full tables against a dense Gaussian reference."""

import json
import math
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest

from panelcast import FitTask, Sarima
from panelcast.queries import backtests_sql, estimation
from panelcast.queries.shared_sql import (
    CHARGE_POSTINGS,
    PERIOD_END,
    holiday_ctes,
    periods,
)
from tests.awkward_tables import write_top_entity_tables
from tests.comparing import run_sql
from tests.dense_gaussian import (
    Order,
    max_perturbation_gain,
    dickey_fuller_order,
    evaluate_likelihood,
    is_stationary_and_invertible,
    mape,
    seasonal_unit_root_test,
)
from tests.plain_tbats import ReferenceTbats

ORDER_RANGES = (range(4), range(2), range(4), range(3), range(2), range(3), (3, 6, 12))
ORDER_GRID = [Order(*order) for order in product(*ORDER_RANGES)]
FAMILIES = {"auto.arima", "auto.sarima", "sarima", "sarimax", "tbats"}


@pytest.fixture(scope="module")
def tables(awkward_tables):
    return awkward_tables


@pytest.fixture(scope="module")
def rows_of(spark, tables):
    return cache(lambda query: query(spark, tables).collect())


@pytest.fixture(scope="module")
def few_entities(small_tables, tmp_path_factory):
    return write_top_entity_tables(small_tables, tmp_path_factory.mktemp("few"))


@cache
def eligible_series(
    tables: str, grain: str = "month"
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return each eligible series' values, with holiday counts extending three periods ahead."""
    statement = f"""
        WITH {CHARGE_POSTINGS}, {periods(PERIOD_END[grain])}, {holiday_ctes(PERIOD_END[grain])}
        SELECT series_id, ys, (
            SELECT list([minor_holiday, major_holiday, observed_holiday] ORDER BY ds)
            FROM holiday_counts WHERE ds BETWEEN opens AND closes + 100)[:len(ys) + 3] AS counts
        FROM (SELECT series_id, list(y / 100 ORDER BY ds) AS ys, min(ds) AS opens, max(ds) AS closes
              FROM periods WHERE eligible GROUP BY ALL)"""
    rows = run_sql(statement, tables).to_pylist()
    return {
        row["series_id"]: (np.array(row["ys"]), np.array(row["counts"])) for row in rows
    }


def get_long_positive_series(tables: str) -> dict[str, np.ndarray]:
    series = eligible_series(tables).items()
    return {
        series_id: y
        for series_id, (y, _) in series
        if len(y) >= 48 and y.min() > 0 and np.ptp(y)
    }


def group_by_series(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["series_id"]].append(row)
    return groups


def assert_close(actual, expected, scale):
    np.testing.assert_allclose(
        actual, expected, rtol=1e-5, atol=1e-6 * np.abs(scale).max() + 1e-9
    )


def approx_or_none(expected, **tolerance):
    return None if expected is None else pytest.approx(expected, **tolerance)


def assert_local_maximum(row, y, order, regressors):
    exact = evaluate_likelihood(y, order, row.coefficients, regressors)
    assert is_stationary_and_invertible(order, row.coefficients)
    if row.loglik is None:
        assert row.sigma2 == 0 and exact.sigma2 < 1e-12
    else:
        assert row.loglik == pytest.approx(exact.loglik, abs=1e-4)
        assert row.sigma2 == pytest.approx(exact.sigma2, rel=1e-5)
        zeros = np.zeros(len(row.coefficients))
        assert (
            row.loglik >= evaluate_likelihood(y, order, zeros, regressors).loglik - 1e-6
        )
        assert (
            max_perturbation_gain(y, order, np.array(row.coefficients), regressors)
            <= 0.05
        )
    if regressors is not None:
        assert_close(row.effects, exact.effects, y)
    return exact


def assert_scores(row, y, fitted):
    train_mape, n_train = mape(y[len(y) - 3 - len(fitted) : -3], fitted)
    val_mape, n_val = mape(y[-3:], row.holdout_yhat)
    assert row.train_mape == approx_or_none(train_mape, abs=0.0051, rel=1e-6)
    assert row.val_mape == approx_or_none(val_mape, abs=0.0051)
    if n_train and n_val:
        weighted_mape = (row.train_mape * n_train + row.val_mape * n_val) / (
            n_train + n_val
        )
        assert row.adj_mape == pytest.approx(weighted_mape)
    else:
        assert row.adj_mape is None


def assert_in_rank_order(rows):
    def sort_key(row):
        return (
            math.inf if row.adj_mape is None else round(row.adj_mape, 9),
            row.candidate_id,
        )

    assert [row.rank for row in sorted(rows, key=sort_key)] == list(
        range(1, len(rows) + 1)
    )


def median_ape_relative_to_naive(rows, tables) -> float:
    series = get_long_positive_series(tables)
    naive_errors = [
        100 * abs(actual - y[-4]) / actual for y in series.values() for actual in y[-3:]
    ]
    errors = [
        row.ape for row in rows if row.series_id in series and row.segment == "holdout"
    ]
    return np.median(errors) / np.median(naive_errors)


@pytest.mark.parametrize("query", [estimation.sarima_fit, estimation.sarimax_fit])
def test_configured_orders_maximize_exact_likelihood(rows_of, tables, query):
    n_effects = 3 * (query is estimation.sarimax_fit)
    order_rows = run_sql("FROM sarima_orders", tables).to_pylist()
    orders = {entry.pop("order_id"): Order(**entry) for entry in order_rows}
    rows = rows_of(query)
    series = eligible_series(tables)
    assert sorted((row.series_id, row.order_id) for row in rows) == sorted(
        product(series, orders)
    )
    for row in rows:
        (y, counts), order = series[row.series_id], orders[row.order_id]
        p, d, q, sp, sd, sq, s = order
        if (
            None in order
            or min(order) < 0
            or s < 2
            or (sp and p >= s)
            or (sq and q >= s)
        ):
            assert (row.status, row.yhat, row.coefficients) == (
                "invalid_order",
                None,
                None,
            )
        elif len(y) - d - sd * s <= p + q + sp + sq + n_effects:
            assert (row.status, row.yhat, row.coefficients) == ("too_short", None, None)
        else:
            assert row.status == "ok"
            exact = assert_local_maximum(row, y, order, counts if n_effects else None)
            assert_close(row.yhat, exact.forecast, y)
            if row.loglik is not None:
                n_params = len(row.coefficients) + n_effects + 1
                assert row.aic == pytest.approx(2 * n_params - 2 * row.loglik)


@pytest.mark.parametrize("query", [estimation.sarima_search, estimation.sarimax_search])
def test_top_grid_candidates_match_reference_and_outperform_closed_form(
    rows_of, tables, query
):
    n_effects = 3 * (query is estimation.sarimax_search)
    baseline = run_sql(backtests_sql.LEADERBOARD, tables).to_pylist()
    baseline = {(row["series_id"], row["rank"]): row["adj_mape"] for row in baseline}
    for series_id, rows in group_by_series(rows_of(query)).items():
        y, counts = eligible_series(tables)[series_id]
        assert len(rows) == 6
        assert_in_rank_order(rows)
        tasks = [
            FitTask(y, counts[:, :n_effects], ORDER_GRID[r.candidate_id]._asdict(), 3)
            for r in rows
        ]
        for row, refit in zip(rows, Sarima().kernel()(tasks)):
            order = ORDER_GRID[row.candidate_id]
            exact_refit = evaluate_likelihood(
                y, order, refit.coefficients, counts if n_effects else None
            )
            assert_close(row.future_yhat, exact_refit.forecast, y)
            exact = evaluate_likelihood(
                y[:-3], order, row.coefficients, counts if n_effects else None
            )
            assert is_stationary_and_invertible(order, row.coefficients)
            if row.rank == 1 and row.aic is not None:
                regressors = counts if n_effects else None
                assert (
                    max_perturbation_gain(
                        y[:-3], order, np.array(row.coefficients), regressors
                    )
                    <= 0.05
                )
            assert row.holdout_y == list(y[-3:])
            assert_close(row.holdout_yhat, exact.forecast, y)
            assert_scores(row, y, exact.fitted[order.s * (1 - order.sd) :])
            if row.aic is not None:
                n_params = len(row.coefficients) + n_effects + 1
                assert row.aic == pytest.approx(
                    2 * n_params - 2 * exact.loglik, abs=1e-3
                )
            if not n_effects and baseline[series_id, row.rank] is not None:
                assert row.adj_mape <= baseline[series_id, row.rank] + 1e-9
    long_series = get_long_positive_series(tables)
    best_rows = [
        row for row in rows_of(query) if row.rank == 1 and row.series_id in long_series
    ]
    assert (
        np.mean([row.adj_mape < baseline[row.series_id, 1] for row in best_rows]) >= 0.5
    )


@pytest.mark.parametrize("query", [estimation.auto_arima, estimation.auto_sarima])
def test_stepwise_results_match_reference_and_do_not_exceed_initial_aic(
    rows_of, tables, query
):
    rows = rows_of(query)
    series = eligible_series(tables)
    assert len(rows) == 2 * len(series)
    for row in rows:
        y = series[row.series_id][0][: -3 if row.stage == "backtest" else None]
        order = Order(**{name: row[name] for name in Order._fields if name in row})
        has_constant = row.constant is not None
        exact = evaluate_likelihood(y, order, row.coefficients, constant=has_constant)
        assert row.n_obs == len(y) and is_stationary_and_invertible(
            order, row.coefficients
        )
        assert row.d == dickey_fuller_order(y[12:] - y[:-12] if order.sd else y)[0]
        assert_close(row.yhat, exact.forecast, y)
        assert_close([row.constant] * has_constant, exact.effects, y)
        if row.aic is not None:
            n_params = len(row.coefficients) + has_constant + 1
            assert row.aic == pytest.approx(2 * n_params - 2 * exact.loglik, abs=1e-3)
            allows_constant = order.d + order.sd < 2
            initial = evaluate_likelihood(
                y, Order(0, order.d, 0, sd=order.sd), [], constant=allows_constant
            )
            assert row.aic <= 2 * (1 + allows_constant) - 2 * initial.loglik + 1e-6


def test_differencing_orders_match_direct_regression(rows_of, tables):
    for row in rows_of(estimation.adf_differencing_order):
        y = eligible_series(tables)[row.series_id][0][
            : -3 if row.stage == "backtest" else None
        ]
        d, statistic, critical_value = dickey_fuller_order(y)
        assert (row.d, row.critical_value) == (d, pytest.approx(critical_value))
        assert row.statistic == approx_or_none(statistic, rel=1e-6, abs=1e-9)


def test_seasonal_differencing_order_matches_unit_root_test(rows_of, tables):
    rows = rows_of(estimation.seasonal_differencing_order)
    assert len(rows) == 2 * len(eligible_series(tables))
    selected_sd = {
        (row.series_id, row.stage): row.sd for row in rows_of(estimation.auto_sarima)
    }
    for row in rows:
        assert row.sd == (
            row.statistic is not None and row.statistic >= row.critical_value
        )
        assert row.sd == selected_sd[row.series_id, row.stage]
        assert row.n_obs >= 36 or row.statistic is None
        if row.statistic is not None and row.series_id in get_long_positive_series(
            tables
        ):
            y = get_long_positive_series(tables)[row.series_id][: row.n_obs]
            assert (row.statistic, row.n_lags) == pytest.approx(
                seasonal_unit_root_test(y)
            )


def test_holiday_effects_are_minimum_norm_least_squares(rows_of, tables):
    rows = rows_of(estimation.holiday_effects)
    assert len(rows) == 3 * len(eligible_series(tables))
    for row in rows:
        y, counts = eligible_series(tables)[row.series_id]
        effects = np.linalg.lstsq(np.diff(counts[:-3], axis=0), np.diff(y), rcond=None)[
            0
        ]
        assert_close(
            [row.minor_effect, row.major_effect, row.observed_effect], effects, 1
        )
        assert_close(row.yhat, y[-1] + effects @ (counts[row.step - 4] - counts[-4]), 1)


def test_daily_model_maximizes_exact_likelihood(rows_of, tables):
    series = eligible_series(tables, "day")
    results = rows_of(estimation.daily_holiday_forecast)
    assert len(results) == 3 * len(series)
    for series_id, rows in group_by_series(results).items():
        y, holiday_flags = series[series_id]
        exact = assert_local_maximum(
            rows[0], y, Order(1, 0, 0, 0, 1, 1, 7), holiday_flags
        )
        assert_close(
            [row.yhat for row in rows],
            [exact.forecast[row.step - 1] for row in rows],
            y,
        )


def test_tbats_scores_are_consistent_with_predictions(rows_of, tables):
    beats_baseline = []
    for series_id, rows in group_by_series(rows_of(estimation.tbats_search)).items():
        y = eligible_series(tables)[series_id][0]
        rows.sort(key=lambda row: row.candidate_id)
        assert [row.candidate_id for row in rows] == list(range(16))
        assert_in_rank_order(rows)
        for row in rows:
            assert (row.future_yhat is not None) == (row.rank <= 6)
            if row.fitted_yhat is not None:
                assert len(row.fitted_yhat) == row.n_train == len(y) - 3
                assert_scores(row, y, row.fitted_yhat)
        for damped_without_trend, undamped in zip(rows[2::4], rows[3::4]):
            assert damped_without_trend.holdout_yhat == undamped.holdout_yhat
        if series_id in get_long_positive_series(tables):
            random_walk_mape = mape(y[4:], [*y[3:-4], *[y[-4]] * 3])[0]
            beats_baseline.append(min(row.adj_mape for row in rows) < random_walk_mape)
    assert np.mean(beats_baseline) >= 0.5


def test_tbats_fits_match_reference_implementation(rows_of, tables):
    rows = rows_of(estimation.tbats_fit)
    assert sorted(row.series_id for row in rows) == sorted(eligible_series(tables))
    assert all(
        row.status == "ok" and np.isfinite([*row.yhat, *row.states]).all()
        for row in rows
    )
    for row in rows:
        y = eligible_series(tables)[row.series_id][0]
        with np.errstate(divide="ignore"):
            aic, states, forecast = ReferenceTbats(
                json.loads(row.parameters), (3, 12)
            ).fit(y, 3)
        assert_close(row.yhat, forecast, y)
        if row.aic is not None:
            assert row.aic == pytest.approx(aic, abs=0.01)
            assert_close(row.states[:4], states[:4], states)


def test_reduced_grid_averages_ensemble_members(rows_of, tables):
    rows = rows_of(estimation.forecast_reduced_grid)
    assert len(rows) == 6 * len(eligible_series(tables))
    for row in rows:
        if row.member_ids is None:
            assert row.yhat is None and row.member_yhat is None
        else:
            assert all(
                max(ORDER_GRID[member_id][:6]) <= 1 for member_id in row.member_ids
            )
            assert row.yhat == pytest.approx(np.mean(row.member_yhat), abs=1e-6)
    assert median_ape_relative_to_naive(rows, tables) <= 1.5


def test_all_families_cover_every_series_and_stay_within_twice_naive_error(
    rows_of, tables
):
    rows = rows_of(estimation.forecast_all_families)
    assert len(rows) == 30 * len(eligible_series(tables))
    assert all((row.status == "ok") == (row.yhat is not None) for row in rows)
    assert all(
        row.status == "ok"
        for row in rows
        if row.series_id in get_long_positive_series(tables)
    )
    for family in FAMILIES:
        assert (
            median_ape_relative_to_naive(
                [row for row in rows if row.model == family], tables
            )
            <= 2
        )


def test_single_entity_forecasts_match_full_run(rows_of, tables):
    y = eligible_series(tables)[estimation.FLAGSHIP_ENTITY][0]
    full_run = group_by_series(rows_of(estimation.forecast_all_families))[
        estimation.FLAGSHIP_ENTITY
    ]
    rows = rows_of(estimation.forecast_one_entity)
    assert {row.model for row in rows} == FAMILIES
    for row in rows:
        assert (row.status, row.n_train, row.holdout_y) == (
            "ok",
            len(y) - 3,
            list(y[-3:]),
        )
        assert row.seconds > 0 and row.train_params and row.refit_params
        steps = sorted(
            (step.ds, step.yhat) for step in full_run if step.model == row.model
        )
        assert row.holdout_yhat + row.future_yhat == [yhat for _, yhat in steps]


def test_weekly_families_average_ensemble_members_and_stay_within_twice_naive_error(
    spark, small_tables, tmp_path
):
    tables = write_top_entity_tables(
        small_tables.removesuffix("sf0.001") + "sf0.01", tmp_path, 5
    )
    series = eligible_series(tables, "week")
    assert sum(len(y) >= 208 and y.min() > 0 for y, _ in series.values()) >= 5
    rows = estimation.weekly_all_families(spark, tables).collect()
    assert len(rows) == 30 * len(series) and {row.status for row in rows} == {"ok"}
    for row in rows:
        y = series[row.series_id][0]
        assert row.ds.isoweekday() == 7
        if row.model.startswith("auto"):
            assert row.member_ids is row.member_n_scored is row.member_yhat is None
            continue
        assert len(row.member_ids) == (
            4 if (row.model, row.segment) == ("tbats", "holdout") else 6
        )
        assert row.yhat == pytest.approx(np.mean(row.member_yhat))
        for member_id, n_scored in zip(
            row.member_ids, row.member_n_scored, strict=True
        ):
            burn_in = (
                0
                if row.model == "tbats"
                else ORDER_GRID[member_id].s * 13 // 3 + ORDER_GRID[member_id].d
            )
            assert n_scored == np.count_nonzero(y[burn_in:-3])
    naive_errors = [
        100 * abs(1 - y[-4] / actual)
        for y, _ in series.values()
        for actual in y[-3:]
        if actual
    ]
    for family in FAMILIES:
        errors = [
            row.ape for row in rows if row.model == family and row.ape is not None
        ]
        assert np.median(errors) <= 2 * np.median(naive_errors)
