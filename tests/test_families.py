"""Tests of model searches and user-defined models, run as Spark jobs on synthetic series."""

import json
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelcast import (
    Fit,
    ForecastSpec,
    Grain,
    GridSearch,
    Sarima,
    SingleFit,
    Tbats,
    UserModel,
    forecast,
    prepare,
)
from panelcast.models.examples import drift
from panelcast.models.families import closed_form_family, standard_families
from panelcast.models.fitting import fit_candidates
from panelcast.models.unit_roots import (
    with_differencing_order,
    with_seasonal_differencing_order,
)
from panelcast.operators.series import SeriesSet
from tests.building import MONTHLY, make_charges_df, make_panel, collect_sorted_rows
from tests.comparing import assert_same_rows

NO_TOTAL_SPEC = replace(MONTHLY, total_label=None)
NOISE = np.random.default_rng(3).normal(0, 10, 120)


def test_unit_root_tests_distinguish_noise_random_walks_and_seasonal_random_walks(
    spark,
):
    cases = {
        "noise": (lambda shocks: shocks, (0, 0)),
        "seasonal walk": (
            lambda shocks: shocks.reshape(-1, 12).cumsum(axis=0).ravel(),
            (0, 1),
        ),
        "walk": (np.cumsum, (1, 0)),
    }
    draws = np.random.default_rng(3).normal(0, 10, (60, 120))
    series = {
        f"{name}/{index}": 500 + generate(shocks)
        for name, (generate, _) in cases.items()
        for index, shocks in enumerate(draws)
    }
    refit_df = (
        make_panel(spark, series, NO_TOTAL_SPEC)
        .series()
        .both_stages()
        .filter("stage = 'refit'")
    )
    orders_df = with_differencing_order(
        with_seasonal_differencing_order(refit_df, 12), 12
    )
    actual = collect_sorted_rows(orders_df, "series_id", "d", "sd")
    # Each test has a 5% error rate by design, so only the overall accuracy can be asserted.
    for name, (_, expected) in cases.items():
        assert (
            np.mean([row[1:] == expected for row in actual if row[0].startswith(name)])
            >= 0.85
        )


@pytest.mark.parametrize("family", ["auto.arima", "auto.sarima"])
def test_stepwise_search_evaluates_all_neighbours_and_refits_on_full_history(
    spark, family
):
    smooth = 500 + np.convolve(NOISE, [1, 0.8, 0.5], "valid")[:60].cumsum()
    shifted = smooth + 400 * (np.arange(60) >= 57)
    series = make_panel(
        spark, {"smooth": smooth, "shifted": shifted}, NO_TOTAL_SPEC
    ).series()
    result = standard_families()[family].run(series)
    aic_by_candidate = {}
    for row in result.candidates.collect():
        key = (row.series_id, row.stage, *json.loads(row.params).values())
        assert key not in aic_by_candidate
        aic_by_candidate[key] = row.aic
    arma_pairs = [("p", "q")] + [("sp", "sq")] * (family == "auto.sarima")
    for row in result.chosen.collect():
        best = row.params.asDict()
        neighbours = [
            best | {ar: best[ar] + ar_delta, ma: best[ma] + ma_delta}
            for (ar, ma), ar_delta, ma_delta in product(
                arma_pairs, (-1, 0, 1), (-1, 0, 1)
            )
        ]
        neighbours += [best | {"constant": 1 - best["constant"]}] * (
            best["d"] + best["sd"] < 2
        )
        for order in neighbours:
            if all(0 <= order[name] <= 5 for name in ("p", "q", "sp", "sq")):
                assert (
                    aic_by_candidate[row.series_id, row.stage, *order.values()]
                    >= row.aic
                )
    shifted_row, smooth_row = collect_sorted_rows(
        result.outcomes, "series_id", "holdout_yhat", "future_yhat"
    )
    assert (
        shifted_row[1] == smooth_row[1] and shifted_row[2][0] > smooth_row[2][0] + 200
    )


def test_sarima_leaderboard_matches_sql_for_closed_form_orders(spark):
    series = make_panel(spark, {"long": 300 + NOISE[:42], "short": NOISE[:10]}).series()
    sql_family = closed_form_family()
    columns = ("series_id", "candidate_id", "rank", "adj_mape", "holdout_yhat", "error")
    leaderboards = (
        family.leaderboard(series).select(*columns).toArrow()
        for family in (sql_family, replace(sql_family, model=Sarima()))
    )
    assert_same_rows(*leaderboards)


def test_holdout_values_do_not_leak_into_backtest_fit(spark):
    values = 300 + NOISE[:30]
    series = make_panel(
        spark, {"A": values, "B": [*values[:-3], -1, 0, 9999]}, NO_TOTAL_SPEC
    ).series()
    fits_df = standard_families()["tbats"].backtest(series)
    actual = collect_sorted_rows(
        fits_df, "series_id", "candidate_id", "fitted", "holdout_yhat"
    )
    assert [row[1:] for row in actual[:16]] == [row[1:] for row in actual[16:]]


def test_model_failures_are_isolated_per_series(spark):
    def fit_or_fail(task):
        first = task.history[0]
        if first == 1:
            raise ArithmeticError("no good")
        return Fit(forecast={2: [1.0], 3: [float("nan")] * 3}.get(first, [first] * 3))

    panel = make_panel(
        spark, {str(first): [first] * 9 for first in (1, 2, 3, 4)}, NO_TOTAL_SPEC
    )
    result = forecast(panel, SingleFit("fragile", UserModel(fit_or_fail)))
    assert collect_sorted_rows(result.metrics, "series_id", "status", "error") == [
        ("1", "failed", "ArithmeticError: no good"),
        ("2", "failed", "wrong_length"),
        ("3", "failed", "not_finite"),
        ("4", "ok", None),
    ]
    assert result.predictions.count() == 4 * 6


def test_failed_refit_is_excluded_from_ensemble_and_not_replaced(spark):
    def fit_constant(task):
        level = task.params["level"]
        if level == 10 and len(task.history) == 9:
            return Fit(error="refit only")
        return Fit(fitted=[level] * len(task.history), forecast=[level] * task.steps)

    grid = {
        candidate_id: {"level": level}
        for candidate_id, level in enumerate([10, 12, 20])
    }
    family = GridSearch(
        "flat", UserModel(fit_constant), grid, backtest_members=2, forecast_members=2
    )
    result = forecast(make_panel(spark, {"A": [10] * 9}, NO_TOTAL_SPEC), family)
    actual = collect_sorted_rows(
        result.outcomes, "member_ids", "holdout_yhat", "future_yhat"
    )
    assert actual == [([0, 1], [11] * 3, [12] * 3)]
    metrics = collect_sorted_rows(
        result.metrics, "status", "n_members", "n_future_members", "refit_error"
    )
    assert metrics == [("ok", 2, 1, "refit only")]
    refit_df = result.candidates.filter("stage = 'refit'")
    assert collect_sorted_rows(refit_df, "candidate_id", "error") == [
        (0, "refit only"),
        (1, None),
    ]


def test_tbats_selects_high_harmonics_and_arma_orders_above_one(spark):
    time = np.arange(263)
    shocks = np.random.default_rng(0).normal(0, 3, 263)
    seasonal = 1000 + sum(
        60 * np.sin(2 * np.pi * j * time / 52 + j) for j in (1, 2, 3, 5, 6, 7)
    )
    ar2_values = list(shocks[:2])
    for shock in shocks[2:]:
        ar2_values.append(0.3 * ar2_values[-1] - 0.85 * ar2_values[-2] + shock)
    rows = [("waves", seasonal + shocks), ("echo", 1000 + np.array(ar2_values))]
    table = pa.table(
        {"series_id": [name for name, _ in rows], "y": [y[:-3] for _, y in rows]}
    )
    series = SeriesSet(spark.createDataFrame(table), ["series_id"], Grain.WEEKLY)
    candidates = {0: {"arma_errors": 1, "box_cox": 0, "trend": 0, "damped": 0}}
    fit_rows = fit_candidates(series, Tbats((13, 52)), candidates).collect()
    fits = {row.series_id: row for row in fit_rows}
    assert fits["waves"].estimates["harmonics_52"] >= 6
    assert fits["waves"].forecast == pytest.approx(seasonal[-3:], abs=4)
    assert fits["echo"].estimates["ar2"] == pytest.approx(-0.85, abs=0.15)
    assert all(row.converged for row in fits.values())


def test_holdout_and_horizon_are_independent(spark):
    panel = make_panel(spark, {"A": range(1, 12)}, NO_TOTAL_SPEC)
    result = forecast(
        panel, SingleFit("drift", UserModel(drift)), spec=ForecastSpec(1, 2)
    )
    assert collect_sorted_rows(
        result.predictions.filter("step > 0"), "ds", "segment", "step", "y", "yhat"
    ) == [
        ("2019-11-30", "holdout", 1, 11, 11),
        ("2019-12-31", "future", 1, None, 12),
        ("2020-01-31", "future", 2, None, 13),
    ]


def test_user_model_receives_past_and_future_holiday_regressors(spark):
    def forecast_major_holidays(task):
        return Fit(forecast=task.regressors[len(task.history) :, 1])

    family = SingleFit(
        "holidays", UserModel(forecast_major_holidays, uses_holidays=True)
    )
    result = forecast(make_panel(spark, {"A": range(9)}, NO_TOTAL_SPEC), family)
    assert collect_sorted_rows(result.outcomes, "holdout_yhat", "future_yhat") == [
        ([1, 0, 1], [0, 1, 1])
    ]


@pytest.mark.parametrize("grain", [Grain.DAILY, Grain.WEEKLY])
def test_seasonal_periods_and_forecast_dates_match_grain(spark, grain):
    days = [date(2019, 1, 7) + timedelta(offset) for offset in range(329)]
    noise = np.random.default_rng(5).normal(0, 1, len(days))
    rows = [
        (str(day), "A", 100.0 + 20 * day.weekday() + e) for day, e in zip(days, noise)
    ]
    spec = replace(NO_TOTAL_SPEC, grain=grain, end_cutoff=1)
    result = forecast(
        prepare({"charges": make_charges_df(spark, rows)}, spec),
        ["auto.sarima", "tbats"],
    )
    expected = {
        Grain.DAILY: {"2019-12-02": 100, "2019-12-03": 120, "2019-12-04": 140},
        Grain.WEEKLY: {"2019-12-08": 1120, "2019-12-15": 1120, "2019-12-22": 1120},
    }[grain]
    for model in ("auto.sarima", "tbats"):
        actual = collect_sorted_rows(
            result.future.filter(f"model = '{model}'"), "ds", "yhat"
        )
        assert dict(actual) == pytest.approx(expected, rel=0.03)


def test_rejects_unknown_model_family(spark):
    with pytest.raises(ValueError, match="Unknown model family 'arima'"):
        forecast(make_panel(spark, {"A": range(9)}), "arima")
