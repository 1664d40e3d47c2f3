"""Tests for refreshing saved models and forecasting every stored configuration."""

import json
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from panelcast import ResultStore, forecast_configured
from panelcast.models.families import standard_families
from panelcast.models.grids import reduced_grid
from panelcast.queries import estimation, preparation_sql
from tests.building import (
    MONTHLY,
    make_charges_df,
    make_monthly_rows,
    collect_sorted_rows,
)
from tests.comparing import run_sql
from tests.dense_gaussian import Order, dickey_fuller_order, evaluate_likelihood, mape

SARIMA_SEARCH = replace(standard_families()["sarima"], candidates=reduced_grid())
NO_TOTAL_SPEC = replace(MONTHLY, total_label=None)
CONFIG_SCHEMA = """
    config_name string, not_include_be_list array<string>, overall_be string,
    aggregate_choice string, target_file string, target_dates string, target_value string,
    target_items string, other_target_value array<string>"""


def test_configs_are_forecast_independently_and_rerun_overwrites_only_its_results(
    spark, tmp_path
):
    def run_configs(amount: float, *configs: tuple) -> list[str]:
        source_columns = ("posted_date", "total_charge", "billing_entity", None)
        configs_df = spark.createDataFrame(
            [(*config, *source_columns) for config in configs], CONFIG_SCHEMA
        )
        charges_df = make_charges_df(
            spark,
            make_monthly_rows("A", [amount] * 12) + make_monthly_rows("B", [1] * 12),
        )
        runs = forecast_configured(
            configs_df, {"charges": charges_df}, str(tmp_path), "closed_form"
        )
        return sorted(runs)

    all_entities_config = ("both", [], "ALL", "Monthly", "charges")
    other_configs = [
        ("without B", ["B"], "ALL", "Monthly", "charges"),
        ("nobody", ["A", "B"], "ALL", "Monthly", "charges"),
        ("rejected", [], "ALL", "Monthly", "claims"),
    ]
    assert run_configs(10, all_entities_config, *other_configs) == ["both", "without B"]
    assert run_configs(20, all_entities_config) == ["both"]
    predictions_df = ResultStore(spark, str(tmp_path)).read(
        "predictions", selection="All"
    )
    totals_df = predictions_df.filter(
        "series_id = 'ALL' AND segment = 'holdout' AND step = 1"
    )
    assert collect_sorted_rows(totals_df, "dataset", "y") == [
        ("both", 21),
        ("without B", 10),
    ]


def test_each_stored_config_fits_arima_on_its_own_panel(spark, small_tables):
    panels = defaultdict(list)
    for row in (
        run_sql(preparation_sql.CONFIGURED_PANELS, small_tables)
        .sort_by("ds")
        .to_pylist()
    ):
        panels[row["config_name"], row["as_of"], row["series_id"]].append(
            (row["ds"], row["y"])
        )
    rows = estimation.forecast_from_configs(spark, small_tables).collect()
    assert {row.config_name for row in rows} == {name for name, *_ in panels}
    assert (
        len({row[:4] for row in rows})
        == len(rows)
        == 2 * len({row[:3] for row in rows})
    )
    for row in rows:
        dates, y = map(list, zip(*panels[row[:3]]))
        if row.stage == "backtest":
            assert (row.n_obs, row.ds, row.y) == (len(y) - 3, dates[-3:], y[-3:])
            assert row.test_mape == pytest.approx(mape(row.y, row.yhat)[0])
        else:
            assert (row.n_obs, row.y, row.test_mape) == (len(y), None, None)
            assert dates[-1] < row.ds[0] and len(row.ds) == len(row.yhat) == 3
        if row.aic is not None and row.n_obs < 400:
            has_constant = row.constant is not None
            order = Order(row.p, row.d, row.q)
            expected = evaluate_likelihood(
                y[: row.n_obs], order, row.coefficients, constant=has_constant
            )
            aic = 2 * (row.p + row.q + has_constant + 1 - expected.loglik)
            assert row.d == dickey_fuller_order(y[: row.n_obs])[0]
            assert [row.aic, *row.yhat] == pytest.approx(
                [aic, *expected.forecast], rel=1e-5, abs=1e-4
            )
