"""Differencing-only SARIMA orders, evaluated as Spark SQL expressions.

Depending on ``(d, sd)``, ``y[t]`` is predicted as 0, ``y[t-1]``, ``y[t-s]`` or
``y[t-1] + y[t-s] - y[t-s-1]``. If the panel values are whole cents, so are the predictions.
"""

from pyspark.sql import DataFrame

from panelcast.functions.money import snap_to_cents
from panelcast.functions.sql import to_column_map
from panelcast.models.fitting import FIT_COLUMNS, Model

_DIFFERENCING_BURN_IN = "params.d + params.sd * params.s"


class ClosedForm(Model):
    """A shuffle-free model whose ``params`` has ``d`` and ``sd`` in 0..1 and season length ``s``."""

    obstacle = f"if(n_obs <= {_DIFFERENCING_BURN_IN}, 'too_short', NULL)"
    burn_in = "params.s + params.d"

    def fit(self, tasks: DataFrame) -> DataFrame:
        result_exprs = {
            "fitted": _fitted_values(),
            "forecast": f"transform(sequence(1, steps), step -> {forecast_at_step('n_obs', 'step')})",
        }
        columns = {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in FIT_COLUMNS.items()
        }
        for name, expr in result_exprs.items():
            columns[name] = f"if(n_obs > {_DIFFERENCING_BURN_IN}, {expr}, NULL)"
        columns["error"] = self.obstacle
        return tasks.drop("regressors").withColumns(to_column_map(**columns))


def _fitted_values() -> str:
    """Build SQL for the one-step-ahead predictions up to ``n_obs``.

    Three of the four cases need no arithmetic: they are zeros or a lagged slice of ``y``.
    """
    seasonal_step = _add_scaled_difference("previous", "y[at + 1]", "y[at]", "1")
    double_diff_expr = f"""transform(
        slice(y, params.s + 1, n_obs - params.s - 1), (previous, at) -> {seasonal_step})"""
    return f"""CASE WHEN params.sd = 0 AND params.d = 0 THEN array_repeat(0D, n_obs)
                    WHEN params.sd = 0 THEN slice(y, 1, n_obs - 1)
                    WHEN params.d = 0 THEN slice(y, 1, n_obs - params.s)
                    ELSE {double_diff_expr} END"""


def _add_scaled_difference(base: str, later: str, earlier: str, factor: str) -> str:
    """Build SQL for ``base + factor * (later - earlier)``, removing floating-point noise."""
    magnitude = f"abs({base}) + {factor} * (abs({later}) + abs({earlier}))"
    return (
        snap_to_cents(f"{base} + {factor} * ({later} - {earlier})", magnitude)
        + " / 100 + 0D"
    )


def forecast_at_step(n_known: str, step: str) -> str:
    """Build SQL for the forecast ``step`` periods after the first ``n_known`` values of ``y``.

    The forecast is recursive: earlier predictions replace unknown values. In closed form, this
    repeats the last observed season; with ``d`` it also adds the latest seasonal difference once
    for each full or partial season ahead.
    """
    last_value = f"get(y, {n_known} - 1)"
    seasonal_naive = f"get(y, {n_known} - params.s + ({step} - 1) % params.s)"
    seasonal_lag = f"get(y, {n_known} - 1 - params.s)"
    double_diff_expr = _add_scaled_difference(
        seasonal_naive, last_value, seasonal_lag, f"(({step} - 1) div params.s + 1)"
    )
    return f"""CASE WHEN params.sd = 0 THEN if(params.d = 0, 0D, {last_value})
                    WHEN params.d = 0 THEN {seasonal_naive}
                    ELSE {double_diff_expr} END"""
