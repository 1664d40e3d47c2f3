"""Automatic ARIMA order selection by stepwise search (Hyndman and Khandakar, 2008).

All series are searched in parallel. Each pass is one Spark job that fits the untried neighbours of
every search's best order. A search stops when it no longer improves, so passes keep shrinking.
"""

from dataclasses import dataclass
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.models.estimated import Sarima
from panelcast.models.fitting import FIT_COLUMNS, to_task_lists, repartition_for_fitting
from panelcast.models.grids import ORDER_FIELDS
from panelcast.models.outcomes import Family, Forecast, single_model_outcomes
from panelcast.models.unit_roots import (
    with_differencing_order,
    with_seasonal_differencing_order,
)
from panelcast.operators.densify import union_by_name
from panelcast.operators.series import SeriesSet
from panelcast.workspace import materialize, materialize_with_metrics

_PARAM_FIELDS = (*ORDER_FIELDS, "constant")
# A perfect fit has a null AIC and ranks first; a failed fit has a null score.
_PERFECT_FIT_AIC = "double('-inf')"
_SCORE = f"if(error IS NULL, coalesce(aic, {_PERFECT_FIT_AIC}), NULL)"
_SORT_KEY = f"struct(error IS NOT NULL, {_SCORE}, search_pass, params)"


@dataclass(frozen=True)
class StepwiseForecast(Forecast):
    """The results of a stepwise search."""

    chosen: DataFrame
    """The selected order (``params``) and its fit, per series and stage."""


@dataclass(frozen=True)
class StepwiseSearch(Family):
    """Greedy search that moves to the best neighbouring order while AIC decreases, per stage.

    Unit-root tests determine the differencing orders. A neighbour changes one order, or an AR order
    and its MA order together, by one, or toggles the constant. A constant is only allowed with
    fewer than two differences.

    Attributes:
        season: The season length, or None for a non-seasonal search.
        start: The initial ``(p, q, sp, sq)``. The initial model includes a constant if allowed.
        highest: The maximum ``(p, q, sp, sq)``.
        seasonal_test_lags: The maximum number of lags in the seasonal unit-root test.
    """

    name: str
    season: int | None = None
    start: tuple[int, int, int, int] = (0, 0, 0, 0)
    highest: tuple[int, int, int, int] = (5, 5, 5, 5)
    seasonal_test_lags: int = 3

    model = Sarima(optional_constant=True)

    def run(self, series: SeriesSet) -> StepwiseForecast:
        series = series.materialized()
        search_keys = [*series.keys, "stage"]
        trials = union_by_name(self._climb(series, search_keys))
        best_fit_fields = ", ".join(
            name for name in ("y", "params", *FIT_COLUMNS) if name != "seconds"
        )
        aggregations = to_aliased_columns(
            fit=f"min_by(struct({best_fit_fields}), {_SORT_KEY})",
            n_candidates="count(*)",
            seconds="sum(seconds)",
        )
        best_fits = materialize(
            trials.groupBy(*search_keys, "last_ds", "n_obs")
            .agg(*aggregations)
            .selectExpr("*", "fit.*", "to_json(fit.params) AS description")
            .drop("fit")
        )
        fit_columns = (
            "coefficients",
            "estimates",
            "aic",
            "converged",
            "error",
            "seconds",
        )
        candidates = (
            trials.select(*search_keys, "n_obs", "search_pass", "params", *fit_columns)
            .withColumns({"model": F.lit(self.name), "params": F.to_json("params")})
            .hint("rebalance")
        )
        outcomes = single_model_outcomes(best_fits, series, self.name)
        return StepwiseForecast(series, outcomes, candidates, best_fits)

    def _climb(self, series: SeriesSet, search_keys: list[str]) -> list[DataFrame]:
        """Run the search and return one DataFrame of fits per pass.

        Each search is one row holding its state and next candidate orders, so a pass depends only
        on the previous one. Only fits that improve the score retain the list of ``tried`` orders.
        """
        frontier = to_task_lists(self._first_orders(series))
        n_fits = 2 * series.count
        fits_by_pass = []
        for search_pass in count():
            task_lists = repartition_for_fitting(frontier, self.model, series, n_fits)
            fits = self.model.fit_lists(
                task_lists.withColumn("search_pass", F.lit(search_pass))
            )
            is_improved = F.expr(f"{_SCORE} < score_to_beat")
            fits = fits.withColumn("tried", F.when(is_improved, F.col("tried")))
            fits, (n_improved,) = materialize_with_metrics(
                fits, F.count_if(is_improved)
            )
            fits_by_pass.append(fits)
            if not (n_fits := n_improved * len(self._moves())):
                return fits_by_pass
            frontier = self._next_orders(fits.filter(is_improved), search_keys)

    def _first_orders(self, series: SeriesSet) -> DataFrame:
        stages = series.both_stages().drop("regressors")
        if self.season:
            stages_with_sd = with_seasonal_differencing_order(
                stages, self.season, self.seasonal_test_lags
            )
        else:
            stages_with_sd = stages.withColumns(to_column_map(sd="0"))
        order = dict.fromkeys(_PARAM_FIELDS, 0) | dict(zip(self._searched, self.start))
        order |= {"d": "d", "sd": "sd", "constant": "int(d + sd < 2)"}
        order["s"] = self.season or series.grain.main_season
        params = _as_struct(order)
        state = to_aliased_columns(
            params=params, tried=f"array({params})", score_to_beat="double('inf')"
        )
        return with_differencing_order(stages_with_sd, self.season).select(
            *stages.columns, *state
        )

    def _next_orders(
        self, improved_fits: DataFrame, search_keys: list[str]
    ) -> DataFrame:
        aggregations = to_aliased_columns(
            best=f"min_by(struct(y, tried, params), {_SORT_KEY})",
            score_to_beat=f"min({_SCORE})",
        )
        return (
            improved_fits.groupBy(*search_keys, "last_ds", "n_obs", "steps")
            .agg(*aggregations)
            .filter(f"score_to_beat > {_PERFECT_FIT_AIC}")
            .select("*", "best.*")
            .withColumns(
                to_column_map(untried=f"array_except({self._neighbours()}, tried)")
            )
            .withColumns(to_column_map(tried="concat(tried, untried)"))
            .withColumns(
                to_column_map(work="transform(untried, near -> struct(near AS params))")
            )
            .drop("best", "params", "untried")
        )

    @property
    def _searched(self) -> tuple[str, ...]:
        return ("p", "q", "sp", "sq") if self.season else ("p", "q")

    def _moves(self) -> list[dict[str, int]]:
        ar_ma_pairs = zip(self._searched[::2], self._searched[1::2])
        deltas = [delta for delta in product((-1, 0, 1), repeat=2) if any(delta)]
        moves = [dict(zip(pair, delta)) for pair in ar_ma_pairs for delta in deltas]
        moves += [{"constant": -1}, {"constant": 1}]
        return [dict.fromkeys(_PARAM_FIELDS, 0) | move for move in moves]

    def _neighbours(self) -> str:
        moves_sql = ", ".join(map(_as_struct, self._moves()))
        neighbour_sql = _as_struct(
            {name: f"params.{name} + move.{name}" for name in _PARAM_FIELDS}
        )
        limits = dict(
            zip(self._searched, self.highest), constant="int(near.d + near.sd < 2)"
        )
        within_limits = " AND ".join(
            f"near.{name} >= 0 AND near.{name} <= {limit}"
            for name, limit in limits.items()
        )
        return f"filter(transform(array({moves_sql}), move -> {neighbour_sql}), near -> {within_limits})"


def _as_struct(fields: dict[str, int | str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )
