"""Grid search: backtest every candidate, rank them, refit the best and average their forecasts.

The holdout is used for both model selection and evaluation, so ``test_mape`` is optimistic. See
:mod:`panelcast.models.rolling` for out-of-sample errors on periods not used for selection.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import mean, elementwise_mean, tail
from panelcast.functions.errors import ape, to_two_places
from panelcast.functions.sql import to_column_map, to_aliased_columns, quoted
from panelcast.models.fitting import (
    Candidates,
    Model,
    fit_candidates,
    repartition_for_fitting,
)
from panelcast.models.outcomes import (
    Family,
    Forecast,
    to_outcomes,
    holdout_apes,
    training_apes,
)
from panelcast.operators.densify import union_by_name
from panelcast.operators.series import BACKTEST, REFIT, SeriesSet
from panelcast.workspace import materialize

_SCORE_COLUMNS = (
    "rank",
    "n_scored",
    "n_val",
    "train_mape",
    "val_mape",
    "adj_mape",
    "holdout_yhat",
)
_ESTIMATE_COLUMNS = (
    "coefficients",
    "effects",
    "estimates",
    "aic",
    "converged",
    "error",
    "seconds",
)


def score_sort_key() -> Column:
    """Sort by ``adj_mape`` ascending, nulls last, at nine decimals so float noise cannot break ties."""
    return F.expr("rint(adj_mape * 1e9)").asc_nulls_last()


def with_scores(
    rows: DataFrame, train_mean: str, n_train: str, val_apes: str
) -> DataFrame:
    """Add the rounded training and validation MAPEs and their weighted average, ``adj_mape``."""
    scores = to_column_map(
        train_mape=to_two_places(train_mean),
        n_scored=n_train,
        val_mape=to_two_places(mean(val_apes)),
        n_val=f"array_size({val_apes})",
    )
    weighted_mape = (
        "try_divide(train_mape * n_scored + val_mape * n_val, n_scored + n_val)"
    )
    return rows.withColumns(scores).withColumns(to_column_map(adj_mape=weighted_mape))


@dataclass(frozen=True)
class GridForecast(Forecast):
    """The results of a grid search."""

    leaderboard: DataFrame
    """Every candidate's backtest, scores and rank."""
    members: DataFrame
    """The ensemble members: each series' top candidates, with their holdout and future forecasts."""

    @property
    def scored_members(self) -> DataFrame:
        """The ensemble members of series with at least one scored candidate."""
        return self.members.filter("n_with_score > 0")

    @property
    def holdout_ranges(self) -> DataFrame:
        """The mean, minimum and maximum member forecast per scored series and holdout step."""
        series = self.series
        aggregations = to_aliased_columns(
            yhat="least(greatest(avg(yhat), min(yhat)), max(yhat))",
            yhat_min="min(yhat)",
            yhat_max="max(yhat)",
        )
        return (
            series.unpack(self.scored_members, "holdout_yhat")
            .groupBy(
                *series.keys,
                *to_aliased_columns(step=f"ahead + {series.spec.holdout}"),
                "ds",
                "y",
            )
            .agg(*aggregations)
            .withColumns(to_column_map(ape=ape("y", "yhat")))
        )


@dataclass(frozen=True)
class GridSearch(Family):
    """Search ``candidates``, a mapping from ids to parameters, for each series.

    If too few candidates are scored, unscored ones fill the ensemble; if none are scored, the
    series fails. A member whose refit fails is excluded without replacement, and its error is
    reported in the ``refit`` rows of the candidates table.

    Attributes:
        backtest_members: Number of top candidates averaged for the holdout forecast and metrics.
        forecast_members: Number of top candidates refitted and averaged for the future forecast.
        rank_failures: Rank failed fits like unscored ones, instead of dropping them.
        keep_all_fitted: Keep every candidate's fitted values, which suits small grids. Otherwise only
            scores are ranked, and the members' fitted values are recomputed from stored coefficients.
    """

    name: str
    model: Model
    candidates: Candidates
    backtest_members: int = 6
    forecast_members: int = 6
    rank_failures: bool = False
    keep_all_fitted: bool = False

    def run(self, series: SeriesSet) -> GridForecast:
        if self._is_costly:
            series = series.materialized()
        leaderboard = self.leaderboard(series)
        members = self.refit(
            leaderboard.filter(f"place <= {self._n_members:d}"), series
        )
        id_cols = (*series.keys, "candidate_id", "to_json(params) AS params")
        selection_cols = ("rank", "adj_mape", "last_ds AS chosen_on")
        stage_dfs = [
            leaderboard.selectExpr(
                f"'{BACKTEST}' AS stage", *id_cols, *_SCORE_COLUMNS, *_ESTIMATE_COLUMNS
            ),
            members.selectExpr(
                f"'{REFIT}' AS stage",
                *id_cols,
                *selection_cols,
                "refit.*",
                "future_yhat",
            ),
        ]
        candidates = union_by_name(stage_dfs).filter(
            f"stage = '{BACKTEST}' OR rank IS NOT NULL"
        )
        return GridForecast(
            series,
            to_outcomes(self._ensembles(members, series.keys), series, self.name),
            candidates.withColumn("model", F.lit(self.name)),
            leaderboard,
            members.filter("rank IS NOT NULL"),
        )

    def backtest(self, series: SeriesSet) -> DataFrame:
        """Fit every candidate to the training periods, excluding the burn-in from ``fitted``."""
        return fit_candidates(
            series, self.model, self.candidates, BACKTEST, self._with_holdout
        )

    def backtest_points(self, series: SeriesSet) -> DataFrame:
        """Return the backtest with one row per candidate and ``fitted`` or ``holdout`` period."""
        points = series.unpack(self.backtest(series), "concat(fitted, holdout_yhat)")
        segment = f"if(ahead > -{series.spec.holdout}, 'holdout', 'fitted') AS segment"
        return points.selectExpr(
            *series.keys, "candidate_id", "ds", segment, "y", "yhat", "ape"
        )

    def leaderboard(self, series: SeriesSet) -> DataFrame:
        """Score and rank the backtest. Dropped fits have a ``place`` but a null ``rank``."""
        scored = fit_candidates(
            series, self.model, self.candidates, BACKTEST, self._scored
        )
        is_ranked = "true" if self.rank_failures else "error IS NULL"
        sort_keys = (F.expr(is_ranked).desc(), score_sort_key(), "candidate_id")
        rank_window = Window.partitionBy(*series.keys).orderBy(*sort_keys)
        series_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = to_column_map(
            n_candidates=f"count_if({is_ranked})",
            n_with_score="count(adj_mape)",
            search_seconds="sum(seconds)",
        )
        ranked = scored.withColumns(
            {name: total.over(series_window) for name, total in totals.items()}
            | {"place": F.row_number().over(rank_window)}
        ).withColumns(to_column_map(rank=f"if({is_ranked}, place, NULL)"))
        return materialize(ranked) if self._is_costly else ranked

    def refit(self, selected: DataFrame, series: SeriesSet) -> DataFrame:
        """Refit the selected leaderboard rows on the full history, adding ``refit`` and ``future_yhat``.

        The refit is not warm-started, so it matches a standalone fit of the same candidate.
        """
        refit_cols = to_aliased_columns(
            refit=f"struct({', '.join(_ESTIMATE_COLUMNS)})", future_yhat="forecast"
        )
        backtest_struct = _backtest_struct(selected, series)
        if not self._is_costly:
            tasks = selected.selectExpr(
                *series.keys, "last_ds", "y", "params", backtest_struct
            )
            fits = self.model.fit(
                tasks.withColumns(to_column_map(**series.stage(REFIT)))
            )
            return fits.select(*series.keys, "last_ds", "y", "tested.*", *refit_cols)

        series, keys = series.materialized(), list(series.keys)
        work_agg = to_aliased_columns(
            work=f"collect_list(struct(params, {backtest_struct}))"
        )
        stages = series.both_stages()
        if self.keep_all_fitted:
            stages = stages.filter(F.col("stage") == REFIT)
        warm_start = (
            "struct(one.params AS params, one.tested.coefficients AS coefficients)"
        )
        reuse_coefficients = (
            f"stage = '{BACKTEST}' AND one.tested.coefficients IS NOT NULL"
        )
        work_with_starts = f"""transform(work, one -> named_struct(
            'params', one.params, 'tested', one.tested,
            'starts', filter(array({warm_start}), start -> {reuse_coefficients}), 'search', NOT ({reuse_coefficients})))"""
        task_lists = stages.join(
            selected.groupBy(keys).agg(*work_agg), keys
        ).withColumns(to_column_map(work=work_with_starts))
        task_lists = repartition_for_fitting(
            task_lists, self.model, series, 2 * series.count * self._n_members
        )
        fits = self.model.fit_lists(task_lists)
        fitted_cols = []
        if not self.keep_all_fitted:
            backtest_fitted = F.first(
                F.expr(f"if(stage = '{BACKTEST}', {self._after_burn_in}, NULL)"), True
            )
            fitted_cols = [
                backtest_fitted.over(Window.partitionBy(*keys, "tested.place")).alias(
                    "fitted"
                )
            ]
        fits = fits.select(
            *keys, "last_ds", "y", "tested.*", *refit_cols, *fitted_cols, "stage"
        )
        return materialize(fits.filter(F.col("stage") == REFIT).drop("stage"))

    def best(self, series: SeriesSet) -> DataFrame:
        """Refit each series' lowest-error candidate; ``n_tied`` counts the candidates with that score.

        Unlike in the leaderboard, ties go to the higher id.
        """
        score_window = Window.partitionBy(*series.keys).orderBy(score_sort_key())
        tie_cols = {
            "tier": F.rank().over(score_window),
            "n_tied": F.count("adj_mape").over(score_window).cast("int"),
        }
        best_candidates = (
            self.leaderboard(series)
            .withColumns(tie_cols)
            .filter("tier = 1 AND rank = n_tied")
        )
        return self.refit(best_candidates.drop("tier"), series)

    @property
    def _is_costly(self) -> bool:
        return self.model.values_per_task is not None

    @property
    def _after_burn_in(self) -> str:
        n_after_burn_in = (
            f"least(array_size(fitted), greatest(n_obs - ({self.model.burn_in}), 0))"
        )
        return tail("fitted", n_after_burn_in)

    @property
    def _n_members(self) -> int:
        return max(self.backtest_members, self.forecast_members)

    def _with_holdout(self, fits: DataFrame) -> DataFrame:
        sliced_cols = to_column_map(
            fitted=self._after_burn_in, holdout_y="slice(y, n_obs + 1, steps)"
        )
        return fits.withColumns(sliced_cols).withColumnRenamed(
            "forecast", "holdout_yhat"
        )

    def _scored(self, fits: DataFrame) -> DataFrame:
        ape_cols = to_column_map(
            _train=training_apes("fitted"), _val=holdout_apes("holdout_yhat")
        )
        fits = self._with_holdout(fits).withColumns(ape_cols)
        scored = with_scores(fits, mean("_train"), "array_size(_train)", "_val").drop(
            *ape_cols
        )
        if self._is_costly:
            return scored.drop(
                "y", "last_ds", *([] if self.keep_all_fitted else ["fitted"])
            )
        return scored

    def _ensembles(self, members: DataFrame, keys: Sequence[str]) -> DataFrame:
        backtest_fields = (
            "candidate_id",
            "params",
            "train_mape",
            "val_mape",
            "fitted",
            "holdout_yhat",
        )
        ensemble_sizes = dict.fromkeys(backtest_fields, self.backtest_members)
        ensemble_sizes["future_yhat"] = self.forecast_members
        aggregations = to_aliased_columns(
            y="any_value(y)",
            members=f"sort_array(collect_list(struct(rank, {', '.join(ensemble_sizes)})))",
            converged="bool_and(least(converged, refit.converged))",
            refit_error=f"min(if(rank <= {self.forecast_members:d}, refit.error, NULL))",
            seconds="max(search_seconds) + sum(refit.seconds)",
        )
        member_arrays = {
            field: f"array_compact(filter(members, one -> one.rank <= {size:d}).{field})"
            for field, size in ensemble_sizes.items()
        }
        result_cols = to_column_map(
            fitted_yhat=elementwise_mean("fitted"),
            holdout_yhat=elementwise_mean("holdout_yhat"),
            future_yhat=elementwise_mean("future_yhat"),
            train_mape=mean("train_mape"),
            test_mape=mean("val_mape"),
            train_params="to_json(params)",
            refit_params="to_json(params)",
            member_ids="candidate_id",
            n_members="array_size(holdout_yhat)",
            n_future_members="array_size(future_yhat)",
            n_candidates="int(n_candidates)",
            n_unscored="int(n_candidates - n_with_score)",
            error="""CASE WHEN n_with_score = 0 THEN 'no_scored_candidate'
                          WHEN array_size(future_yhat) = 0 THEN 'every_refit_failed' END""",
        )
        grouped = members.groupBy(*keys, "last_ds", "n_candidates", "n_with_score")
        return (
            grouped.agg(*aggregations)
            .withColumns(to_column_map(**member_arrays))
            .withColumns(result_cols)
        )


def _backtest_struct(leaderboard: DataFrame, series: SeriesSet) -> str:
    """Pack the candidate-level columns into one struct so that the refit does not overwrite them."""
    candidate_cols = (
        name
        for name in leaderboard.columns
        if name not in (*series.keys, "last_ds", "y")
    )
    return f"struct({', '.join(map(quoted, candidate_cols))}) AS tested"
