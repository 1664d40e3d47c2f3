"""Rolling-origin backtest of the closed-form grid search."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.errors import ape
from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.models.closed_form import ClosedForm, forecast_at_step
from panelcast.models.fitting import candidate_array
from panelcast.models.grid_search import score_sort_key, with_scores
from panelcast.models.grids import closed_form_grid
from panelcast.operators.series import SeriesSet
from panelcast.workspace import get_full_parallelism


def run_rolling_backtest(
    series: SeriesSet, first_origin: int, n_members: int = 6
) -> DataFrame:
    """Return the ensemble's forecast from each ``origin`` alongside the actual values.

    Origins run from the ``first_origin``-th period to the second-to-last. One-step errors do not
    depend on the origin, so training errors are computed as running means. The cost is therefore
    linear in the series length, whereas truncating the series at each origin would be quadratic.
    """
    keys = series.keys
    n_partitions = get_full_parallelism(series.frame.sparkSession)
    series = replace(series, frame=series.frame.repartition(n_partitions, *keys))
    holdout = series.spec.holdout
    horizon = series.spec.horizon
    time_window = Window.partitionBy(*keys, "candidate_id").orderBy("n_obs")
    expanding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    # The refit for an origin is the row whose training cutoff is `holdout` periods later.
    window_cols = {
        "train_mean": F.avg("next_ape").over(expanding_window),
        "n_train": F.count("next_ape").over(expanding_window),
        "future": F.lead("path", holdout).over(time_window),
    }
    val_apes = (
        f"transform(slice(path, 1, {holdout:d}), one -> {ape('one.y', 'one.yhat')})"
    )
    backtests = (
        _forecast_paths_by_origin(series)
        .withColumns(window_cols)
        .filter(
            f"can_fit AND n_obs + {holdout:d} >= {first_origin:d} AND future IS NOT NULL"
        )
        .withColumns(to_column_map(val_apes=f"array_compact({val_apes})"))
    )
    scored = with_scores(backtests, "train_mean", "n_train", "val_apes")
    rank_window = Window.partitionBy(*keys, "origin").orderBy(
        score_sort_key(), "candidate_id"
    )
    rank_cols = {
        "rank": F.row_number().over(rank_window),
        "top": F.first("adj_mape").over(rank_window),
    }
    return (
        scored.withColumns(rank_cols)
        .filter(f"rank <= {n_members:d} AND top IS NOT NULL")
        .selectExpr(*keys, "origin", "inline(future)")
        .filter(f"step <= {horizon:d} AND y IS NOT NULL")
        .groupBy(*keys, "origin", "step", "y")
        .agg(
            *to_aliased_columns(yhat="least(greatest(avg(yhat), min(yhat)), max(yhat))")
        )
        .withColumns(
            to_column_map(ds=series.grain.shift("origin", "step"), ape=ape("y", "yhat"))
        )
    )


def _forecast_paths_by_origin(series: SeriesSet) -> DataFrame:
    """Return the ``path`` of subsequent forecasts and actuals for each candidate and training length."""
    model, spec = ClosedForm(), series.spec
    step_structs = ", ".join(
        f"""struct({step} AS step, get(y, n_obs + {step - 1}) AS y,
                   {forecast_at_step("n_obs", str(step))} AS yhat)"""
        for step in range(1, max(spec.holdout, spec.horizon) + 1)
    )
    derived_cols = to_aliased_columns(
        origin=series.grain.shift("last_ds", f"n_obs + {spec.holdout:d} - size(y)"),
        can_fit=f"{model.obstacle} IS NULL",
        next_ape=f"if(n_obs >= {model.burn_in}, {ape('path[0].y', 'path[0].yhat')}, NULL)",
    )
    return (
        series.frame.select(
            "*", F.inline(candidate_array(closed_form_grid(series.grain.seasons)))
        )
        .selectExpr("*", "explode(sequence(1, size(y))) AS n_obs")
        .withColumns(to_column_map(path=f"array({step_structs})"))
        .select(*series.keys, "candidate_id", "n_obs", "path", *derived_cols)
    )
