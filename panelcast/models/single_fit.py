"""Fit models with fixed parameters, without a grid search."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.models.estimated import Sarima
from panelcast.models.fitting import (
    ArrowModel,
    build_task_chunks,
    repartition_for_fitting,
)
from panelcast.models.grids import ORDER_FIELDS
from panelcast.models.outcomes import Family, Forecast, single_model_outcomes
from panelcast.operators.densify import union_by_name
from panelcast.operators.series import REFIT, SeriesSet
from panelcast.workspace import materialize


@dataclass(frozen=True)
class SingleFit(Family):
    """A family with no hyperparameters to tune, fitted once for the backtest and once for the forecast."""

    name: str
    model: ArrowModel

    def run(self, series: SeriesSet) -> Forecast:
        series = series.materialized()
        fits = self.model.fit(
            repartition_for_fitting(
                series.both_stages(), self.model, series, 2 * series.count
            )
        )
        metadata_cols = to_column_map(
            description="to_json(estimates)", n_candidates="1"
        )
        fits = materialize(fits.withColumns(metadata_cols))
        candidates = fits.select(
            *series.keys,
            F.lit(self.name).alias("model"),
            "stage",
            F.col("description").alias("params"),
            "aic",
            "converged",
            "error",
            "seconds",
        )
        return Forecast(
            series, single_model_outcomes(fits, series, self.name), candidates
        )


def fit_order_table(
    series: SeriesSet, model: Sarima, orders: DataFrame, orders_per_array: int = 50_000
) -> DataFrame:
    """Fit a table of SARIMA orders, with columns ``order_id p d q sp sd sq s``, to every series.

    Duplicate orders with different ids are fitted only once. ``status`` is ``ok``, ``invalid_order``,
    ``too_short`` or, for any other error, ``failed``. The orders are attached to the series as one
    array, or hash-partitioned into arrays of about ``orders_per_array`` if there are more than that.
    """
    params = F.struct(
        *to_aliased_columns(**{name: f"int({name})" for name in ORDER_FIELDS})
    ).alias("params")
    n_arrays = 1 + orders.count() // orders_per_array
    distinct_orders = materialize(
        orders.groupBy(params).agg(
            *to_aliased_columns(ids="collect_list(struct(order_id))")
        )
    )
    series, fit_dfs = series.materialized(), []
    for bucket in range(n_arrays):
        bucket_orders = distinct_orders.filter(
            F.pmod(F.hash("params"), n_arrays) == bucket
        )
        entries = bucket_orders.agg(
            F.sort_array(F.collect_list(F.struct("*")))
        ).scalar()
        task_lists = build_task_chunks(
            series, entries, [series.mean_length] * bucket_orders.count(), model
        )
        fit_dfs.append(
            model.fit_lists(
                task_lists.withColumns(to_column_map(**series.stage(REFIT)))
            )
        )
    status = f"coalesce({model.obstacle}, if(error IS NULL, 'ok', 'failed')) AS status"
    return materialize(
        union_by_name(fit_dfs).selectExpr("*", status, "inline(ids)").drop("ids")
    )


def select_best_by_aic(fits: DataFrame, series: SeriesSet) -> DataFrame:
    """Return each series' lowest-AIC fit. Perfect fits (null AIC) rank first; ties go to the higher id."""
    sort_keys = (F.isnotnull("error"), F.asc_nulls_first("aic"), F.desc("candidate_id"))
    row_number = F.row_number().over(
        Window.partitionBy(*series.keys).orderBy(*sort_keys)
    )
    return fits.withColumn("place", row_number).filter("place = 1").drop("place")
