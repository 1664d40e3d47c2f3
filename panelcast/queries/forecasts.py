"""End-to-end forecast jobs, from raw tables to saved results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import total
from panelcast.functions.dates import Grain
from panelcast.functions.money import cents_to_dollars
from panelcast.models.estimated import UserModel
from panelcast.models.examples import drift, exponential_smoothing
from panelcast.models.families import closed_form_family
from panelcast.models.grid_search import GridSearch
from panelcast.models.outcomes import Family
from panelcast.models.single_fit import SingleFit
from panelcast.operators.audits import total_series_discrepancies
from panelcast.operators.densify import union_by_name
from panelcast.operators.panel import Prepared
from panelcast.plans.forecasting import forecast_and_save, future_with_accuracy
from panelcast.plans.resumable import forecast_resumably
from panelcast.queries.backtests import member_list
from panelcast.queries.inputs import (
    CHARGES,
    DEPARTMENTS,
    ORDER_PRIORITIES,
    PAYMENTS,
    SUPPLIERS,
    create_charges_snapshot,
    new_result_store,
    prepared_billing,
    prepared_orders,
)
from panelcast.settings import ForecastSpec
from panelcast.sources.commits import Commit
from panelcast.sources.snapshots import SnapshotStore

_FORECAST_COLUMNS = ("step", "ds", "yhat", "train_mape", "test_mape")


def forecast_closed_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return a three-month charges forecast averaging the top six closed-form orders."""
    commit = _run_and_save(spark, sf_dir, closed_form_family())
    return _filter_future_predictions(commit.read("predictions")).select(
        "series_id", "step", "ds", "yhat"
    )


def forecast_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the closed-form forecast in two attempts: stop early, then resume to completion."""
    snapshot_path = create_charges_snapshot(spark, sf_dir)
    run_args = (
        spark,
        SnapshotStore(spark, snapshot_path).load(),
        snapshot_path,
        "closed_form",
    )
    forecast_resumably(
        *run_args, n_shards=3, should_stop=lambda progress: progress.series_forecast > 0
    )
    commit = forecast_resumably(*run_args, n_shards=3)
    return _filter_future_predictions(commit.read("predictions")).select(
        "series_id", "step", "ds", "yhat", "attempt"
    )


def forecast_custom_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a user-defined model (drift) through the standard backtest, refit and scoring."""
    family = SingleFit("drift", UserModel(drift))
    commit = _run_and_save(spark, sf_dir, family)
    mape = F.avg("ape").over(Window.partitionBy("series_id", "segment")).alias("mape")
    predictions = commit.read("predictions")
    return predictions.select(
        "series_id", "ds", "segment", "step", "y", "yhat", "ape", mape
    )


def search_custom_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search a user-defined model: exponential smoothing with alpha from 0.1 to 0.9."""
    param_grid = {index: {"alpha": (index + 1) / 10} for index in range(9)}
    family = GridSearch("smoothing", UserModel(exponential_smoothing), param_grid)
    commit = _run_and_save(spark, sf_dir, family)
    holdout = commit.read("predictions").filter("segment = 'holdout'")
    holdout = holdout.select("series_id", "step", F.col("yhat").alias("holdout_yhat"))
    steps = future_with_accuracy(commit).join(holdout, ["series_id", "step"])
    return steps.select(
        "series_id", "step", "ds", "holdout_yhat", "yhat", member_list()
    )


def cash_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast three months of cash receipts per entity and in total, using the payments spec."""
    prepared = prepared_billing(spark, sf_dir, PAYMENTS)
    return _closed_form_forecast(prepared).select("series_id", *_FORECAST_COLUMNS)


def department_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast three months of charges per entity and department, without a total series."""
    steps = _closed_form_forecast(prepared_billing(spark, sf_dir, DEPARTMENTS))
    return steps.selectExpr(
        "series_id AS billing_entity", "department", *_FORECAST_COLUMNS
    )


def weekly_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast three weeks of charges per series, with seasonal periods of 13, 26 and 52 weeks."""
    prepared = prepared_billing(spark, sf_dir, replace(CHARGES, grain=Grain.WEEKLY))
    return _closed_form_forecast(prepared).select("series_id", *_FORECAST_COLUMNS)


def order_priority_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast three months of order revenue per priority and in total."""
    prepared = prepared_orders(spark, sf_dir, ORDER_PRIORITIES)
    return _closed_form_forecast(prepared).select("series_id", *_FORECAST_COLUMNS)


def supplier_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast three months of shipped value per supplier and in total."""
    prepared = prepared_orders(spark, sf_dir, SUPPLIERS)
    return _closed_form_forecast(prepared).select("series_id", *_FORECAST_COLUMNS)


def year_ahead_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast twelve months of charges with a cumulative sum, for budgeting."""
    steps = _closed_form_forecast(
        prepared_billing(spark, sf_dir), ForecastSpec(horizon=12)
    )
    cumulative_yhat = F.expr(total("slice(future_yhat, 1, step)")).alias(
        "cumulative_yhat"
    )
    return steps.select("series_id", "step", "ds", "yhat", cumulative_yhat)


def total_against_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the total series with the sum of its members by month, for history and forecast."""
    prepared = prepared_billing(spark, sf_dir)
    future = _closed_form_forecast(prepared).withColumn("y_cents", F.col("yhat") * 100)
    discrepancies = [
        total_series_discrepancies(periods, CHARGES).withColumn(
            "segment", F.lit(segment)
        )
        for segment, periods in (
            ("history", prepared.periods(prepared.roster)),
            ("future", future),
        )
    ]
    columns = ("ds", "segment", "total_value", "members_value", "n_members", "gap")
    return cents_to_dollars(union_by_name(discrepancies)).select(*columns)


def _run_and_save(spark: SparkSession, sf_dir: str, family: Family) -> Commit:
    return forecast_and_save(
        prepared_billing(spark, sf_dir), new_result_store(spark), family
    )


def _closed_form_forecast(
    prepared: Prepared, spec: ForecastSpec = ForecastSpec()
) -> DataFrame:
    return (
        closed_form_family(prepared.spec.grain).run(prepared.series(spec=spec)).future
    )


def _filter_future_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter("segment = 'future' AND yhat IS NOT NULL")
