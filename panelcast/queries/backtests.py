"""Queries for each grid search step, using the twelve closed-form orders (no estimation)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.families import closed_form_family
from panelcast.models.grid_search import GridForecast
from panelcast.models.rolling import run_rolling_backtest
from panelcast.queries.inputs import CHARGES, prepared_billing


def backtest_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each candidate's fitted values and holdout forecasts, with percentage errors."""
    points = closed_form_family().backtest_points(
        prepared_billing(spark, sf_dir).series()
    )
    return points.select(
        "series_id", "candidate_id", "ds", "segment", "y", "yhat", "ape"
    )


def rank_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each series' candidates by a blend of training and validation error."""
    leaderboard = closed_form_family().leaderboard(
        prepared_billing(spark, sf_dir).series()
    )
    return leaderboard.filter(F.isnotnull("rank")).select(
        "series_id",
        "candidate_id",
        "params.d",
        "params.sd",
        "params.s",
        "n_scored",
        "n_val",
        "train_mape",
        "val_mape",
        "adj_mape",
        "rank",
    )


def best_candidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next three months using each series' best candidate."""
    series = prepared_billing(spark, sf_dir).series()
    steps = series.future_steps(closed_form_family().best(series), "future_yhat")
    return steps.select(
        "series_id", "step", "candidate_id", "adj_mape", "n_tied", "ds", "yhat"
    )


def ensemble_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean holdout forecast of the top six candidates, with its range and error."""
    steps = _run_closed_form_search(spark, sf_dir).holdout_ranges
    return steps.select(
        "series_id", "step", "ds", "y", "yhat", "yhat_min", "yhat_max", "ape"
    )


def ensemble_fitted_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ensemble's fitted values and residuals after its members' longest burn-in."""
    fitted = _run_closed_form_search(spark, sf_dir).predictions.filter(
        "segment = 'fitted'"
    )
    return fitted.selectExpr("series_id", "ds", "y", "yhat", "y - yhat AS residual")


def ensemble_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' status, ensemble members, and their mean training and test error."""
    metrics = _run_closed_form_search(spark, sf_dir).metrics
    count_cols = ("n_candidates", "n_unscored")
    return metrics.select(
        "series_id", "status", *count_cols, member_list(), "train_mape", "test_mape"
    )


def member_list() -> Column:
    """Return the ensemble member IDs as a comma-separated string, in rank order."""
    return F.array_join(F.col("member_ids").cast("array<string>"), ",").alias(
        "member_ids"
    )


def rolling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerun model selection and forecasting from each monthly origin and compare with actuals."""
    backtest_df = run_rolling_backtest(
        prepared_billing(spark, sf_dir).series(), CHARGES.min_months
    )
    return backtest_df.select("series_id", "origin", "step", "ds", "y", "yhat", "ape")


def _run_closed_form_search(spark: SparkSession, sf_dir: str) -> GridForecast:
    return closed_form_family().run(prepared_billing(spark, sf_dir).series())
