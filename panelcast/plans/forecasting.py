"""Backtest, refit and forecast the eligible series of a panel."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.models.families import FamilyChoice, resolve_families, run_model_families
from panelcast.models.outcomes import Forecast
from panelcast.operators.panel import Panel
from panelcast.operators.series import BACKTEST, REFIT
from panelcast.settings import SELECT_ALL, ForecastSpec
from panelcast.sources.commits import Commit
from panelcast.sources.results import ResultStore
from panelcast.sources.slots import RECORDS
from panelcast.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def forecast(
    panel: Panel,
    models: FamilyChoice = SELECT_ALL,
    selection: str = SELECT_ALL,
    spec: ForecastSpec = ForecastSpec(),
) -> Forecast:
    """Run model families on one eligible series or on ``All``.

    ``models`` is a family name, ``All``, a custom family, or a list of these.
    """
    families = resolve_families(models, panel.spec.grain)
    uses_holidays = any(family.model.uses_holidays for family in families)
    return run_model_families(
        panel.series(panel.eligible(selection), spec, uses_holidays), families
    )


def result_tables(result: Forecast) -> dict[str, DataFrame]:
    """Return the output tables of a forecast run, keyed by name."""
    return {
        "predictions": result.predictions,
        "metrics": result.metrics,
        "candidates": result.candidates,
    }


def forecast_and_save(
    panel: Panel,
    store: ResultStore,
    models: FamilyChoice = SELECT_ALL,
    selection: str = SELECT_ALL,
    spec: ForecastSpec = ForecastSpec(),
) -> Commit:
    """Forecast and save the results. Datasets without a forecast are recorded and logged."""
    result = forecast(panel, models, selection, spec)
    commit = store.save_run(panel, selection, result_tables(result))
    skipped_by_status = (
        commit.read(RECORDS).filter(F.col("status") != "ok").groupBy("status")
    )
    for row in skipped_by_status.agg(F.count("*"), F.min("dataset")).collect():
        log.warning(
            "No forecast of %r (%s) in %d dataset(s), such as %r", selection, *row
        )
    return commit


def forecast_handoff(
    spark: SparkSession,
    folder: str,
    models: FamilyChoice = SELECT_ALL,
    selection: str = SELECT_ALL,
    spec: ForecastSpec = ForecastSpec(),
    dataset: str | None = None,
) -> Commit:
    """Forecast from the snapshots of the latest hand-off in ``folder``, and save the results there."""
    snapshot = SnapshotStore(spark, folder).load(dataset)
    return forecast_and_save(
        snapshot, ResultStore(spark, folder), models, selection, spec
    )


def steps_with_status(predictions_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the holdout and future predictions with a ``status`` of ``ok`` or ``failed``."""
    return predictions_df.filter("segment != 'fitted'").selectExpr(
        *leading_cols,
        "series_id",
        "model",
        "ds",
        "segment",
        "step",
        "y",
        "yhat",
        "ape",
        "if(yhat IS NULL, 'failed', 'ok') AS status",
    )


def future_with_accuracy(commit: Commit) -> DataFrame:
    """Join a saved run's future forecasts to each series' training and test error."""
    predictions_df = commit.read("predictions")
    metrics_df = commit.read("metrics")
    join_keys = [name for name in predictions_df.columns if name in metrics_df.columns]
    return predictions_df.filter("segment = 'future'").join(
        metrics_df.filter("status = 'ok'"), join_keys
    )


def member_details_by_step(commit: Commit) -> DataFrame:
    """Return each holdout and future step of a saved ensemble, with member details ordered by rank."""
    metrics_df = commit.read("metrics")
    candidates_df = commit.read("candidates")
    join_keys = [
        name
        for name in commit.read("predictions").columns
        if name in metrics_df.columns
    ]
    refits_df = candidates_df.filter(F.col("stage") == REFIT).select(
        *join_keys, "rank", "future_yhat"
    )
    member_struct = F.struct(
        "rank", "candidate_id", "n_scored", "holdout_yhat", "future_yhat"
    )
    ensembles_df = (
        candidates_df.filter(F.col("stage") == BACKTEST)
        .drop("future_yhat")
        .join(refits_df, [*join_keys, "rank"])
        .groupBy(join_keys)
        .agg(F.sort_array(F.collect_list(member_struct)).alias("members"))
        .join(
            metrics_df.filter("status = 'ok'").select(*join_keys, "member_ids"),
            join_keys,
        )
    )
    segment_members = (
        "if(segment = 'future', members, slice(members, 1, array_size(member_ids)))"
    )
    member_forecasts = (
        "if(segment = 'future', members.future_yhat, members.holdout_yhat)"
    )
    member_cols = to_column_map(
        member_ids="members.candidate_id",
        member_n_scored="transform(members.n_scored, n -> coalesce(n, 0))",
        member_yhat=f"transform({member_forecasts}, path -> get(path, step - 1))",
    )
    steps_df = (
        commit.read("predictions")
        .filter("segment != 'fitted'")
        .join(ensembles_df, join_keys, "left")
    )
    return (
        steps_df.withColumns(to_column_map(members=segment_members))
        .withColumns(member_cols)
        .drop("members")
    )


def family_report(commit: Commit) -> DataFrame:
    """Return a saved run's metrics with ``holdout_y``, ``holdout_yhat`` and ``future_yhat`` arrays."""
    predictions_df = commit.read("predictions")
    metrics_df = commit.read("metrics")
    join_keys = [name for name in predictions_df.columns if name in metrics_df.columns]

    def collect_steps(segment: str, value_col: str) -> Column:
        is_included = (F.col("segment") == segment) & F.isnotnull(value_col)
        steps = F.sort_array(
            F.collect_list(F.when(is_included, F.struct("step", value_col)))
        )
        return F.when(F.array_size(steps) > 0, steps[value_col]).alias(
            f"{segment}_{value_col}"
        )

    grouped = predictions_df.filter("segment != 'fitted'").groupBy(*join_keys)
    grouped = grouped.agg(
        collect_steps("holdout", "y"),
        collect_steps("holdout", "yhat"),
        collect_steps("future", "yhat"),
    )
    return metrics_df.join(grouped, join_keys)


def chosen_models(commit: Commit) -> DataFrame:
    """Return the model selected by a saved automatic search for each series and stage.

    The arrays ``ds``, ``y`` and ``yhat`` cover the predicted periods. ``y`` and ``test_mape`` are
    null for refits.
    """
    predictions_df = commit.read("predictions")
    metrics_df = commit.read("metrics")
    join_keys = [name for name in predictions_df.columns if name in metrics_df.columns]
    stages_df = metrics_df.selectExpr(
        *join_keys,
        f"""stack(2, '{BACKTEST}', train_params, test_mape, '{REFIT}', refit_params, NULL)
            AS (stage, params, test_mape)""",
    )
    forecasts_df = (
        predictions_df.filter("segment != 'fitted'")
        .groupBy(
            *join_keys,
            *to_aliased_columns(
                stage=f"if(segment = 'future', '{REFIT}', '{BACKTEST}')"
            ),
        )
        .agg(*to_aliased_columns(steps="sort_array(collect_list(struct(ds, y, yhat)))"))
        .withColumns(to_column_map(ds="steps.ds", yhat="steps.yhat"))
        .withColumns(to_column_map(y=f"if(stage = '{BACKTEST}', steps.y, NULL)"))
    )
    fits_df = stages_df.join(
        commit.read("candidates"), [*join_keys, "stage", "params"], "left"
    )
    return fits_df.join(forecasts_df.drop("steps"), [*join_keys, "stage"])
