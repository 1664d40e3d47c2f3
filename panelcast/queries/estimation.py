"""Queries for the estimated model families: SARIMA, SARIMAX, TBATS and auto-(S)ARIMA."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import Grain
from panelcast.models.estimated import Sarima
from panelcast.models.families import standard_families
from panelcast.models.fitting import fit_candidates
from panelcast.models.grids import ORDER_FIELDS, reduced_grid, tbats_grid
from panelcast.models.outcomes import Family, Forecast
from panelcast.models.single_fit import fit_order_table, select_best_by_aic
from panelcast.models.tbats import Tbats
from panelcast.models.unit_roots import (
    with_differencing_order,
    with_seasonal_differencing_order,
)
from panelcast.operators.densify import union_by_name
from panelcast.operators.holidays import HOLIDAY_CLASSES
from panelcast.plans.configured import forecast_configured
from panelcast.plans.forecasting import (
    chosen_models,
    family_report,
    forecast_and_save,
    forecast_handoff,
    member_details_by_step,
    result_tables,
    steps_with_status,
)
from panelcast.queries.inputs import (
    CHARGES,
    read_billing_sources,
    create_charges_snapshot,
    new_result_store,
    prepared_billing,
    read_table,
    save_tables,
)
from panelcast.settings import SELECT_ALL
from panelcast.workspace import new_scratch_path

FLAGSHIP_ENTITY = "Quillmere Central Hospital"
RANDOM_WALK = dict(zip(ORDER_FIELDS, (0, 1, 0, 0, 0, 0, 12)))
WEEKLY_SEASONAL_ORDER = dict(zip(ORDER_FIELDS, (1, 0, 0, 0, 1, 1, 7)))

_FIT_STATISTICS = ("coefficients", "sigma2", "loglik", "aic")
_MEMBER_COLUMNS = (
    "candidate_id",
    "coefficients",
    "aic",
    "train_mape",
    "val_mape",
    "adj_mape",
    "holdout_yhat",
    "future_yhat",
)
_CONFIGURED_COLUMNS = """
    config_name string, as_of string, series_id string, stage string, n_obs int, ds array<date>,
    y array<double>, d int, p int, q int, constant double, coefficients array<double>, aic double,
    yhat array<double>, test_mape double"""


def forecast_all_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all five families on each eligible series; save and return holdout and future steps."""
    commit = forecast_handoff(spark, create_charges_snapshot(spark, sf_dir))
    return steps_with_status(commit.read("predictions"))


def weekly_all_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all families at weekly grain (seasons 13, 26 and 52) and include ensemble members."""
    snapshot_path = create_charges_snapshot(
        spark, sf_dir, replace(CHARGES, grain=Grain.WEEKLY)
    )
    member_cols = ["member_ids", "member_n_scored", "member_yhat"]
    steps = steps_with_status(
        member_details_by_step(forecast_handoff(spark, snapshot_path)), *member_cols
    )
    return steps.select(*steps.columns[len(member_cols) :], *member_cols)


def forecast_one_entity(
    spark: SparkSession, sf_dir: str, entity: str = FLAGSHIP_ENTITY
) -> DataFrame:
    """Report forecasts, accuracy, parameters and runtime of all five families for one entity."""
    commit = forecast_handoff(
        spark, create_charges_snapshot(spark, sf_dir), selection=entity
    )
    return family_report(commit).select(
        "series_id",
        "model",
        "as_of",
        "n_train",
        "holdout_y",
        "holdout_yhat",
        "future_yhat",
        "train_mape",
        "test_mape",
        "train_params",
        "refit_params",
        "status",
        "seconds",
    )


def forecast_from_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit auto-ARIMA models to the series of each stored config, at that config's grain."""
    configs = read_table(spark, sf_dir, "prep_configs")
    sources = read_billing_sources(spark, sf_dir)
    project_path = new_scratch_path(spark, "project")
    runs = forecast_configured(
        configs, sources, project_path, "auto.arima", input_path=sf_dir
    )
    if not runs:
        return spark.createDataFrame([], _CONFIGURED_COLUMNS)
    models = union_by_name([chosen_models(commit) for commit in runs.values()])
    return models.withColumn(
        "params", F.from_json("params", "d int, p int, q int")
    ).selectExpr(
        "dataset AS config_name",
        "as_of",
        "series_id",
        "stage",
        "n_obs",
        "ds",
        "y",
        "params.*",
        "try_element_at(estimates, 'constant') AS constant",
        "coefficients",
        "aic",
        "yhat",
        "test_mape",
    )


def forecast_reduced_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a cheaper SARIMAX search over 48 orders and include each member's forecast."""
    family = replace(standard_families()["sarimax"], candidates=reduced_grid())
    commit = forecast_and_save(
        prepared_billing(spark, sf_dir), new_result_store(spark), family
    )
    return member_details_by_step(commit).select(
        "series_id",
        "ds",
        "segment",
        "step",
        "y",
        "yhat",
        "ape",
        "member_ids",
        "member_yhat",
    )


def sarima_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' top six of the 1,728 SARIMA orders, backtested and refitted."""
    members = _run_and_save(spark, sf_dir, standard_families()["sarima"]).scored_members
    return members.select("series_id", "rank", "holdout_y", *_MEMBER_COLUMNS)


def sarimax_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the SARIMA grid search with holiday regressors."""
    members = _run_and_save(
        spark, sf_dir, standard_families()["sarimax"]
    ).scored_members
    return members.select("series_id", "rank", "holdout_y", "effects", *_MEMBER_COLUMNS)


def tbats_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all sixteen TBATS configurations per series, with future forecasts for the top six."""
    result = _run_and_save(spark, sf_dir, standard_families()["tbats"])
    join_keys = [*result.series.keys, "candidate_id"]
    refits = result.members.select(*join_keys, "future_yhat")
    return result.leaderboard.join(refits, join_keys, "left").select(
        "series_id",
        "candidate_id",
        F.col("n_obs").alias("n_train"),
        "holdout_y",
        "rank",
        "train_mape",
        "val_mape",
        "adj_mape",
        F.col("fitted").alias("fitted_yhat"),
        "holdout_yhat",
        "future_yhat",
    )


def auto_arima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each series' ARIMA order by stepwise search, for the backtest and future stages."""
    return _chosen_orders(spark, sf_dir, "auto.arima", "d", "p", "q")


def auto_sarima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`auto_arima`, but with a twelve-month seasonal period."""
    return _chosen_orders(spark, sf_dir, "auto.sarima", "p", "d", "q", "sp", "sd", "sq")


def adf_differencing_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each series' differencing order with repeated augmented Dickey-Fuller tests."""
    adf_results = with_differencing_order(
        prepared_billing(spark, sf_dir).series().both_stages()
    )
    return adf_results.select("series_id", "stage", "d", "statistic", "critical_value")


def seasonal_differencing_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seasonal differencing order (lag 12) that auto-SARIMA uses for each series."""
    stages = prepared_billing(spark, sf_dir).series().both_stages()
    return with_seasonal_differencing_order(stages, season=12).select(
        "series_id",
        "stage",
        "n_obs",
        "sd",
        "n_lags",
        F.col("seasonal_statistic").alias("statistic"),
        F.col("seasonal_critical_value").alias("critical_value"),
    )


def sarima_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each listed order to every eligible series; one-step fitted values are saved too."""
    series = prepared_billing(spark, sf_dir).series()
    fits = fit_order_table(series, Sarima(), read_table(spark, sf_dir, "sarima_orders"))
    estimates = fits.select(
        "series_id", "order_id", "status", *_FIT_STATISTICS, _yhat_column()
    )
    fitted = series.unpack(fits, "fitted").select(
        "series_id", "order_id", "ds", "y", "yhat"
    )
    return save_tables(spark, "fits", estimates=estimates, fitted_values=fitted).read(
        "estimates"
    )


def sarimax_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each listed order as a regression on holiday counts with SARIMA errors."""
    series = prepared_billing(spark, sf_dir).series(holidays=True)
    orders = read_table(spark, sf_dir, "sarima_orders")
    fits = fit_order_table(series, Sarima(uses_holidays=True), orders)
    return fits.select(
        "series_id", "order_id", "status", "effects", *_FIT_STATISTICS, _yhat_column()
    )


def tbats_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' lowest-AIC TBATS model: config, parameters, final states and forecast."""
    series = prepared_billing(spark, sf_dir).series()
    best_fits = select_best_by_aic(
        fit_candidates(series, Tbats(), tbats_grid()), series
    )
    status_exprs = ("if(error IS NULL, 'ok', 'failed') AS status", "error", "converged")
    model_exprs = (
        "params.*",
        "to_json(estimates) AS parameters",
        "states",
        "sigma2",
        "loglik",
        "aic",
    )
    return best_fits.selectExpr(
        "series_id", "n_obs", *status_exprs, *model_exprs, "forecast AS yhat"
    )


def holiday_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each holiday class's effect on monthly charges and the forecast, per series."""
    series = prepared_billing(spark, sf_dir).series(holidays=True)
    fits = fit_candidates(series, Sarima(uses_holidays=True), {0: RANDOM_WALK})
    effect_cols = (
        _zero_if_negligible(F.col("effects")[index]).alias(f"{holiday_class}_effect")
        for index, holiday_class in enumerate(HOLIDAY_CLASSES)
    )
    return series.future_steps(fits, "forecast").select(
        "series_id",
        "step",
        "ds",
        *effect_cols,
        _zero_if_negligible(F.col("yhat")).alias("yhat"),
    )


def daily_holiday_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast three days per daily series, using weekly seasonality and holiday regressors."""
    prepared = prepared_billing(spark, sf_dir, replace(CHARGES, grain=Grain.DAILY))
    series = prepared.series(holidays=True)
    fits = fit_candidates(
        series, Sarima(uses_holidays=True), {0: WEEKLY_SEASONAL_ORDER}
    )
    return series.future_steps(fits, "forecast").select(
        "series_id",
        "step",
        "ds",
        "n_obs",
        "effects",
        "coefficients",
        "sigma2",
        "loglik",
        "yhat",
    )


def _run_and_save(spark: SparkSession, sf_dir: str, family: Family) -> Forecast:
    """Run one model family and save its predictions, metrics and all evaluated candidates."""
    prepared = prepared_billing(spark, sf_dir)
    result = family.run(prepared.series(holidays=family.model.uses_holidays))
    new_result_store(spark).save_run(prepared, SELECT_ALL, result_tables(result))
    return result


def _chosen_orders(
    spark: SparkSession, sf_dir: str, family_name: str, *order_fields: str
) -> DataFrame:
    return _run_and_save(spark, sf_dir, standard_families()[family_name]).chosen.select(
        "series_id",
        "stage",
        "n_obs",
        *(f"params.{name}" for name in order_fields),
        F.try_element_at("estimates", F.lit("constant")).alias("constant"),
        "coefficients",
        "aic",
        _yhat_column(),
    )


def _yhat_column() -> Column:
    return F.col("forecast").alias("yhat")


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-6, 0.0).otherwise(value)
