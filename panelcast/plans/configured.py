"""Run preparation and forecasting from a table of stored configurations."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelcast.models.families import FamilyChoice
from panelcast.operators.configs import with_config_status, spec_from_config
from panelcast.plans.forecasting import forecast_handoff
from panelcast.plans.preparation import prepare
from panelcast.settings import SELECT_ALL, ForecastSpec, PanelSpec
from panelcast.sources.commits import Commit, CommitLog
from panelcast.sources.slots import RECORDS
from panelcast.sources.snapshots import SnapshotStore
from panelcast.workspace import run_concurrently

log = logging.getLogger(__name__)


def prepare_configured(
    configs_df: DataFrame,
    sources: Mapping[str, DataFrame],
    folder: str,
    input_path: str | None = None,
) -> dict[PanelSpec, Commit]:
    """Save one snapshot per valid configuration, under the configuration's name.

    Invalid configurations are skipped, logged and written to ``folder/reports``. Each configuration
    reads its own columns, so it runs as a separate job; the jobs run concurrently.
    """
    spark = configs_df.sparkSession
    validated_df = with_config_status(configs_df, sources)
    specs = []
    report_tables = {"rejected_configs": validated_df.filter("status != 'ok'")}
    CommitLog(spark, f"{folder}/reports").commit("configs", report_tables)
    for config in validated_df.toLocalIterator():
        if config.status == "ok":
            specs.append(spec_from_config(config))
        else:
            log.warning(
                "Skipping configuration %r: %s", config.config_name, config.status
            )

    def prepare_snapshot(spec: PanelSpec) -> Commit:
        return SnapshotStore(spark, folder).save_prepared(
            prepare(sources, spec), input_path
        )

    return dict(zip(specs, run_concurrently(spark, prepare_snapshot, specs)))


def forecast_configured(
    configs_df: DataFrame,
    sources: Mapping[str, DataFrame],
    folder: str,
    models: FamilyChoice = SELECT_ALL,
    selection: str = SELECT_ALL,
    spec: ForecastSpec = ForecastSpec(),
    input_path: str | None = None,
) -> dict[str, Commit]:
    """Prepare and forecast every valid configuration; return the saved runs by configuration name.

    The forecasting step receives only that name, and reads the column roles, the total's label and
    the grain from the hand-off record. A configuration that produces no series has no such record,
    so it is logged and skipped.
    """
    spark, dataset_names = configs_df.sparkSession, []
    for panel_spec, snapshot in prepare_configured(
        configs_df, sources, folder, input_path
    ).items():
        if snapshot.read(RECORDS).isEmpty():
            log.warning(
                "Configuration %r leaves no series to forecast", panel_spec.name
            )
        else:
            dataset_names.append(panel_spec.name)

    def forecast_dataset(name: str) -> Commit:
        return forecast_handoff(spark, folder, models, selection, spec, dataset=name)

    return dict(
        zip(dataset_names, run_concurrently(spark, forecast_dataset, dataset_names))
    )
