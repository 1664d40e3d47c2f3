"""Command-line interface: ``python -m panelcast prepare | forecast | report``."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from panelcast.plans.folders import prepare_folders
from panelcast.plans.forecasting import forecast_handoff
from panelcast.plans.preparation import prepare_and_save
from panelcast.settings import SELECT_ALL, ForecastSpec, PanelSpec
from panelcast.sources.csv_exports import CsvExports, read_csv_sources
from panelcast.sources.results import ResultStore
from panelcast.sources.slots import RECORDS
from panelcast.sources.snapshots import SnapshotStore


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    args.run(SparkSession.builder.appName("panelcast").getOrCreate(), args)


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    spec = (
        PanelSpec.from_json(args.settings.read_text()) if args.settings else PanelSpec()
    )
    if args.each_folder:
        exports = CsvExports.for_spec(spark, args.input, spec)
        saved = prepare_folders(exports, args.project, spec)
    else:
        sources = read_csv_sources(spark, args.input, spec, args.multi_line)
        store = SnapshotStore(spark, args.project)
        saved = prepare_and_save(sources, spec, store, input_path=args.input)
    saved.read(RECORDS).select("dataset", "as_of", "n_series", "n_rows").show(
        truncate=False
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    spec = ForecastSpec(args.holdout, args.horizon)
    saved = forecast_handoff(
        spark, args.project, args.model, args.series, spec, args.dataset
    )
    columns = ("dataset", "selection", "as_of", "status", "n_eligible", "n_failed")
    saved.read(RECORDS).select(*columns).show(truncate=False)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    metrics = ResultStore(spark, args.project).read("metrics", selection=args.series)
    keys = ("dataset", "as_of", "series_id", "model")
    report = metrics.select(
        *keys, "status", "train_mape", "test_mape", "seconds"
    ).orderBy(*keys)
    report.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast")
    subparsers = parser.add_subparsers(required=True)

    prepare = subparsers.add_parser("prepare", help="turn CSV files into a saved panel")
    prepare.add_argument(
        "input", help="a folder with the target file and any side files"
    )
    prepare.add_argument(
        "--settings", type=Path, help="a JSON file of PanelSpec fields"
    )
    read_mode_group = prepare.add_mutually_exclusive_group()
    read_mode_group.add_argument(
        "--each-folder",
        action="store_true",
        help="every folder under the input is a dataset",
    )
    read_mode_group.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )

    forecast = subparsers.add_parser(
        "forecast", help="forecast the panel that was saved last"
    )
    forecast.add_argument(
        "--model", nargs="+", default=[SELECT_ALL], help="model families, or All"
    )
    forecast.add_argument("--dataset", help="one dataset; by default all of them")
    forecast.add_argument("--holdout", type=int, default=ForecastSpec.holdout)
    forecast.add_argument("--horizon", type=int, default=ForecastSpec.horizon)

    report = subparsers.add_parser(
        "report", help="show the accuracy of saved forecasts"
    )
    report.add_argument("--rows", type=int, default=100, help="how many rows to print")

    for command, run in (
        (prepare, _run_prepare),
        (forecast, _run_forecast),
        (report, _run_report),
    ):
        command.add_argument(
            "project", help="the folder that holds snapshots and results"
        )
        command.set_defaults(run=run)
    for command in (forecast, report):
        command.add_argument("--series", default=SELECT_ALL, help="one series, or All")
    return parser


if __name__ == "__main__":
    main()
