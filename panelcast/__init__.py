"""Prepare, backtest and forecast many time series in parallel on Apache Spark."""

from panelcast.functions.dates import Grain
from panelcast.kernels.records import Fit, FitTask
from panelcast.models.closed_form import ClosedForm
from panelcast.models.estimated import Sarima, UserModel
from panelcast.models.grid_search import GridSearch
from panelcast.models.outcomes import Forecast
from panelcast.models.single_fit import SingleFit
from panelcast.models.stepwise import StepwiseSearch
from panelcast.models.tbats import Tbats
from panelcast.operators.panel import Prepared
from panelcast.plans.configured import forecast_configured, prepare_configured
from panelcast.plans.forecasting import forecast, forecast_and_save, forecast_handoff
from panelcast.plans.preparation import prepare, prepare_and_save
from panelcast.settings import ForecastSpec, PanelSpec
from panelcast.sources.csv_exports import CsvExports, read_csv_sources
from panelcast.sources.results import ResultStore
from panelcast.sources.snapshots import Snapshot, SnapshotError, SnapshotStore

__all__ = [
    "ClosedForm",
    "CsvExports",
    "Fit",
    "FitTask",
    "Forecast",
    "ForecastSpec",
    "Grain",
    "GridSearch",
    "PanelSpec",
    "Prepared",
    "ResultStore",
    "Sarima",
    "SingleFit",
    "Snapshot",
    "SnapshotError",
    "SnapshotStore",
    "StepwiseSearch",
    "Tbats",
    "UserModel",
    "forecast",
    "forecast_and_save",
    "forecast_configured",
    "forecast_handoff",
    "prepare",
    "prepare_and_save",
    "prepare_configured",
    "read_csv_sources",
]
