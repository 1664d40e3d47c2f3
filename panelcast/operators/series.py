"""Pack each series into a single row, the input format that models expect.

A packed row holds one value per period, so its size depends on the date range, not the input volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import slice_ending_at
from panelcast.functions.dates import Grain
from panelcast.functions.errors import ape
from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.operators.densify import pack_values
from panelcast.operators.holidays import HOLIDAY_COLUMNS, with_holiday_counts
from panelcast.settings import ForecastSpec, PanelSpec
from panelcast.workspace import materialize_with_metrics

BACKTEST = "backtest"
REFIT = "refit"


@dataclass(frozen=True)
class SeriesSet:
    """A collection of packed series to forecast.

    ``frame`` contains the ``keys``, the values ``y`` in date order and the last period ``last_ds``.
    For holiday models it also has ``regressors``, an array of counts per past and future period.
    ``count`` and ``mean_length`` are populated when the set is materialized.
    """

    frame: DataFrame
    keys: Sequence[str]
    grain: Grain = Grain.MONTHLY
    spec: ForecastSpec = ForecastSpec()
    count: int | None = None
    mean_length: float | None = None

    def materialized(self) -> "SeriesSet":
        """Materialize the series if needed, recording their count and mean length."""
        if self.count is not None:
            return self
        size_metrics = F.count("*"), F.expr("coalesce(avg(size(y)), 0)")
        df, (count, mean_length) = materialize_with_metrics(self.frame, *size_metrics)
        return replace(self, frame=df, count=count, mean_length=mean_length)

    def only(self, keys_df: DataFrame) -> "SeriesSet":
        """Keep the series that match ``keys_df``, which has a subset of the key columns."""
        df = self.frame.join(keys_df, keys_df.columns, "left_semi")
        return replace(self, frame=df, count=None, mean_length=None)

    def without(self, keys_df: DataFrame) -> "SeriesSet":
        """Drop the series that match ``keys_df``, which has a subset of the key columns."""
        df = self.frame.join(keys_df, keys_df.columns, "left_anti")
        return replace(self, frame=df, count=None, mean_length=None)

    @property
    def n_train(self) -> str:
        """SQL expression for the number of periods before the holdout."""
        return f"greatest(array_size(y) - {self.spec.holdout:d}, 0)"

    def can_be_scored(self, burn_in: int) -> str:
        """Return a SQL predicate for whether training and holdout percentage errors are defined.

        Each segment needs a nonzero actual; the first ``burn_in`` training periods are ignored.
        """
        segments = (
            f"at >= {burn_in:d} AND at < {self.n_train}",
            f"at >= {self.n_train}",
        )
        return " AND ".join(
            f"size(filter(y, (x, at) -> x != 0 AND {segment})) > 0"
            for segment in segments
        )

    def stage(self, name: str) -> dict[str, str]:
        """Return SQL for how many periods a stage fits (``n_obs``) and predicts (``steps``)."""
        if name == BACKTEST:
            return {"n_obs": self.n_train, "steps": f"{self.spec.holdout:d}"}
        return {"n_obs": "array_size(y)", "steps": f"{self.spec.horizon:d}"}

    def both_stages(self) -> DataFrame:
        """Return two rows per series: ``backtest`` on the training periods and ``refit`` on all periods."""
        stage_rows = [
            f"'{name}', {', '.join(self.stage(name).values())}"
            for name in (BACKTEST, REFIT)
        ]
        return self.frame.selectExpr(
            "*", f"stack(2, {', '.join(stage_rows)}) AS (stage, n_obs, steps)"
        )

    def unpack(
        self, df: DataFrame, predictions_expr: str, end_offset: int = 0
    ) -> DataFrame:
        """Explode a prediction array that ends ``end_offset`` periods after the series ends.

        Adds ``yhat``, its period ``ds``, its offset ``ahead`` from the end of the series, and the
        error ``ape``. ``y`` is replaced by that period's actual, which is null for future periods.
        """
        return (
            df.selectExpr(
                "*", f"posexplode(reverse({predictions_expr})) AS (ahead, yhat)"
            )
            .withColumns(to_column_map(ahead=f"{end_offset:d} - ahead"))
            .withColumns(
                to_column_map(
                    ds=self.grain.shift("last_ds", "ahead"),
                    y="get(y, size(y) + ahead - 1)",
                )
            )
            .withColumns(to_column_map(ape=ape("y", "yhat")))
        )

    def future_steps(self, df: DataFrame, forecast_expr: str) -> DataFrame:
        """Explode the array ``forecast_expr`` into rows with ``step``, ``ds`` and ``yhat``."""
        return self.unpack(df, forecast_expr, self.spec.horizon).withColumnRenamed(
            "ahead", "step"
        )


def pack_series(
    periods_df: DataFrame, panel_spec: PanelSpec, spec: ForecastSpec
) -> SeriesSet:
    """Pack period rows, with ``ds``, ``y`` and the series' start and end dates, into one row per series."""
    keys = panel_spec.saved_keys
    grain = panel_spec.grain
    packed_df = pack_values(periods_df, keys, grain, "y")
    df = packed_df.select(
        *keys, *to_aliased_columns(last_ds=grain.period_end("end_date")), "y"
    )
    return SeriesSet(df, keys, grain, spec)


def with_regressors(
    series: SeriesSet, bounds_df: DataFrame, count_observed: bool
) -> SeriesSet:
    """Add holiday ``regressors`` to each series by slicing a shared calendar that is computed once.

    ``bounds_df`` contains the series' start and end dates.
    """
    grain, horizon = series.grain, series.spec.horizon
    date_range_aggs = to_aliased_columns(
        opens=grain.period_end("min(start_date)"), closes="max(end_date)"
    )
    offsets_expr = f"explode(sequence(0, {grain.distance('opens', 'closes')} + {horizon:d})) AS place"
    periods_df = bounds_df.agg(*date_range_aggs).selectExpr("opens", offsets_expr)
    periods_df = periods_df.select(
        *to_aliased_columns(ds=grain.shift("opens", "place"))
    )
    counts_expr = (
        f"CAST(array({', '.join(HOLIDAY_COLUMNS)}) AS array<double>) AS counts"
    )
    calendar_df = with_holiday_counts(
        periods_df, grain, count_observed, horizon
    ).selectExpr(f"sort_array(collect_list(struct(ds, {counts_expr})))")
    end_pos = f"{grain.distance('calendar[0].ds', 'last_ds')} + 1 + {horizon:d}"
    regressors = to_column_map(
        regressors=slice_ending_at("calendar", end_pos, f"size(y) + {horizon:d}")
        + ".counts"
    )
    df = series.frame.withColumn("calendar", calendar_df.scalar()).withColumns(
        regressors
    )
    return replace(series, frame=df.drop("calendar"))


def split_holdout(
    periods_df: DataFrame, keys: Sequence[str], spec: ForecastSpec
) -> DataFrame:
    """Add each period's ``position`` in its series and its ``segment``: train or holdout."""
    series_window = Window.partitionBy(*keys).orderBy("ds")
    is_holdout = F.lead("ds", spec.holdout).over(series_window).isNull()
    return periods_df.withColumns(
        {
            "position": F.row_number().over(series_window),
            "segment": F.when(is_holdout, "holdout").otherwise("train"),
        }
    )


def future_periods(
    bounds_df: DataFrame, panel_spec: PanelSpec, spec: ForecastSpec
) -> DataFrame:
    """Generate one row per forecast ``step`` after each series' ``end_date``, with holiday counts."""
    grain = panel_spec.grain
    steps_df = bounds_df.selectExpr(
        "*", f"explode(sequence(1, {spec.horizon:d})) AS step"
    )
    ds = to_aliased_columns(ds=grain.shift(grain.period_end("end_date"), "step"))
    periods_df = steps_df.select(*panel_spec.keys, "step", *ds)
    return with_holiday_counts(
        periods_df, grain, panel_spec.count_observed, spec.horizon
    )
