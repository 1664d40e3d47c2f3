"""Incremental refresh of published forecasts as postings arrive."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import month_label
from panelcast.models.outcomes import Family
from panelcast.operators.densify import union_by_name
from panelcast.operators.panel import Panel
from panelcast.operators.trimming import with_eligibility
from panelcast.plans.incremental import IncrementalPanel
from panelcast.settings import ForecastSpec, PanelSpec
from panelcast.sources.keyed_table import N_BUCKETS, KeyedTable
from panelcast.streaming.live_panel import LivePanel
from panelcast.workspace import scratch_tables


class ForecastRefresh(LivePanel):
    """Refits only the series whose prepared history changed; drops those no longer eligible.

    Only series affected by a batch can change or become eligible, so only their history is read.
    Other series are checked only when the latest month advances, which makes them stale.

    The ``fitted`` table stores a fingerprint of the history each series was last fitted on,
    including failed fits. It is written after the forecasts, so a batch interrupted between the
    two writes refits the same series on retry.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        spec: PanelSpec,
        family: Family,
        excluded: DataFrame | None = None,
        forecast_spec: ForecastSpec = ForecastSpec(),
        n_buckets: int = N_BUCKETS,
    ):
        def make_table(name: str, *keys) -> KeyedTable:
            return KeyedTable(
                self.spark, f"{folder}/{name}", *keys, n_buckets=n_buckets
            )

        super().__init__({spec.target: stream}, folder, spec, excluded, n_buckets)
        self.family = family
        self.forecast_spec = forecast_spec
        self.latest = make_table("latest", spec.scope)
        self.fitted = make_table("fitted", spec.keys)
        self.forecasts = make_table("forecasts", spec.keys, ["step"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self.spec.keys
        uses_holidays = self.family.model.uses_holidays
        with scratch_tables(self.spark) as save:
            affected = self.panel.add(batch_id, batch_df, save)
            end_dates = affected.select(*self.spec.scope, "end_date")
            previous_ends = self.latest.read_before(batch_id, end_dates)
            self.latest.add(batch_id, end_dates, self._latest_end)
            eligibility = save(
                with_eligibility(union_by_name([affected, previous_ends]), self.spec)
            )

            panel = _AffectedSeries(self.spec, eligibility, self.panel)
            series = panel.series(spec=self.forecast_spec, holidays=uses_holidays)
            fingerprint = F.sha2(F.to_json(F.struct("as_of", "last_ds", "y")), 256)
            current = series.frame.withColumn("fingerprint", fingerprint)
            template = eligibility.select(
                *keys, "as_of", F.lit("").alias("fingerprint")
            )
            previous_fits = self.fitted.read_before(
                batch_id, template.filter("series_id IS NOT NULL")
            )
            outdated = save(
                current.join(previous_fits, [*keys, "fingerprint"], "left_anti")
            )

            merge_scope = outdated.select(keys)
            if not eligibility.filter(
                "series_id IS NULL AND months_missing > 0"
            ).isEmpty():
                merge_scope = save(
                    merge_scope.unionByName(self._left_behind(batch_id, template))
                )
            refits = self.family.run(
                replace(series, frame=outdated.drop("fingerprint"))
            ).future
            self.forecasts.merge(
                batch_id,
                refits.select(*keys, "step", "as_of", "ds", "yhat"),
                merge_scope,
            )
            self.fitted.merge(batch_id, outdated.select(template.columns), merge_scope)

    def read(self) -> DataFrame:
        return self.forecasts.read()

    def _latest_end(self, end_dates: DataFrame) -> DataFrame:
        latest = end_dates.groupBy(*self.spec.scope).agg(
            F.max("end_date").alias("end_date")
        )
        return latest.filter("end_date IS NOT NULL")

    def _left_behind(self, batch_id: int, template: DataFrame) -> DataFrame:
        """Return the keys of stale series, last fitted before their dataset's latest month."""
        scope = self.spec.scope
        latest_months = self.latest.read().selectExpr(
            *scope, f"{month_label('end_date')} AS as_of"
        )
        fitted = self.fitted.read_before(batch_id, template, whole=True)
        return fitted.join(latest_months, [*scope, "as_of"], "left_anti").select(
            self.spec.keys
        )


@dataclass(frozen=True)
class _AffectedSeries(Panel):
    """The series affected by one batch, with history read from the stored panel."""

    spec: PanelSpec
    bounds: DataFrame
    stored: IncrementalPanel

    @property
    def roster(self) -> DataFrame:
        series_bounds = self.bounds.filter("series_id IS NOT NULL")
        return series_bounds.withColumn("dataset", self.spec.dataset_name).selectExpr(
            *self.spec.saved_keys,
            "start_date",
            "end_date",
            "status = 'eligible' AS eligible",
        )

    def history(self, selected_series: DataFrame) -> DataFrame:
        return self.stored.read(selected_series).join(selected_series, self.spec.keys)
