"""The prepared panel: trimmed, gap-filled series and their profile."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.money import cents_to_dollars
from panelcast.functions.sql import column
from panelcast.operators.densify import fill_gaps, pack_values
from panelcast.operators.holidays import with_holiday_counts
from panelcast.operators.postings import measure_names, spans
from panelcast.operators.profile import profile_series
from panelcast.operators.series import SeriesSet, pack_series, with_regressors
from panelcast.operators.trimming import (
    aggregate_within_bounds,
    series_bounds,
    with_eligibility,
)
from panelcast.settings import SELECT_ALL, ForecastSpec, PanelSpec
from panelcast.workspace import materialize

_MONTH_COUNT_COLUMNS = ("months_missing", "n_months")


def is_selected(selection: str) -> Column:
    """Return a predicate that matches the named series, or every series for ``All``."""
    return F.lit(True) if selection == SELECT_ALL else F.col("series_id") == selection


class Panel(ABC):
    """A collection of series to forecast, either newly prepared or loaded from a snapshot."""

    spec: PanelSpec

    @property
    @abstractmethod
    def roster(self) -> DataFrame:
        """One row per series: saved keys, ``start_date``, ``end_date`` and ``eligible``."""

    @abstractmethod
    def history(self, selected_series: DataFrame) -> DataFrame:
        """Expand the given ``roster`` rows to one row per non-empty period, with ``ds`` and ``y``."""

    def eligible(self, selection: str = SELECT_ALL) -> DataFrame:
        """Return the selected ``roster`` rows that have enough history and reach the latest month."""
        return self.roster.filter("eligible").filter(is_selected(selection))

    def series(
        self,
        selected_series: DataFrame | None = None,
        spec: ForecastSpec = ForecastSpec(),
        holidays: bool = False,
    ) -> SeriesSet:
        """Pack the given ``roster`` rows for modelling. Defaults to all eligible series."""
        selected_series = (
            self.eligible() if selected_series is None else selected_series
        )
        series = pack_series(self.history(selected_series), self.spec, spec)
        return (
            with_regressors(series, selected_series, self.spec.count_observed)
            if holidays
            else series
        )


@dataclass(frozen=True)
class Prepared(Panel):
    """The result of preparation. Every table derives from ``sums``; raw rows are not read again.

    ``bounds`` has one row per series, including series left empty by trimming, with its date
    bounds, its dataset's ``as_of`` month and its eligibility ``status``.
    """

    spec: PanelSpec
    sums: DataFrame
    bounds: DataFrame
    kept: DataFrame | None = None
    """The trimmed sums of all series, or None until they are materialized."""

    @classmethod
    def from_sums(cls, sums: DataFrame, spec: PanelSpec) -> "Prepared":
        """Build a panel from the included entities' sums, which should be cheap to rescan."""
        entity_spans = materialize(spans(sums, spec.keys))
        bounds = with_eligibility(materialize(series_bounds(entity_spans, spec)), spec)
        return cls(spec, sums, bounds.withColumn("dataset", spec.dataset_name))

    def materialized(self) -> "Prepared":
        """Return a copy with materialized trimmed sums, so the panel and summary share a shuffle."""
        return replace(self, kept=materialize(self._all_kept))

    @property
    def roster(self) -> DataFrame:
        non_empty_bounds = self.bounds.filter("end_date IS NOT NULL")
        return non_empty_bounds.selectExpr("*", "status = 'eligible' AS eligible")

    def history(self, selected_series: DataFrame) -> DataFrame:
        return cents_to_dollars(self._kept(selected_series))

    def periods(self, selected_series: DataFrame) -> DataFrame:
        """Return the gap-filled periods, with amounts in cents, for the given ``roster`` rows."""
        return self._filled(self._kept(selected_series))

    @property
    def packed(self) -> DataFrame:
        """One row per series, with its dates, month counts and the array ``y_cents``."""
        group_columns = [*self.spec.saved_keys, *_MONTH_COUNT_COLUMNS]
        return pack_values(self._all_kept, group_columns, self.spec.grain, "y_cents")

    @property
    def panel(self) -> DataFrame:
        """One row per series and period end ``ds``: ``y``, the extra measures, holiday counts."""
        periods = cents_to_dollars(self._filled(self._all_kept))
        return with_holiday_counts(periods, self.spec.grain, self.spec.count_observed)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per series: span, staleness, size, validity, negative periods and outliers."""
        return profile_series(self.packed, self.spec)

    @property
    def _all_kept(self) -> DataFrame:
        return (
            self._kept(self.roster, *_MONTH_COUNT_COLUMNS)
            if self.kept is None
            else self.kept
        )

    def _filled(self, trimmed_sums: DataFrame) -> DataFrame:
        spec = self.spec
        measures = measure_names(self.sums, spec.keys)
        filled = fill_gaps(trimmed_sums, spec.keys, spec.grain, measures)
        return filled.select(*spec.saved_keys, "ds", *map(column, measures))

    def _kept(self, selected_series: DataFrame, *columns: str) -> DataFrame:
        bounds = selected_series.select(
            *self.spec.saved_keys, "start_date", "end_date", *columns
        )
        return aggregate_within_bounds(self.sums, bounds, self.spec)
