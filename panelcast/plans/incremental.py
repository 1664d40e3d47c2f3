"""Incrementally maintained panel whose update cost scales with the size of each batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.money import cents_to_dollars
from panelcast.functions.sql import to_column_map, to_aliased_columns, quoted
from panelcast.operators.densify import fill_gaps, union_by_name
from panelcast.operators.holidays import with_holiday_counts
from panelcast.operators.postings import (
    measure_names,
    roll_up,
    period_slice_end,
    spans,
    sum_columns,
    drop_excluded_entities,
)
from panelcast.operators.trimming import (
    covered_months,
    entity_bounds,
    total_bounds,
    trim_series_sums,
)
from panelcast.settings import PanelSpec
from panelcast.sources.keyed_table import N_BUCKETS, KeyedTable
from panelcast.workspace import run_concurrently

SaveFn = Callable[[DataFrame], DataFrame]

_BOUND_COLUMNS = ("start_date", "end_date", "n_months")


class IncrementalPanel:
    """Maintains untrimmed sums, entity date spans, total series sums and the derived panel.

    Sums are stored per period for the target and per day for side sources, so postings that are
    initially trimmed or outside their entity's span are included once later batches extend it.
    Spans only grow, so a batch recomputes only the periods it posts to or that a changed bound
    crosses, and the total series is updated with only the newly included sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        spec: PanelSpec,
        excluded: DataFrame | None = None,
        n_buckets: int = N_BUCKETS,
    ):
        def make_table(name: str, *table_args) -> KeyedTable:
            return KeyedTable(
                spark, f"{base_path}/{name}", *table_args, n_buckets=n_buckets
            )

        self.spark = spark
        self.spec = spec
        self.excluded = excluded
        self.sums = make_table(
            "sums", spec.keys, ["is_target", "ds", "period"], "period"
        )
        self.spans = make_table("spans", spec.keys)
        self.members = make_table("members", spec.keys, ["ds"], "ds")
        self.total_sums = make_table("total_sums", spec.scope, ["is_span", "ds"])
        self.totals = make_table("totals", spec.keys, ["ds"])

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the panel, optionally pruned to partitions containing the ``lookup_df`` series."""
        tables = [self.members, self.totals] if self.spec.has_total else [self.members]
        return union_by_name([table.read(lookup_df) for table in tables])

    def add(self, batch_id: int, postings: DataFrame, save_fn: SaveFn) -> DataFrame:
        """Ingest a batch of valid postings with an ``is_target`` flag. Replays are idempotent.

        Returns the bounds of the affected series. ``save_fn`` materializes intermediate tables.
        """
        spec, keys = self.spec, self.spec.keys
        measures = measure_names(postings, [*keys, "is_target"])
        date_cols = to_column_map(
            ds=f"if(is_target, {period_slice_end(spec.grain, 'day')}, day)",
            period=spec.grain.period_end("day"),
        )
        combine = partial(_merge_sums, self.sums.keys, measures)
        batch_sums = save_fn(
            drop_excluded_entities(
                combine(postings.withColumns(date_cols)), spec, self.excluded
            )
        )
        _, bound_changes = self._together(
            lambda: self.sums.add(batch_id, batch_sums, combine),
            lambda: save_fn(self._moved_bounds(batch_id, batch_sums)),
        )
        changed_periods = save_fn(self._changed_periods(batch_sums, bound_changes))
        period_sums = save_fn(self._sums_of(changed_periods, measures))
        update_total = partial(
            self._update_total,
            batch_id,
            batch_sums,
            period_sums,
            bound_changes,
            measures,
            save_fn,
        )
        _, _, *total_bounds_dfs = self._together(
            lambda: self.spans.merge(
                batch_id, bound_changes.select(*keys, "new.first_day", "new.last_day")
            ),
            lambda: self._rebuild_members(
                batch_id, period_sums, changed_periods, measures
            ),
            *[update_total] * spec.has_total,
        )
        return union_by_name(
            [
                bound_changes.filter(self._is_member).select(*keys, *_BOUND_COLUMNS),
                *total_bounds_dfs,
            ]
        )

    @property
    def _is_member(self) -> Column:
        return ~F.col("series_id").eqNullSafe(self.spec.total_name)

    def _together(self, *tasks: Callable) -> list:
        return run_concurrently(self.spark, lambda task: task(), tasks)

    def _moved_bounds(self, batch_id: int, batch_sums: DataFrame) -> DataFrame:
        """Return each affected entity's bounds, with its ``old`` and ``new`` span and limits."""
        keys = self.spec.keys
        span_struct = F.struct("first_day", "last_day", "lo", "hi")
        old_spans = self.spans.read_before(
            batch_id, batch_sums.select(*keys, "first_day", "last_day")
        )
        old_spans = old_spans.join(batch_sums, keys, "left_semi")
        new_spans = spans(
            old_spans.unionByName(
                batch_sums.filter("is_target").select(old_spans.columns)
            ),
            keys,
        )
        old_bounds = entity_bounds(old_spans, self.spec).select(
            *keys, span_struct.alias("old")
        )
        new_bounds = entity_bounds(new_spans, self.spec).select(
            *keys, *_BOUND_COLUMNS, span_struct.alias("new")
        )
        return new_bounds.join(old_bounds, keys, "left")

    def _changed_periods(
        self, batch_sums: DataFrame, bound_changes: DataFrame
    ) -> DataFrame:
        grain, keys = self.spec.grain, self.spec.keys
        start_changed = (
            "old IS NULL OR new.first_day < old.first_day OR new.lo < old.lo"
        )
        ranges_expr = f"""stack(2,
            {start_changed}, new.first_day, coalesce(old.lo, new.last_day),
            new.last_day > old.last_day, old.hi, new.last_day) AS (has_moved, opens, closes)"""
        crossed_periods = (
            bound_changes.selectExpr(*keys, ranges_expr)
            .filter("has_moved")
            .selectExpr(
                "*",
                f"explode(sequence(0, {grain.distance('opens', 'closes')})) AS later",
            )
            .select(
                *keys,
                *to_aliased_columns(
                    period=grain.shift(grain.period_end("opens"), "later")
                ),
            )
        )
        return (
            crossed_periods.unionByName(batch_sums.select(crossed_periods.columns))
            .distinct()
            .join(bound_changes, keys)
        )

    def _sums_of(self, changed_periods: DataFrame, measures: list[str]) -> DataFrame:
        """Aggregate the stored sums of the changed periods by period slice and inclusion flags.

        ``_is_kept`` flags sums within series bounds; ``_is_gained`` flags sums new to the total.
        """
        keys = [*self.spec.keys, "period"]
        group_cols = to_aliased_columns(
            _slice_end=period_slice_end(self.spec.grain, "first_day"),
            _is_kept="first_day BETWEEN start_date AND end_date",
            _is_gained=f"{_is_included_in_total('new')} AND NOT {_is_included_in_total('old')}",
        )
        return spans(
            self.sums.read(changed_periods).join(changed_periods, keys),
            [*keys, *group_cols],
            *sum_columns(measures),
        )

    def _rebuild_members(
        self,
        batch_id: int,
        period_sums: DataFrame,
        changed_periods: DataFrame,
        measures: list[str],
    ) -> None:
        keys = self.spec.keys
        period_end = self.spec.grain.period_end
        in_bounds_periods = changed_periods.filter(
            f"period BETWEEN start_date AND {period_end('end_date')}"
        )
        agg_cols = to_aliased_columns(
            **{name: f"coalesce(sum({quoted(name)}), 0)" for name in measures}
        )
        periods = (
            union_by_name([period_sums.filter("_is_kept"), in_bounds_periods])
            .filter(self._is_member)
            .groupBy(*keys, F.col("period").alias("ds"))
            .agg(*agg_cols)
        )
        self.members.merge(batch_id, self._as_panel(periods))

    def _update_total(
        self,
        batch_id: int,
        batch_sums: DataFrame,
        period_sums: DataFrame,
        bound_changes: DataFrame,
        measures: list[str],
        save_fn: SaveFn,
    ) -> DataFrame:
        """Update the total's sums and rebuild its panel rows, only one short series per dataset."""
        spec = self.spec
        newly_included = union_by_name(
            [
                batch_sums.join(bound_changes, spec.keys).filter(
                    _is_included_in_total("old")
                ),
                period_sums.filter("_is_gained"),
            ]
        ).select(*spec.scope, "first_day", "last_day", *map(quoted, measures))
        coverage = covered_months(
            bound_changes.filter("NOT new <=> old").select(*spec.scope, "new.*"), spec
        )
        span_cols = to_aliased_columns(
            ds="month_start", first_day="opens", last_day="closes", is_span="true"
        )
        increments = roll_up(newly_included, spec.scope, spec.grain).withColumn(
            "is_span", F.lit(False)
        )
        changes = save_fn(
            union_by_name([increments, coverage.select(*spec.scope, *span_cols)])
        )
        self.total_sums.add(
            batch_id, changes, partial(_merge_sums, self.total_sums.keys, measures)
        )

        state = self.total_sums.read(changes if spec.scope else None)
        bounds = save_fn(
            total_bounds(state.filter("is_span"), spec).select(
                *spec.keys, *_BOUND_COLUMNS
            )
        )
        untrimmed_sums = (
            state.filter("NOT is_span").drop("is_span").withColumns(spec.total_keys)
        )
        trimmed_sums = trim_series_sums(
            untrimmed_sums, bounds.filter("end_date IS NOT NULL"), spec
        )
        periods = fill_gaps(trimmed_sums, spec.keys, spec.grain, measures).drop(
            *_BOUND_COLUMNS
        )
        self.totals.merge(batch_id, self._as_panel(periods), bounds.select(spec.keys))
        return bounds

    def _as_panel(self, periods: DataFrame) -> DataFrame:
        return with_holiday_counts(
            cents_to_dollars(periods), self.spec.grain, self.spec.count_observed
        )


def _is_included_in_total(span_col: str) -> str:
    """Build a SQL predicate for inclusion in the total, given the ``old`` or ``new`` span."""
    return f"(is_target OR (ds BETWEEN {span_col}.first_day AND {span_col}.last_day) <=> true)"


def _merge_sums(keys: list[str], measures: list[str], rows: DataFrame) -> DataFrame:
    return spans(rows, keys, *sum_columns(measures))
