"""Trim partial first and last months, and determine which series are eligible for forecasting.

Everything is derived from each series' first and last day, so no daily rows are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import Grain, month_label
from panelcast.functions.sql import to_column_map, to_aliased_columns, quoted
from panelcast.operators.joins import join_group_facts
from panelcast.operators.postings import measure_names, roll_up
from panelcast.settings import PanelSpec
from panelcast.workspace import get_full_parallelism

_months_between = Grain.MONTHLY.distance


def entity_bounds(entity_spans: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add the trim limits ``lo`` and ``hi`` to each span, along with the retained date range.

    Adds ``n_kept_days``, plus ``start_date``, ``end_date`` and ``n_months`` (null if no days remain).
    """
    has_later_month_in_year = "month(first_day) < 12 AND last_day > last_day(first_day)"
    return entity_spans.withColumns(
        _trim_limits(has_later_month_in_year, spec)
    ).withColumns(
        to_column_map(
            n_kept_days="greatest(datediff(hi, lo) + 1, 0L)",
            start_date="if(lo <= hi, lo, NULL)",
            end_date="if(lo <= hi, hi, NULL)",
            n_months=f"if(lo <= hi, {_months_between('lo', 'hi')} + 1L, NULL)",
        )
    )


def total_bounds(entity_spans: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the :func:`entity_bounds` columns for the total series, which covers the union of all spans.

    The union can have gaps, so it is built per month as a bitmask of covered days.
    """
    has_later_month_in_year = "year(get(months, 1).opens) <=> year(first_day)"
    months_expr = "sort_array(collect_list(struct(opens, closes, n_days)))"
    return (
        covered_months(entity_spans, spec)
        .groupBy(*spec.scope)
        .agg(
            *to_aliased_columns(
                first_day="min(opens)", last_day="max(closes)", months=months_expr
            )
        )
        .filter("first_day IS NOT NULL")
        .withColumns(_trim_limits(has_later_month_in_year, spec) | spec.total_keys)
        .withColumns(
            to_column_map(
                kept="filter(months, one -> one.opens >= lo AND one.closes <= hi)"
            )
        )
        .withColumns(
            to_column_map(
                n_kept_days="aggregate(kept.n_days, 0L, (so_far, more) -> so_far + more)",
                start_date="array_min(kept.opens)",
                end_date="array_max(kept.closes)",
                n_months="bigint(nullif(array_size(kept), 0))",
            )
        )
        .drop("months", "kept")
    )


def series_bounds(entity_spans: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the bounds of every series. An entity with the total's name only contributes to the total."""
    entity_bounds_df = entity_bounds(entity_spans, spec)
    if not spec.has_total:
        return entity_bounds_df
    non_total_df = entity_bounds_df.filter(F.col("series_id") != spec.total_name)
    return non_total_df.unionByName(total_bounds(entity_spans, spec))


def with_eligibility(bounds_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add the dataset's latest month ``as_of``, ``months_missing`` up to it, and an eligibility ``status``."""
    latest_df = bounds_df.groupBy(*spec.scope).agg(
        *to_aliased_columns(_latest="max(end_date)", _n_series="count(*)")
    )
    months_missing = _months_between("end_date", "_latest")
    status_expr = f"""CASE WHEN end_date IS NULL THEN 'trimmed_away'
                      WHEN n_months < {spec.min_months:d} THEN 'too_short'
                      WHEN {months_missing} > 0 THEN 'stale'
                      ELSE 'eligible' END"""
    eligibility_cols = to_column_map(
        as_of=month_label("_latest"), months_missing=months_missing, status=status_expr
    )
    joined_df = join_group_facts(bounds_df, latest_df, spec.scope, "_n_series")
    return joined_df.withColumns(eligibility_cols).drop("_latest", "_n_series")


def aggregate_within_bounds(
    sums_df: DataFrame, bounds_df: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Aggregate sums by period from ``start_date`` to ``end_date`` for each series in ``bounds_df``.

    The total is computed before any entity is trimmed. Empty periods may be missing.
    Columns of ``bounds_df`` are preserved, and downstream steps reuse the partitioning by series.
    """
    if spec.has_total:
        total_df = roll_up(sums_df.drop(*spec.entity_keys), spec.scope, spec.grain)
        non_total_df = sums_df.filter(F.col("series_id") != spec.total_name)
        sums_df = non_total_df.unionByName(total_df.withColumns(spec.total_keys))
    return trim_series_sums(sums_df, bounds_df, spec)


def trim_series_sums(
    sums_df: DataFrame, bounds_df: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Aggregate like :func:`aggregate_within_bounds`, from sums that already include every series."""
    keys = spec.keys
    grain = spec.grain
    measures = measure_names(sums_df, spec.keys)
    # Out-of-bounds sums are zeroed and assigned to the first period rather than dropped, so that
    # a series with no postings within its bounds still has a row.
    is_in_bounds = "first_day >= start_date AND first_day <= end_date"
    period = to_aliased_columns(
        ds=grain.period_end(f"if({is_in_bounds}, first_day, start_date)")
    )
    sum_exprs = {
        name: f"coalesce(sum(if({is_in_bounds}, {quoted(name)}, 0)), 0)"
        for name in measures
    }
    # Gap filling and modelling are expensive relative to data size, so prevent partition coalescing.
    joined_df = sums_df.repartition(
        get_full_parallelism(sums_df.sparkSession), *keys
    ).join(bounds_df, keys)
    return joined_df.groupBy(*bounds_df.columns, *period).agg(
        *to_aliased_columns(**sum_exprs)
    )


def _trim_limits(has_later_month_in_year: str, spec: PanelSpec) -> dict[str, Column]:
    """Build ``lo`` and ``hi``. A first or last month that is the only one in its year counts as partial."""
    keep_first_month = (
        f"day(first_day) <= {spec.start_cutoff:d} AND {has_later_month_in_year}"
    )
    keep_last_month = f"day(last_day) >= {spec.end_cutoff:d} AND month(last_day) > 1"
    return to_column_map(
        lo=f"if({keep_first_month}, first_day, date_add(last_day(first_day), 1))",
        hi=f"if({keep_last_month}, last_day, date_sub(trunc(last_day, 'month'), 1))",
    )


def covered_months(entity_spans: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the first day, last day and number of days covered by any span, per month."""
    month_offsets = f"sequence(0, {_months_between('first_day', 'last_day')})"
    n_days = "bit_count(bit_or(shiftleft(2L, day(closes)) - shiftleft(1L, day(opens))))"
    return (
        entity_spans.selectExpr("*", f"explode({month_offsets}) AS months_in")
        .selectExpr(
            "*", "add_months(trunc(first_day, 'month'), months_in) AS month_start"
        )
        .selectExpr(
            "*",
            "greatest(first_day, month_start) AS opens",
            "least(last_day, last_day(month_start)) AS closes",
        )
        .groupBy(*spec.scope, "month_start")
        .agg(
            *to_aliased_columns(opens="min(opens)", closes="max(closes)", n_days=n_days)
        )
    )
