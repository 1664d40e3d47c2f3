"""Aggregate raw postings into *sums*, the compact, mergeable input to all preparation steps.

Sums contain the series keys, the ``first_day`` and ``last_day`` with a posting, and the measures.
A row never spans two months, because trimming happens at month boundaries. Raw rows are partially
aggregated before their only shuffle, so each task emits one row per entity and period regardless
of the entity's posting volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from panelcast.functions.dates import Grain, with_parsed_date
from panelcast.functions.money import CENTS_SUFFIX, to_cents
from panelcast.functions.sql import column, to_aliased_columns, quoted
from panelcast.settings import PanelSpec

POSTING_STATUSES = ("no_entity", "bad_date", "usable")


def with_posting_status(source_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add ``posting_day`` and ``posting_status``: ``no_entity``, ``bad_date`` or ``usable``."""
    entity_cols = map(quoted, (spec.entity_column, *spec.split_columns))
    is_entity_missing = " OR ".join(
        f"{name} IS NULL OR string({name}) = ''" for name in entity_cols
    )
    status_expr = f"""CASE WHEN {is_entity_missing} THEN 'no_entity'
                      WHEN posting_day IS NULL THEN 'bad_date'
                      ELSE 'usable' END"""
    parsed_df = with_parsed_date(
        source_df, spec.date_column, "posting_day", spec.date_formats
    )
    return parsed_df.withColumn("posting_status", F.expr(status_expr))


def rejected_postings(source_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the invalid rows unchanged, with the rejection reason in ``posting_status``."""
    return (
        with_posting_status(source_df, spec)
        .filter("posting_status != 'usable'")
        .drop("posting_day")
    )


def usable_postings(
    source_df: DataFrame, spec: PanelSpec, *columns: Column | str
) -> DataFrame:
    """Select the series keys, ``day`` and the given columns from the usable rows."""
    key_and_date_cols = to_aliased_columns(
        series_id=f"string({quoted(spec.entity_column)})",
        **{name: f"string({quoted(name)})" for name in spec.split_columns},
        day="posting_day",
    )
    usable_df = with_posting_status(source_df, spec).filter("posting_status = 'usable'")
    return usable_df.select(*spec.scope, *key_and_date_cols, *columns)


def target_cents(source_df: DataFrame, spec: PanelSpec) -> Column:
    """Convert the forecast target to cents, aliased as ``y_cents``."""
    data_type = _numeric_type(source_df, spec.value_column)
    return to_cents(column(spec.value_column), data_type, spec.round_to_cents).alias(
        "y_cents"
    )


def exact_measure(
    source_df: DataFrame, name: str, round_to_cents: bool = True
) -> Column:
    """Return a measure that sums exactly: counts stay integers, amounts are converted to cents."""
    data_type = _numeric_type(source_df, name)
    if isinstance(data_type, IntegralType) and not name.endswith(CENTS_SUFFIX):
        return F.coalesce(column(name).cast("long"), F.lit(0)).alias(name)
    return to_cents(column(name), data_type, round_to_cents).alias(name + CENTS_SUFFIX)


def measures_by_source(
    sources: Mapping[str, DataFrame], spec: PanelSpec
) -> dict[str, list[Column]]:
    """Map the target source and each auxiliary source in use to the measures it provides."""
    if spec.target not in sources:
        raise ValueError(
            f"No source is called {spec.target!r}; there are {sorted(sources)}"
        )
    required_cols = {
        spec.date_column,
        spec.entity_column,
        *spec.split_columns,
        *spec.scope,
    }
    if missing_cols := (required_cols | {spec.value_column}) - set(
        sources[spec.target].columns
    ):
        raise ValueError(
            f"Source {spec.target!r} lacks the columns {sorted(missing_cols)}"
        )
    measures = {spec.target: [target_cents(sources[spec.target], spec)]}
    for extra_col in spec.extra_columns:
        matches = (
            n
            for n in (spec.target, *sources)
            if required_cols | {extra_col} <= set(sources[n].columns)
        )
        if (source_name := next(matches, None)) is None:
            raise ValueError(
                f"No source has {extra_col!r} together with {sorted(required_cols)}"
            )
        measure = exact_measure(sources[source_name], extra_col, spec.round_to_cents)
        measures.setdefault(source_name, []).append(measure)
    return measures


def target_postings(
    source_df: DataFrame, spec: PanelSpec, *columns: Column | str
) -> DataFrame:
    """Return the usable postings of a target source that contains every measure column."""
    extra_measures = [
        exact_measure(source_df, name, spec.round_to_cents)
        for name in spec.extra_columns
    ]
    return usable_postings(
        source_df, spec, target_cents(source_df, spec), *extra_measures, *columns
    )


def measure_names(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """List the columns of postings, sums or series that are neither keys nor dates."""
    date_cols = ("day", "ds", "first_day", "last_day", "start_date", "end_date")
    return [name for name in df.columns if name not in (*keys, *date_cols)]


def sum_columns(names: Sequence[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return to_aliased_columns(**{name: f"sum({quoted(name)})" for name in names})


def period_slice_end(grain: Grain, date_expr: str) -> str:
    """Return SQL for a date's period end or month end, whichever is earlier."""
    period_end = grain.period_end(date_expr)
    return (
        f"least({period_end}, last_day({date_expr}))"
        if grain is Grain.WEEKLY
        else period_end
    )


def roll_up(df: DataFrame, keys: Sequence[str], grain: Grain) -> DataFrame:
    """Aggregate postings or finer-grained sums by ``keys`` and ``ds``, the :func:`period_slice_end`."""
    ds = to_aliased_columns(
        ds=period_slice_end(grain, "day" if "day" in df.columns else "first_day")
    )
    return spans(df, [*keys, *ds], *sum_columns(measure_names(df, keys)))


def spans(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``first_day``, ``last_day`` and ``extra_aggs`` for each group of postings or sums."""
    start_col, end_col = (
        ("day", "day") if "day" in df.columns else ("first_day", "last_day")
    )
    date_range_aggs = to_aliased_columns(
        first_day=f"min({start_col})", last_day=f"max({end_col})"
    )
    return df.groupBy(*keys).agg(*extra_aggs, *date_range_aggs)


def filter_within_spans(
    daily_sums: DataFrame, series_spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter daily sums to the date range of their series."""
    bounds_df = series_spans.withColumnsRenamed(
        {"first_day": "start_date", "last_day": "end_date"}
    )
    return (
        daily_sums.join(bounds_df, list(keys))
        .filter("ds BETWEEN start_date AND end_date")
        .drop("start_date", "end_date")
    )


def excluded_series_ids(excluded_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the distinct entities in an exclusion table, as ``series_id``."""
    return excluded_df.select(
        *to_aliased_columns(series_id=f"string({quoted(spec.entity_column)})")
    ).distinct()


def drop_excluded_entities(
    sums_df: DataFrame, spec: PanelSpec, excluded_df: DataFrame | None
) -> DataFrame:
    """Drop the entities listed in the settings or the exclusion table, matching names exactly."""
    if spec.excluded:
        sums_df = sums_df.filter(
            ~F.col("series_id").isin([str(name) for name in spec.excluded])
        )
    if excluded_df is not None:
        sums_df = sums_df.join(
            excluded_series_ids(excluded_df, spec), "series_id", "left_anti"
        )
    return sums_df


def _numeric_type(source_df: DataFrame, name: str) -> NumericType:
    data_type = source_df.schema[name].dataType
    if not isinstance(data_type, NumericType):
        raise ValueError(
            f"Measure {name!r} is {data_type.simpleString()}, not a number"
        )
    return data_type
