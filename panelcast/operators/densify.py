"""Gap filling. Empty periods are generated after the last shuffle to avoid shuffling zeros."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import Grain
from panelcast.functions.sql import to_column_map, to_aliased_columns, quoted
from panelcast.operators.postings import measure_names, spans, sum_columns
from panelcast.settings import PanelSpec
from panelcast.workspace import estimate_num_partitions

# When grouped and sorted by day, postings expand to dozens of times their compressed size.
_INPUT_BYTES_PER_TASK = 4 * 1024 * 1024


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def fill_gaps(
    periods: DataFrame, keys: Sequence[str], grain: Grain, measures: Sequence[str]
) -> DataFrame:
    """Add a row with zero ``measures`` for every missing period within a series.

    If ``periods`` has ``start_date`` and ``end_date`` columns, series are also padded to that range.
    Other columns are copied from the row adjacent to the gap.
    """
    series_window = Window.partitionBy(*keys).orderBy("ds")
    start_offset, end_offset = "0", "0"
    if "start_date" in periods.columns:
        start_offset = f"if(_previous IS NULL, {grain.distance('ds', 'start_date')}, 0)"
        end_offset = grain.distance("ds", "end_date")
    offsets = f"sequence({start_offset}, coalesce({grain.distance('ds', '_next')} - 1, {end_offset}))"
    filled_measures = {
        name: f"if(_offset = 0, coalesce({quoted(name)}, 0), 0)" for name in measures
    }
    adjacent_dates = {
        "_previous": F.lag("ds").over(series_window),
        "_next": F.lead("ds").over(series_window),
    }
    return (
        periods.withColumns(adjacent_dates)
        .selectExpr("*", f"explode({offsets}) AS _offset")
        .withColumns(to_column_map(ds=grain.shift("ds", "_offset"), **filled_measures))
        .drop(*adjacent_dates, "_offset")
    )


def pack_values(
    periods: DataFrame, group_columns: Sequence[str], grain: Grain, value_column: str
) -> DataFrame:
    """Collect ``value_column`` into one array per series, from ``start_date`` to ``end_date``.

    ``group_columns`` are the keys and attributes of a series. Missing periods are zero-filled inside
    the array, so a sparse series needs no extra rows. Array length is bounded by the date range,
    not by the input size.
    """
    position = grain.distance("start_date", "ds")
    length = f"({grain.distance('start_date', 'end_date')} + 1)"
    zero = f"CAST(0 AS {periods.schema[value_column].dataType.simpleString()})"
    dense_array = f"""if(size(posted) = {length}, posted.amount, concat(
        flatten(transform(posted, (one, i) -> array_append(
            array_repeat({zero}, one.place - if(i = 0, 0, posted[i - 1].place + 1)),
            one.amount))),
        array_repeat(0, {length} - 1 - element_at(posted, -1).place)))"""
    sparse_array = f"sort_array(collect_list(struct({position} AS place, {value_column} AS amount)))"
    packed = periods.groupBy(*group_columns, "start_date", "end_date").agg(
        *to_aliased_columns(posted=sparse_array)
    )
    return packed.withColumn(value_column, F.expr(dense_array)).drop("posted")


def resample(postings: DataFrame, keys: Sequence[str], grain: Grain) -> DataFrame:
    """Sum per series and period and fill gaps. Edge periods are not trimmed and may be partial."""
    measures = measure_names(postings, keys)
    periods = postings.groupBy(
        *keys, *to_aliased_columns(ds=grain.period_end("day"))
    ).agg(*sum_columns(measures))
    return fill_gaps(periods, keys, grain, measures)


def join_side_sources(
    target: DataFrame, side_sources: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Join side-source measures onto the target's gap-filled days. All inputs are daily sums.

    A side measure is 0 on a missing day within the series' span in that source, and null outside
    it. The sources are unioned before gap filling, so any number of them needs only one shuffle.
    The partition count scales with the input size, which bounds the number of rows per task.
    """
    sources = [target, *side_sources]
    measures_by_source = [measure_names(source, keys) for source in sources]
    all_measures = [name for names in measures_by_source for name in names]
    unioned = union_by_name(sources)
    repartitioned = unioned.repartition(
        estimate_num_partitions(unioned, _INPUT_BYTES_PER_TASK), *keys
    )
    daily_sums = repartitioned.groupBy(*keys, "ds").agg(*sum_columns(all_measures))

    series_window = Window.partitionBy(*keys)
    span_bounds = {}
    span_conditions = []
    for index, names in enumerate(measures_by_source):
        posting_date = F.expr(f"if({quoted(names[0])} IS NULL, NULL, ds)")
        span_bounds[f"_first_{index}"] = F.min(posting_date).over(series_window)
        span_bounds[f"_last_{index}"] = F.max(posting_date).over(series_window)
        span_conditions.append(f"ds BETWEEN _first_{index} AND _last_{index}")
    masked_measures = {
        name: f"if({in_span}, {quoted(name)}, NULL)"
        for in_span, names in zip(span_conditions, measures_by_source)
        for name in names
    }
    filled = fill_gaps(
        daily_sums.withColumns(span_bounds).filter(span_conditions[0]),
        keys,
        Grain.DAILY,
        all_measures,
    )
    return filled.select(*keys, "ds", *to_aliased_columns(**masked_measures))


def densify_with_total(daily_sums: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return gap-filled daily series and their total, with each row's entity count ``n_entities``.

    The total only covers days within at least one entity's span. Entities are counted with a running
    sum of span start and end events, not from the filled rows. ``daily_sums`` is scanned three times.
    """
    measures = measure_names(daily_sums, spec.keys)
    span_events = spans(daily_sums, spec.keys).selectExpr(
        *spec.scope,
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (ds, _opened)",
    )
    cumulative_window = Window.partitionBy(*spec.keys).orderBy("ds")
    sparse_total = (
        union_by_name([daily_sums, span_events])
        .groupBy(*spec.scope, "ds")
        .agg(*sum_columns([*measures, "_opened"]))
        .withColumns(spec.total_keys)
        .withColumn("n_entities", F.sum("_opened").over(cumulative_window))
        .drop("_opened")
    )
    total = fill_gaps(sparse_total, spec.keys, Grain.DAILY, measures).filter(
        "n_entities > 0"
    )
    sparse_members = daily_sums.filter(F.col("series_id") != spec.total_name).drop(
        "first_day", "last_day"
    )
    members = fill_gaps(sparse_members, spec.keys, Grain.DAILY, measures)
    return members.withColumn("n_entities", F.lit(1).cast("long")).unionByName(total)
