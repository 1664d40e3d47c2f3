"""Approximate profiling with mergeable sketches, whose size does not grow with group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.money import finite_or_null
from panelcast.functions.sql import column, to_aliased_columns
from panelcast.operators.joins import join_group_facts
from panelcast.operators.postings import target_cents, usable_postings
from panelcast.operators.profile import (
    IQR_MULTIPLIERS,
    QUARTILES,
    is_outside_fences,
    size_class,
    with_fences,
)
from panelcast.settings import PanelSpec

_RANK_ACCURACY = 1000
_HLL_LOG2_REGISTERS = 15


def approximate_size_classes(totals_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Classify series by ``total_value_cents`` using quartiles with at most 0.1% rank error."""
    quartiles_df = _sketch_quartiles(totals_df, "total_value_cents", spec.scope)
    return join_group_facts(totals_df, quartiles_df, spec.scope, "n_rows").select(
        *totals_df.columns,
        *QUARTILES,
        *to_aliased_columns(size_class=size_class("total_value_cents")),
    )


def count_posting_outliers(source_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute approximate quartiles of posting amounts per entity, and exact counts outside their fences.

    Rows without a finite amount are excluded.
    """
    finite_df = source_df.filter(finite_or_null(column(spec.value_column)).isNotNull())
    amounts_df = usable_postings(finite_df, spec, target_cents(source_df, spec)).drop(
        "day"
    )
    fences_df = _sketch_quartiles(amounts_df, "y_cents", spec.keys)
    aggs = to_aliased_columns(
        n_rows="count(*)",
        n_negative="count_if(y_cents < 0)",
        **{name: f"max({name})" for name in QUARTILES},
        **{
            f"outliers_{name}": f"count_if({is_outside_fences('y_cents', name)})"
            for name in IQR_MULTIPLIERS
        },
    )
    return (
        join_group_facts(amounts_df, fences_df, spec.keys, "n_rows")
        .groupBy(*spec.keys)
        .agg(*aggs)
    )


def estimate_series_counts(
    source_df: DataFrame, spec: PanelSpec, split_column: str
) -> DataFrame:
    """Estimate the monthly number of active entities, and of series if split by ``split_column``.

    The estimates have a standard error of 0.6% and depend only on the sets of distinct keys.
    """
    split_value = column(split_column).cast("string")
    hashed_keys = {
        "n_entities": F.xxhash64("series_id"),
        f"n_{split_column}_series": F.when(
            split_value != "", F.xxhash64("series_id", split_value)
        ),
    }
    return (
        usable_postings(source_df, spec, column(split_column))
        .groupBy(*spec.scope, F.last_day("day").alias("ds"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                _approx_distinct_count(key).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )


def _approx_distinct_count(key: Column) -> Column:
    """Estimate the distinct count with HyperLogLog.

    An unmerged sketch's estimate depends on input order; the self-union removes that dependency.
    """
    sketch = F.hll_sketch_agg(key, _HLL_LOG2_REGISTERS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _sketch_quartiles(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    quartiles = F.percentile_approx(value_col, list(QUARTILES.values()), _RANK_ACCURACY)
    return with_fences(
        df.groupBy(*keys).agg(
            F.count("*").alias("n_rows"), quartiles.alias("quartiles")
        )
    )
