"""Profile prepared series by size, outliers and negative periods.

Inputs have one row per series, with the values in the array column ``y_cents``.

Comparisons are made in cents. Quartiles and IQR fences are then multiples of 1/8 cent, which
doubles represent exactly, so rounding never misclassifies a value that lies on a fence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.arrays import quantile
from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.operators.joins import join_group_facts
from panelcast.operators.quantiles import exact_quantiles
from panelcast.settings import PanelSpec
from panelcast.workspace import materialize

QUARTILES = {"q25_cents": 0.25, "q75_cents": 0.75}
IQR_MULTIPLIERS = {"1_5": 1.5, "2_0": 2.0}


def with_fences(df: DataFrame) -> DataFrame:
    """Replace the two-element array ``quartiles`` with quartile, IQR and outlier fence columns."""
    fence_exprs = {}
    for fence_name, multiplier in IQR_MULTIPLIERS.items():
        fence_exprs[f"lower_{fence_name}_cents"] = (
            f"q25_cents - {multiplier}D * iqr_cents"
        )
        fence_exprs[f"upper_{fence_name}_cents"] = (
            f"q75_cents + {multiplier}D * iqr_cents"
        )
    quartile_cols = to_column_map(
        q25_cents="quartiles[0]",
        q75_cents="quartiles[1]",
        iqr_cents="quartiles[1] - quartiles[0]",
    )
    return (
        df.withColumns(quartile_cols)
        .withColumns(to_column_map(**fence_exprs))
        .drop("quartiles")
    )


def is_outside_fences(cents_expr: str, fence_name: str) -> str:
    """Return a SQL predicate for a value lying strictly outside the named pair of fences."""
    return f"({cents_expr} < lower_{fence_name}_cents OR {cents_expr} > upper_{fence_name}_cents)"


def size_class(total_cents: str) -> str:
    """Return SQL that classifies a total: ``Small`` if <= Q1, else ``Large`` if >= Q3, else ``Medium``."""
    return f"""CASE WHEN {total_cents} <= q25_cents THEN 'Small'
                    WHEN {total_cents} >= q75_cents THEN 'Large'
                    ELSE 'Medium' END"""


def series_fences(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' ``keys``, period count, exact quartiles and outlier fences."""
    quartile_exprs = ", ".join(
        quantile("ordered", probability) for probability in QUARTILES.values()
    )
    stat_cols = to_aliased_columns(
        n_periods="bigint(size(ordered))", quartiles=f"array({quartile_exprs})"
    )
    sorted_df = series_df.withColumns(to_column_map(ordered="sort_array(y_cents)"))
    return with_fences(sorted_df.select(*keys, *stat_cols))


def find_outlier_periods(series_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the periods whose value is negative or outside the series' 1.5 * IQR fences."""
    ds = to_aliased_columns(
        ds=spec.grain.shift(spec.grain.period_end("start_date"), "place")
    )
    flag_cols = to_aliased_columns(
        side="""CASE WHEN y_cents < lower_1_5_cents THEN 'low'
                     WHEN y_cents > upper_1_5_cents THEN 'high'
                     ELSE 'inside' END""",
        beyond_2_0=is_outside_fences("y_cents", "2_0"),
        is_negative="y_cents < 0",
    )
    return (
        series_fences(series_df, series_df.columns)
        .withColumnRenamed("y_cents", "amounts")
        .selectExpr("*", "posexplode(amounts) AS (place, y_cents)")
        .select(*spec.keys, *ds, "y_cents", *flag_cols)
        .filter("is_negative OR side != 'inside'")
    )


def profile_series(series_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return one profile row per series. ``series_df`` must include the date bounds and month counts."""
    metadata_cols = [*spec.saved_keys, "start_date", "end_date", "months_missing"]
    predicates = {"negative_count": "y < 0"}
    predicates |= {
        f"outliers_{name}": is_outside_fences("y", name) for name in IQR_MULTIPLIERS
    }
    count_exprs = {
        name: f"bigint(size(filter(y_cents, y -> {expr})))"
        for name, expr in predicates.items()
    }
    total_expr = (
        "aggregate(y_cents, y_cents[0] - y_cents[0], (so_far, y) -> so_far + y)"
    )
    stat_cols = to_aliased_columns(total_cents=total_expr, **count_exprs)
    fences_df = series_fences(series_df, series_df.columns)
    series_df = materialize(fences_df.select(*metadata_cols, "n_months", *stat_cols))
    size_quartiles_df = exact_quantiles(series_df, "total_cents", QUARTILES, spec.scope)
    profile_cols = to_aliased_columns(
        total_value="double(total_cents) / 100",
        yearly_mean="double(total_cents) / 100 / (year(end_date) - year(start_date) + 1)",
        size_class=size_class("total_cents"),
        n_months="n_months",
        valid=f"n_months >= {spec.min_months:d}",
    )
    joined_df = join_group_facts(series_df, size_quartiles_df, spec.scope, "n_values")
    return joined_df.select(*metadata_cols, *profile_cols, *count_exprs)
