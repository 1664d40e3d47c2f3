"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sql import to_aliased_columns
from panelcast.operators.joins import join_group_facts


def exact_quantiles(
    df: DataFrame,
    value_expr: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute ``n_values`` and a linearly interpolated quantile for each of ``probabilities``, per group.

    Spark's exact ``percentile`` collects all of a group's values in one task. Instead, a mergeable
    sketch first finds lower and upper bounds for each target rank. Values below the lower bound
    are only counted and values above the upper bound are filtered out, so at most about
    ``10 / accuracy`` of a group is sorted.
    ``df`` is scanned twice; the result does not depend on ``accuracy``.
    """
    df = df.select(*keys, *to_aliased_columns(value=value_expr)).filter(
        "value IS NOT NULL"
    )
    margin = 4 / accuracy
    bound_probs = ", ".join(
        f"{max(p - margin, 0)}D, {min(p + margin, 1)}D" for p in probabilities.values()
    )
    approx_bounds = f"percentile_approx(value, array({bound_probs}), {accuracy})"
    sketch_aggs = to_aliased_columns(
        n_values="count(*)", edges=f"if(count(*) > {accuracy}, {approx_bounds}, NULL)"
    )
    stack_args = ", ".join(
        f"{i}, edges[{2 * i}], edges[{2 * i + 1}]" for i in range(len(probabilities))
    )
    cumulative_window = Window.partitionBy(*keys, "wanted").orderBy("value")
    ranked_df = (
        join_group_facts(df, df.groupBy(*keys).agg(*sketch_aggs), keys, "n_values")
        .selectExpr(
            "*", f"stack({len(probabilities)}, {stack_args}) AS (wanted, low, high)"
        )
        .filter("high IS NULL OR value <= high")
        .groupBy(
            *keys,
            "n_values",
            "wanted",
            *to_aliased_columns(value="greatest(value, low)"),
        )
        .count()
        .withColumn("rank", F.sum("count").over(cumulative_window))
    )
    quantile_exprs = {
        name: _interpolate_quantile(i, probabilities[name])
        for i, name in enumerate(probabilities)
    }
    return ranked_df.groupBy(*keys, "n_values").agg(
        *to_aliased_columns(**quantile_exprs)
    )


def _interpolate_quantile(quantile_index: int, probability: float) -> str:
    position = f"(1 + (n_values - 1) * {probability}D)"
    lower, upper = (
        f"min(if(wanted = {quantile_index} AND rank >= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} % 1))"
