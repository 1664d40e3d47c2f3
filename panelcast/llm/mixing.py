"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.frames import with_row_number, packed, uniform, unpack_row
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``."""


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source in ``weights``, falling back to ``default``."""
    _validate_weights(default, *weights.values())

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return add_weights


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin in code point order, nulls last."""
    _validate_weights(*weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_index = (F.col("number") % len(weights)).cast("int")
        ordered = with_row_number(sources, F.asc_nulls_last("source"))
        return ordered.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("number")

    return add_weights


def plan_mixture(
    docs: DataFrame,
    weights: WeightFunction,
    size: Column,
    *,
    source_column: str = "source",
    id_column: str = "doc_id",
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document; :func:`emit_copies` applies the plan.

    ``budget`` times the total size is allocated to sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed to the other sources. A
    document gets ``floor(rate)`` copies, plus one if its id hashes below the rate's fractional part.

    Adds ``size``, ``source_size``, ``target``, ``rate`` and ``copies``, replacing existing columns
    with those names. A null source forms its own group, and a null size counts as 0. A source with
    zero size or weight has target and rate 0. Duplicate rows all count; rows in the same source
    with equal or null ids share one random draw. Documents are never split, so one that is very
    large relative to its source can cause the target to be missed by up to its own size. Empty
    input gives an empty plan.

    Only per-source aggregates are shuffled, so a dominant source does not cause task skew.
    """
    if budget < 0 or max_rate <= 0:
        raise ValueError(
            "The budget must not be negative, and max_rate must be positive"
        )
    packed_docs = packed(
        docs,
        group=F.struct(column(source_column).alias("source")),
        size=F.coalesce(size.cast("long"), F.lit(0)),
        draw=uniform(seed, column(id_column), column(source_column)),
    )
    source_totals = packed_docs.groupBy("group.source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = weights(materialize(source_totals))
    allocation = F.col("weight") * _solve_size_per_weight(sources, budget, max_rate)
    rate = F.when(
        F.col("source_size") > 0,
        F.least(allocation / F.col("source_size"), F.lit(max_rate)),
    )
    source_rates = sources.select(
        F.struct("source").alias("group"),
        "source_size",
        "n_rows",
        F.least(allocation, F.col("source_size") * float(max_rate)).alias("target"),
        rate.otherwise(0.0).alias("rate"),
    )
    plan = join_group_facts(packed_docs, source_rates, ["group"], "n_rows").withColumn(
        "copies", F.expr("int(floor(rate)) + int(draw < rate - floor(rate))")
    )
    return unpack_row(plan, "size", "source_size", "target", "rate", "copies")


def emit_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of a plan ``copies`` times, adding a zero-based ``copy`` index."""
    return plan.filter("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )


def _solve_size_per_weight(sources: DataFrame, budget: float, max_rate: float) -> float:
    """Find the size per unit weight by water-filling: uncapped sources absorb the excess budget."""
    size_per_weight = 0.0
    while True:
        is_capped = F.col("source_size") * max_rate <= F.col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        updated = (
            (budget * total_size - max_rate * capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if updated <= size_per_weight:
            return size_per_weight
        size_per_weight = updated


def _validate_weights(*weights: float) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("Weights must be finite and not negative")
