"""What each of several filters removes, in every order in which they could be applied.

The filters play a *removal game*: a coalition of them is worth the number of rows that fail at
least one. Every step of every order is the difference between two coalitions. A filter's Shapley
value comes from the potential of Hart and Mas-Colell (1989), "Potential, value, and consistency":
it is the potential of all filters less the potential of all the others.

A coalition is a bit mask, and a game an array with an entry per mask. Rows are only counted by the
mask of filters that they fail, before any shuffle, so a part costs the same however large it is.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import column, to_column_map, to_aliased_columns
from panelcast.llm.frames import packed, unpack_row

MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"


def audit_filters(
    rows: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, from 1, with that step's ``filter``.

    ``filters`` maps names to the conditions under which a row fails, and an order is its names
    joined by ``separator``. The counts are: ``kept`` after the step; ``removed`` by it;
    ``redundant``, failing its filter but removed earlier; ``unique_fails``, failing no other
    filter; for each condition in ``losses``, the removed rows that meet it; and ``shapley``, what
    the filter removes summed over all orders, which is its Shapley value times their number.

    A null condition is false, and a null part is the empty string. Repeated rows all count, other
    columns are ignored, and an empty table gives no rows.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"All orders can be listed for 1 to {MAX_FILTERS} filters")
    losses, everyone = dict(losses or {}), 2 ** len(filters) - 1
    games = build_removal_games(
        rows, list(filters.values()), part, [F.lit(True), *losses.values()]
    )

    def gain(game: int, coalition: str) -> str:
        return f"(games[{game}][{coalition} | own] - games[{game}][{coalition}])"

    steps = F.from_json(
        F.lit(json.dumps(_enumerate_steps(list(filters), separator))), _STEPS_SCHEMA
    )
    counts = to_aliased_columns(
        kept="n_rows - games[0][earlier | own]",
        removed=gain(0, "earlier"),
        redundant=f"games[0][own] - {gain(0, 'earlier')}",
        unique_fails=gain(0, f"({everyone} - own)"),
        **{name: gain(game, "earlier") for game, name in enumerate(losses, start=1)},
        shapley=f"potential[{everyone}] - potential[{everyone} - own]",
    )
    # As a generated column the potential is worked out once per part, and not once per step.
    potential = to_column_map(
        potential=f"explode(array({_shapley_potential('games[0]', len(filters))}))"
    )
    with_steps = games.withColumns(potential).select("*", F.inline(steps))
    return with_steps.select("part", "filter_order", "step", *counts, "filter")


def build_removal_games(
    rows: DataFrame, filters: Sequence[Column], part: Column, stakes: Sequence[Column]
) -> DataFrame:
    """Per ``part``, its ``n_rows`` and ``games``: one for the rows that meet each of ``stakes``."""
    bits = (
        F.when(fails, 1 << place).otherwise(0) for place, fails in enumerate(filters)
    )
    judged = rows.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        sum(bits).alias("failed"),
        F.array(*stakes).alias("stakes"),
    )
    tallies = F.array(
        *(F.count_if(F.col("stakes")[place]) for place in range(len(stakes)))
    )
    worth = "aggregate(masks, 0L, (n, one) -> n + if(one.failed & coalition = 0, 0, one.n[stake]))"
    games = f"""transform(sequence(0, {len(stakes) - 1}), stake ->
        transform(sequence(0, {2 ** len(filters) - 1}), coalition -> {worth}))"""
    return (
        judged.groupBy("part", "failed")
        .agg(tallies.alias("n"), F.count("*").alias("n_rows"))
        .groupBy("part")
        .agg(
            *to_aliased_columns(
                masks="collect_list(struct(failed, n))", n_rows="sum(n_rows)"
            )
        )
        .select("part", "n_rows", *to_aliased_columns(games=games))
    )


def flag_duplicates(rows: DataFrame, id_column: str, content: Column) -> DataFrame:
    """Add or replace ``is_copy``: whether a row with a smaller id has the same ``content``.

    Rows that tie on the id are no copies of each other, and a null id neither is nor has a copy.
    The first id of each content is joined back by that id, so a large group of copies is spread
    like any other rows. All columns are shuffled; pass a digest in place of a long text.
    """
    keyed = packed(rows, id=column(id_column), content=F.struct(content.alias("value")))
    firsts = keyed.groupBy("content").agg(
        F.min("id").alias("id"), F.lit(True).alias("is_first")
    )
    marked = keyed.join(firsts.hint("merge"), ["id", "content"], "left")
    is_copy = to_column_map(is_copy="id IS NOT NULL AND is_first IS NULL")
    return unpack_row(marked.withColumns(is_copy), "is_copy")


def _shapley_potential(game: str, n_filters: int) -> str:
    """P(S) = (v(S) + the sum of P(S less i) over i in S) / |S|, times n! so that it stays whole."""
    members = f"array({', '.join(str(1 << place) for place in range(n_filters))})"
    scaled = f"{math.factorial(n_filters)}L * {game}[coalition]"
    smaller = "if(coalition & member = 0, 0, known[coalition - member])"
    total = f"aggregate({members}, {scaled}, (so_far, member) -> so_far + {smaller})"
    return f"""aggregate(sequence(1, {2**n_filters - 1}), array(0L),
        (known, coalition) -> array_append(known, {total} div bit_count(coalition)))"""


def _enumerate_steps(names: list[str], separator: str) -> list[dict]:
    """Each step of each order, with the masks of its ``own`` filter and of the ``earlier`` ones."""
    masks = {name: 1 << place for place, name in enumerate(names)}
    return [
        {
            "filter_order": separator.join(order),
            "step": place + 1,
            "filter": name,
            "own": masks[name],
            "earlier": sum(map(masks.get, order[:place])),
        }
        for order in permutations(names)
        for place, name in enumerate(order)
    ]
