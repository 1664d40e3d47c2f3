import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.frames import with_row_number
from panelcast.llm.mixing import (
    cyclic_weights,
    emit_copies,
    fixed_weights,
    plan_mixture,
    word_count,
)
from tests.llm.building import reference_uniform, table

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_caps_targets_and_redistributes_excess(spark):
    counts = {"Z": 2, "a": 3_000, "b": 700, "é": 40, "￿": 250, "😀": 900, None: 500}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(key, "w " * (1 + key % 7), name) for key, name in enumerate(sources)]
    rows += [(-1, None, "empty"), (-2, " \t", "empty"), (None, "x y", "a"), rows[5]]
    docs_df = table(spark, rows, SOURCED_DOCS_SCHEMA)
    plan_df = plan_mixture(docs_df, cyclic_weights(5, 2, 1), word_count("text"))
    plan_rows = plan_df.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, name in rows:
        sizes[name] += len((text or "").encode().split())
    for row in emit_copies(plan_df).collect():
        sampled_sizes[row.source] += row.size

    assert len(plan_rows) == len(rows)
    targets = reference_targets(sizes)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in plan_rows
    )
    assert sampled_sizes.total() == sum(row.size * row.copies for row in plan_rows)
    for name, target in targets.items():
        assert abs(sampled_sizes[name] - target) <= 4 * math.sqrt(7 * sizes[name] / 4)
    assert sampled_sizes["Z"] == 3 * sizes["Z"]


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "'old' AS rate"
    )

    def get_copy_counts(df, seed):
        plan_df = plan_mixture(df, fixed_weights({"0": 3, "1": 1}), F.lit(1), seed=seed)
        assert dict(plan_df.dtypes)["rate"] == "double"
        return dict(plan_df.select("doc_id", "copies").collect())

    assert (
        get_copy_counts(docs_df, 1)
        == get_copy_counts(docs_df.repartition(5), 1)
        != get_copy_counts(docs_df, 2)
    )


def test_copy_counts_match_reference_sampling(spark):
    rows = [
        (key, "w " * (key % 7), ("a", "b", "c", "d", None)[key % 11 % 5])
        for key in range(400)
    ]
    rows += [
        (None, "w w", "a"),
        (400, None, "b"),
        (401, "w " * 600, "c"),
        rows[8],
        rows[8],
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_targets(dict(sizes))
    expected = Counter()
    for key, _, source in rows:
        base_copies, fraction = divmod(targets[source] / sizes[source], 1)
        expected[key] += int(base_copies) + (
            reference_uniform(7, key, source) < fraction
        )
    docs_df = table(spark, rows, SOURCED_DOCS_SCHEMA)
    plan_df = plan_mixture(docs_df, cyclic_weights(5, 2, 1), word_count("text"), seed=7)
    assert Counter(row.doc_id for row in emit_copies(plan_df).collect()) == expected


@pytest.mark.parametrize("sizes", [[], [500_000]])
def test_handles_empty_input_and_very_long_text(spark, sizes):
    docs_df = table(
        spark, [(1, "w " * size, "a") for size in sizes], SOURCED_DOCS_SCHEMA
    )
    mixed_df = emit_copies(
        plan_mixture(docs_df, cyclic_weights(5, 2, 1), word_count("text"))
    )
    assert [row["size"] for row in mixed_df.collect()] == sizes


def test_row_numbers_are_contiguous_across_partitions(spark):
    names_df = spark.range(200_000).selectExpr("sha2(string(id), 256) AS name")
    rows = (
        with_row_number(names_df, F.col("name"))
        .withColumn("part", F.spark_partition_id())
        .toArrow()
    )
    assert len(rows["part"].unique()) > 1
    assert rows.sort_by("name")["number"].to_pylist() == list(range(200_000))


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="Weights"):
        fixed_weights({"web": -1})


def test_query_counts_all_words_per_source(spark, small_tables, documents):
    sizes = Counter()
    for row in documents.collect():
        sizes[row.source] += len(row.text.encode().split())
    actual = queries.source_mixture(spark, small_tables).collect()
    assert {row.source: row.source_size for row in actual} == sizes
    assert {row.source: row.target for row in actual} == pytest.approx(
        reference_targets(sizes)
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in actual)
