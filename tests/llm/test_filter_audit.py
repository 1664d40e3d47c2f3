import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries, queries_sql
from panelcast.llm.filter_audit import audit_filters, flag_duplicates
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import get_executed_plan, random_text, table, write_tables

SOURCED_DOCS_SCHEMA = (
    "doc_id bigint, text string, source string, words int, is_copy int"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_query_matches_reference_sql_without_python_udfs(spark, larger_tables):
    audit_df = queries.filter_interactions(spark, larger_tables)
    assert_same_rows(
        audit_df.toArrow(), run_sql(queries_sql.FILTER_STEPS_SQL, larger_tables)
    )
    assert not any(
        operator in get_executed_plan(audit_df)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_edge_cases_and_threshold_boundaries_match_reference_sql(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    texts = [
        None,
        "",
        " \t\n",
        "a|b",
        random_text(1, 200_000),
        "x y\x0bz",
        "É" * 9,
        "A" + "😀" * 19,
    ]
    texts += ["A" + "😀" * 18, *(" ".join(words[:count]) for count in (49, 50))]
    texts += [" ".join(words[:count] + ["w0"] * (100 - count)) for count in (64, 65)]
    docs = [
        (doc_id, text, [None, "", "web"][doc_id % 3], 0, 0)
        for doc_id, text in enumerate(texts * 2)
    ]
    docs += [docs[3], docs[-1], (None, texts[3], "web", 0, 0)]
    labels = [
        (doc_id, doc_id % 2, [0, 1, None][doc_id % 3]) for doc_id in range(20)
    ] + [(3, 0, 1), (99, 1, 1)]
    data_dir = write_tables(
        tmp_path, documents=(docs, SOURCED_DOCS_SCHEMA), labels=(labels, LABELS_SCHEMA)
    )
    actual = queries.filter_interactions(spark, data_dir).toArrow()
    assert actual.num_rows == 2 * 600
    assert_same_rows(actual, run_sql(queries_sql.FILTER_STEPS_SQL, data_dir))


def test_shapley_values_match_brute_force_over_all_permutations(spark):
    rng = random.Random(0)
    names = ("part", "step", "failed", "own")
    rows = [
        tuple(rng.choice([True, False, False, None]) for _ in names) for _ in range(300)
    ]
    removal_counts = Counter()
    for order in permutations(range(4)):
        removal_counts.update(
            next((names[i] for i in order if row[i]), None) for row in rows
        )
    df = table(spark, rows, ", ".join(f"{name} boolean" for name in names))
    audit_df = audit_filters(
        df, {name: F.col(name) for name in names}, F.lit(None), separator=">"
    )
    results = audit_df.collect()
    assert len(results) == 96 and "own>failed>step>part" in {
        row.filter_order for row in results
    }
    assert {(row.part, row.filter, row.shapley) for row in results} == {
        ("", name, removal_counts[name]) for name in names
    }


def test_flags_duplicate_only_if_matching_row_has_smaller_id(spark):
    rows = [(2, "a"), (1, "a"), (1, "a"), (None, "a"), (2, "b"), (3, None), (4, None)]
    results = flag_duplicates(table(spark, rows), "doc_id", F.col("text")).collect()
    assert len(results) == 7 and {row[:2] for row in results if row.is_copy} == {
        (2, "a"),
        (4, None),
    }


def test_empty_input_returns_no_rows_and_empty_filters_raise(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=([], SOURCED_DOCS_SCHEMA), labels=([], LABELS_SCHEMA)
    )
    assert queries.filter_interactions(spark, data_dir).collect() == []
    with pytest.raises(ValueError):
        audit_filters(table(spark, []), {}, F.lit(""))
