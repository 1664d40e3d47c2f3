from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelcast.llm import queries, queries_sql
from panelcast.llm.frames import against_blocks
from panelcast.llm.lexical import search, top_documents
from panelcast.llm.lexical.best_position import ImpactLists, Ranking
from panelcast.queries.inputs import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import DOCS_SCHEMA, random_text, table, write_tables

ITEMS_SCHEMA = "item_id bigint, text string"


def search_top_k(
    impacts: np.ndarray, ids: np.ndarray, weights, k: int, initial_ranking=Ranking()
) -> Ranking:
    term_indices, doc_indices = np.nonzero(impacts)
    postings = ImpactLists(
        ids,
        np.count_nonzero(impacts, axis=1),
        doc_indices,
        impacts[term_indices, doc_indices],
    )
    return postings.top(
        np.arange(len(impacts)), np.asarray(weights), k, initial_ranking
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    arrays(int, (4, 60), elements=st.integers(0, 3)),
    st.integers(1, 12),
    st.integers(0, 60),
)
def test_best_position_top_k_matches_brute_force_with_ties(impacts, k, split):
    ids = np.arange(60) * 37 % 61
    weights = [1, 2, 2, 5]
    initial_ranking = search_top_k(impacts[:, :split], ids[:split], weights, k)
    actual = search_top_k(impacts[:, split:], ids[split:], weights, k, initial_ranking)
    expected = sorted(
        (-score, key) for score, key in zip(weights @ impacts, ids) if score
    )[:k]
    assert list(zip(-actual.scores, actual.ids)) == expected


def test_positions_seen_via_other_posting_lists_tighten_upper_bound():
    """Entries 5-8 of each list are entries 1-4 of the other, so the last impacts read give a loose bound."""
    impacts = np.ones((2, 1_000), np.int64)
    impacts[:, :8] = [[100] * 4 + [90] * 4, [90] * 4 + [100] * 4]
    actual = search_top_k(impacts, np.arange(1_000), [1, 1], 3)
    assert (list(actual.ids), list(actual.scores), actual.n_scored) == (
        [0, 1, 2],
        [190] * 3,
        8,
    )


def test_query_matches_sql(spark, larger_tables):
    expected = run_sql(queries_sql.BM25_TOP_DOCUMENTS_SQL, larger_tables)
    assert expected.num_rows == 400
    assert_same_rows(
        queries.benchmark_sources(spark, larger_tables).toArrow(), expected
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_edge_cases_match_sql_with_small_segments_and_blocks(
    spark, tmp_path, monkeypatch, limit
):
    docs = [(key, random_text(key, 1 + key % 30, "abc")) for key in range(100, 300)]
    docs += [(key, "Tie, tie; TIE!") for key in range(40, 10, -1)] + [docs[0], docs[0]]
    docs += [
        (1, None),
        (2, ""),
        (3, " -- "),
        (None, "tie rare"),
        (4, "École école_x9 y"),
    ]
    docs += [(5, random_text(5, 60_000, "abc") + " rare"), (-(2**63), "rare " * 9)]
    items = [(key, random_text(key, 8, "abc")) for key in range(10, 30)] + [
        (30, random_text(1, 5_000, "abc"))
    ]
    items += [
        (1, None),
        (2, "?"),
        (3, "tie tie"),
        (4, "École"),
        (5, "absent"),
        (None, "rare"),
    ]
    items += [(6, "rare"), (6, "x9 y"), (6, "rare")]
    data_dir = write_tables(
        tmp_path, documents=(docs, DOCS_SCHEMA), benchmark=(items, ITEMS_SCHEMA)
    )
    monkeypatch.setattr(search, "against_blocks", partial(against_blocks, limit=limit))
    input_dfs = (
        read_table(spark, data_dir, name)
        .selectExpr("*", "1 id", "2 term", "3 score")
        .repartition(3)
        for name in ("documents", "benchmark")
    )
    result_df = top_documents(*input_dfs, 10, segment_bytes=900, terms_per_block=500)
    actual = result_df.toDF("item_id", "rank", "doc_id", "score").toArrow()
    assert_same_rows(actual, run_sql(queries_sql.BM25_TOP_DOCUMENTS_SQL, data_dir))


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [(1, "word")])
    items_df = table(spark, [(1, "word")], ITEMS_SCHEMA)
    assert top_documents(docs_df.limit(0), items_df, 3).collect() == []
    assert top_documents(docs_df, items_df.limit(0), 3).collect() == []
