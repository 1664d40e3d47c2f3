import math
from collections import defaultdict

import numpy as np
import pytest

from panelcast.llm import queries
from panelcast.llm.neighbours import OneBitIndex
from panelcast.llm.neighbours import index as index_module
from panelcast.llm.neighbours.codes import Quantizer
from panelcast.queries.inputs import read_table
from tests.llm.building import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, vectors: dict, k: int) -> float:
    """Return mean recall@k against exact search, asserting that ranks and scores are valid."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    by_query, n_hits = defaultdict(list), 0
    for query_id, *rest in sorted(map(tuple, results)):
        by_query[query_id].append(rest)
    assert set(by_query) == {key for key in vectors if key % 20 == 0}
    for query_id, rows in by_query.items():
        exact_scores = dict(zip(ids.tolist(), matrix @ vectors[query_id]))
        del exact_scores[query_id]
        ranks, neighbour_ids, scores = zip(*rows)
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [exact_scores[key] for key in neighbour_ids], rel=1e-12
        )
        n_hits += len(
            set(neighbour_ids)
            & set(sorted(exact_scores, key=exact_scores.get, reverse=True)[:k])
        )
    return n_hits / k / len(by_query)


def make_varied_norm_vectors() -> np.ndarray:
    rng = np.random.default_rng(0)
    return (rng.normal(size=(3_000, 100)) + 0.5) * rng.lognormal(
        0, 0.5, size=(3_000, 1)
    )


def test_query_has_high_recall(spark, larger_tables):
    rows = (
        read_table(spark, larger_tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    results = queries.nearest_neighbours(spark, larger_tables).collect()
    assert compute_recall(results, dict(rows), 20) >= 0.97


def test_recall_with_varied_norms_across_cells_and_blocks(spark):
    matrix = make_varied_norm_vectors()
    df = table(spark, list(enumerate(matrix)), VECTORS_SCHEMA)
    index = OneBitIndex.build(df, cell_rows=300)
    query_df = df.filter("vec_id % 20 = 0")
    approx_results = index.search(query_df, 5, block_rows=140).collect()
    assert compute_recall(approx_results, dict(enumerate(matrix)), 5) >= 0.97
    exact_results = index.search(query_df, 5, deviations=math.inf).collect()
    assert compute_recall(exact_results, dict(enumerate(matrix)), 5) == 1


def test_quantized_estimates_are_unbiased_with_calibrated_standard_errors():
    matrix = make_varied_norm_vectors()
    query = np.random.default_rng(1).normal(size=100)
    quantizer = Quantizer.fit(matrix, n_cells=1, n_bits=128, seed=0)
    codes = quantizer.encode(matrix, quantizer.cells(matrix))
    [(estimates, standard_errors)] = quantizer.estimates(0, codes, query[None])
    z_scores = (estimates - matrix @ query) / standard_errors
    assert codes.signs[0].nbytes == 16
    assert abs(z_scores.mean()) < 0.15 and z_scores.std() == pytest.approx(1, abs=0.15)


def test_prunes_distant_cells_and_reranks_few_candidates(spark, monkeypatch):
    rng = np.random.default_rng(2)
    probe_dfs = []
    candidate_dfs = []
    matrix = rng.normal(size=(29, 32))[np.arange(4_500) % 29] + rng.normal(
        0, 0.1, (4_500, 32)
    )
    matrix[3_000:] = matrix[0]
    original_floors = index_module._floors
    original_rerank = OneBitIndex._rerank
    monkeypatch.setattr(
        index_module,
        "_floors",
        lambda *args: probe_dfs.append(args[0]) or original_floors(*args),
    )
    monkeypatch.setattr(
        OneBitIndex,
        "_rerank",
        lambda *args: candidate_dfs.append(args[1]) or original_rerank(*args),
    )
    df = table(spark, list(enumerate(matrix)), VECTORS_SCHEMA)
    result_df = OneBitIndex.build(df, cell_rows=20).search(
        df.filter("vec_id % 20 = 0"), 5
    )
    assert compute_recall(result_df.collect(), dict(enumerate(matrix)), 5) >= 0.97
    assert probe_dfs[-1].count() < 225 * 20 and candidate_dfs[0].count() < 225 * 20


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, None),
        (2, [0.0, 0.0]),
        (3, [1.0, None]),
        (4, [float("nan"), 1.0]),
    ]
    rows += [(5, [float("inf"), 1.0]), (6, []), (None, [9.0, 9.0]), (7, [-1.0])]
    rows += [(key, [2.0, 1.0]) for key in (*range(60, 9, -1), 10)]
    df = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'clash' AS id", "0 AS score"
    )
    index = OneBitIndex.build(df)
    query_df = df.filter("vec_id < 7")
    assert sorted(map(tuple, index.search(query_df.union(query_df), 2).collect())) == [
        (0, 1, 10, 4.0),
        (0, 2, 11, 4.0),
    ]
    all_neighbours = index.search(query_df, 100).sort("rank").collect()
    assert [row.id for row in all_neighbours] == [*range(10, 61), 7]


def test_empty_index_returns_no_rows(spark):
    index = OneBitIndex.build(table(spark, [], VECTORS_SCHEMA))
    assert index.search(table(spark, [(1, [1.0])], VECTORS_SCHEMA), 3).collect() == []
