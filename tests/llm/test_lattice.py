"""All vectors in these tests are synthetic."""

from collections import Counter

import numpy as np
import pytest

from panelcast.llm import queries, queries_sql
from panelcast.llm.lattice import dedup, embedding_classes
from panelcast.llm.lattice.e8 import ROOTS, LatticeTables, nearest_points
from panelcast.llm.vectors import normalize_rows
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import table, write_tables

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(matrix: np.ndarray) -> list[tuple]:
    adjacency, roots = normalize_rows(matrix) @ normalize_rows(
        matrix
    ).T >= 0.93, np.arange(len(matrix))
    while (
        roots != (new_roots := np.where(adjacency, roots, len(matrix)).min(axis=1))
    ).any():
        roots = new_roots
    return [
        (key, adjacency[key].sum() - 1, root, key == root)
        for key, root in enumerate(roots)
    ]


def test_decodes_points_to_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert not np.ptp(nearest % 1, axis=1).any() and set((nearest % 1).ravel()) == {
        0,
        0.5,
    }
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize("chance", [0.1, 1e-4])
def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_vectors(chance):
    rng = np.random.default_rng(9)
    tables = LatticeTables.planned(64, 0.93, chance, 0.005, 1, 0)
    unit_vectors = normalize_rows(rng.normal(size=(3_000, 64)))
    cells = tables.cells(unit_vectors)
    rotated_cells = tables.cells(rotate_vectors(unit_vectors, 0.93, rng))
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in zip(cells, rotated_cells)])
        >= 0.985
    )
    cell_sizes = np.array(list(Counter(cells[:, 0]).values()))
    assert (cell_sizes * (cell_sizes - 1)).sum() / 3_000**2 < 3 * min(chance, 0.01)
    assert (
        tables.n_tables < LatticeTables.planned(64, 0.93, chance, 0.005, 0, 0).n_tables
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(1_000, 64)))
    rotated = rotate_vectors(
        unit_vectors, np.resize([0.930001, 0.929999], (1_000, 1)), rng
    )
    matrix = np.vstack([unit_vectors, rotated]) * rng.lognormal(0, 3, (2_000, 1))
    rows = [(key, vector, 0) for key, vector in enumerate(matrix)]
    actual = sorted(
        map(
            tuple, embedding_classes(table(spark, rows, VECTORS_SCHEMA), 0.93).collect()
        )
    )
    expected = brute_force_clusters(matrix)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.98 * sum(row[1] for row in expected) > 0


def test_splits_skewed_cells_and_skips_comparisons_within_dense_cluster(
    spark, monkeypatch
):
    rng, tile_dfs = np.random.default_rng(2), []
    background = normalize_rows(rng.normal(size=(300, 32)))
    chain = [normalize_rows(rng.normal(size=(1, 32)))]
    for _ in range(30):
        chain.append(rotate_vectors(chain[-1], 0.955, rng))
    cluster = rotate_vectors(background[[0] * 400], 0.995, rng)
    borderline = rotate_vectors(
        background[[0] * 25], rng.uniform(0.9, 0.98, (25, 1)), rng
    )
    matrix = rng.permutation(
        np.vstack(
            [
                background,
                *chain,
                cluster,
                borderline,
                cluster[:50],
                background[[1] * 200],
            ]
        )
    )
    original_tiled = dedup._tiled
    monkeypatch.setattr(
        dedup,
        "_tiled",
        lambda *args: tile_dfs.append(original_tiled(*args)) or tile_dfs[0],
    )
    df = table(
        spark, [(key, vector, 0) for key, vector in enumerate(matrix)], VECTORS_SCHEMA
    )
    actual = embedding_classes(
        df, 0.93, miss_rate=0, n_probes=3, block_rows=20
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(matrix)
    tile_sizes = tile_dfs[0].groupBy("cell", "low", "high").count().collect()
    assert max(row["count"] for row in tile_sizes) <= 80
    assert max(Counter(row.cell for row in tile_sizes).values()) < (400 / 20) ** 2 / 2


def test_does_not_link_invalid_rows_or_vectors_with_different_labels(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [1e300, 2e300], 1), (3, [1e-300, 2e-300, 0.0], 1)]
    rows += [
        (4, [1.0, 2.0], 2),
        (4, [1.0, 2.0], 2),
        (5, [-1.0, -2.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(10 + key, vector, 1) for key, vector in enumerate(invalid_vectors * 2)]
    rows += [(key, [1.0, 2.0], None) for key in (22, 23)]
    df = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS kept"
    )
    expected = [(key, 2, 1, key == 1) for key in (1, 2, 3)] + [(4, 1, 4, True)] * 2
    expected += [(key, 0, key, True) for key in (5, None, *range(10, 24))]
    actual = embedding_classes(df, 0.93, label_column="label").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert embedding_classes(df.limit(0), 0.93).collect() == []


def test_query_matches_sql_with_added_near_duplicates(spark, larger_tables, tmp_path):
    rows = [
        tuple(row.values())
        for row in run_sql("FROM embeddings", larger_tables).to_pylist()
    ]
    originals = rows[:40] + rows[:10]
    rng = np.random.default_rng(3)
    near_duplicates = rotate_vectors(
        normalize_rows(np.array([row[1] for row in originals])), 0.98, rng
    )
    rows += [
        (-key, vector, originals[key][2] + key // 45)
        for key, vector in enumerate(near_duplicates)
        if key
    ]
    data_dir = write_tables(tmp_path, embeddings=(rows, VECTORS_SCHEMA))
    expected = run_sql(queries_sql.EMBEDDING_CLUSTERS_SQL, data_dir)
    assert sum(expected["n_links"].to_pylist()) > 80
    assert_same_rows(queries.near_copy_embeddings(spark, data_dir).toArrow(), expected)
