import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from panelcast.llm import queries
from panelcast.llm.components import find_component_roots
from panelcast.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.building import get_executed_plan, random_text, table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_clusters(rows) -> set:
    fingerprints = {key: reference_fingerprint(text) for key, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return {
        (key, fingerprints[key], root)
        for key, root in reference_connected_components(fingerprints, edges).items()
    }


def test_query_matches_brute_force(spark, small_tables, documents):
    expected = reference_clusters(documents.select("doc_id", "text").collect())
    actual = queries.simhash_classes(spark, small_tables).collect()
    assert set(map(tuple, actual)) == {
        (key, f"{bits:016x}", root) for key, bits, root in expected
    }


def test_edge_cases_and_edit_chains_match_brute_force(spark):
    base = random_text(0, 600)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\vTWO",
        "one two",
        "É é x y",
        "a b c " * 30_000,
    ]
    rows = list(
        enumerate(
            texts + [f"{base} {random_text(1, n_extra)}" for n_extra in range(40)]
        )
    )
    actual = find_near_duplicate_clusters(table(spark, rows)).collect()
    assert {
        (r.id, r.fingerprint & ALL_BITS, r.component_id) for r in actual
    } == reference_clusters(rows)


@pytest.mark.parametrize("distance, bucket_rows", [(2, 12), (3, 60), (0, 1)])
def test_finds_all_close_pairs_in_skewed_buckets(spark, distance, bucket_rows):
    rng = random.Random(distance)
    variable_bits = [*rng.sample(range(63), 15), 63]
    flip_masks = {
        sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(6)))
        for _ in range(500)
    }
    fingerprints = [(mask ^ 0x0123456789ABCDEF) - (1 << 63) for mask in flip_masks]
    expected = {
        (high, low)
        for low, high in combinations(sorted(fingerprints), 2)
        if ((high ^ low) & ALL_BITS).bit_count() <= distance
    }
    df = table(spark, [(bits,) for bits in fingerprints], "fingerprint bigint")
    assert (
        set(map(tuple, find_close_pairs(df, distance, bucket_rows).collect()))
        == expected
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 140))]
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(find_component_roots(edges_df).collect()) == expected


def test_keeps_exactly_one_row_per_cluster(spark):
    first = random_text(1, 50)
    second = random_text(2, 50)
    rows = [(2, first, "x"), (2, first, "x"), (5, first, "y"), (None, first, None)]
    rows += [(None, second, "z"), (None, second, "z"), (7, None, None), (8, "", "w")]
    docs_df = table(spark, rows, "doc_id bigint, text string, key string")
    actual = drop_near_duplicates(docs_df).collect()
    assert len(actual) == 3
    assert set(map(tuple, actual)) == {
        (2, first, "x"),
        (None, second, "z"),
        (7, None, None),
    }


def test_drops_duplicates_without_shuffling_text(spark):
    deduplicated_df = drop_near_duplicates(
        table(spark, [(key, random_text(key % 3, 30)) for key in range(9)])
    )
    assert not any(
        operator in get_executed_plan(deduplicated_df)
        for operator in ("Window", "hashpartitioning")
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
