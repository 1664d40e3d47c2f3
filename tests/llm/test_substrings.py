import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.substrings import pieces, remove_repeated_substrings
from panelcast.llm.substrings.difference_cover import sort_suffixes
from panelcast.llm.substrings.parcels import (
    partition_by_receiver,
    serialize_messages,
    deserialize_messages,
)
from tests.llm.building import get_executed_plan, random_text, table

SMALL_BLOCK_OPTIONS = {"block_bytes": 9_000, "hot_count": 3}


def brute_force_substring_dedup(rows: list[tuple], length: int) -> Counter:
    texts = [
        (key, np.inf if key is None else key, (text or "").encode())
        for key, text in rows
    ]
    first_seen = {}
    for _, sort_key, text in texts:
        for offset in range(len(text) - length + 1):
            window = text[offset : offset + length]
            first_seen[window] = min(sort_key, first_seen.get(window, sort_key))
    results = Counter()
    for key, sort_key, text in texts:
        removal_mask = [False] * len(text)
        for offset in range(len(text) - length + 1):
            if first_seen[text[offset : offset + length]] < sort_key:
                removal_mask[offset : offset + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[
            key, len(text), tuple((run[0], run[-1] + 1) for run in runs), retained
        ] += 1
    return results


def removed(spark, rows: list[tuple], **settings) -> Counter:
    result = remove_repeated_substrings(table(spark, rows), **settings).collect()
    return Counter(
        (r.id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in result
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 2), max_size=200),
    st.integers(1, 200),
    st.sampled_from([1, 2**29]),
)
def test_sorts_suffixes_to_requested_depth(symbols, depth, scale):
    suffix_array = sort_suffixes(np.array(symbols, np.int64) * scale, depth).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    prefixes = [symbols[offset : offset + depth] for offset in suffix_array]
    assert prefixes == sorted(prefixes)


def test_deserialized_entries_are_ordered_by_sender_then_send_order():
    n_groups = 30
    receivers = np.tile(np.arange(n_groups), 2)
    serialized = serialize_messages(
        message
        for sender in reversed(range(n_groups))
        for message in partition_by_receiver(receivers, sender, np.arange(2 * n_groups))
    )
    assert len(serialized) == n_groups * n_groups
    for receiver in range(n_groups):
        senders, values = deserialize_messages(
            serialized.filter(pc.field("receiver") == receiver), np.int64
        )
        assert senders.tolist() == sorted([*range(n_groups)] * 2)
        assert values.tolist() == [receiver, receiver + n_groups] * n_groups


@pytest.mark.parametrize(
    "settings", [{}, SMALL_BLOCK_OPTIONS, SMALL_BLOCK_OPTIONS | {"max_tasks": 4}]
)
def test_edge_cases_match_brute_force(spark, settings):
    passage = random_text(1, 40)
    long_text = random_text(2, 15_000)
    rows = [
        (9, passage),
        (3, f"{random_text(3, 20)} {passage} {random_text(4, 20)}"),
        (3, f"{random_text(3, 20)} {passage} {random_text(4, 20)}"),
        (4, passage[:49]),
        (5, passage[:50]),
        (6, f"{passage[:50]}{passage[70:120]}|{passage[130:185]}"),
        (-1, None),
        (7, ""),
        (None, random_text(5, 30) + passage),
        (None, random_text(5, 30)),
        (10, "é" * 40_000),
        (11, "è" + "é" * 30),
        (12, "\0" * 30),
        (13, "\0" * 30),
        (14, "\0" * 61),
        (15, "\0" * 60),
        (20, long_text),
        (21, long_text[:33_000] + "edit" + long_text[33_000:]),
        (22, random_text(6, 20) * 3),
    ]
    assert removed(spark, rows, **settings) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize("length", [1, 14, 120])
def test_custom_lengths_match_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    base_text = "".join(rng.choices("ab", k=3_000))
    rows = [
        (key, base_text[rng.randrange(3_000) :][: rng.randrange(300)])
        for key in range(40)
    ]
    assert removed(
        spark, rows, length=length, hot_count=20
    ) == brute_force_substring_dedup(rows, length)


def test_spans_near_chunk_boundaries_match_brute_force(spark):
    passage = random_text(1, 40)[:60]
    filler = random_text(2, 400)
    rows = [
        (0, passage),
        (1, filler[:500]),
        (1, filler[:501]),
        (1, filler[:1_000] + "é" * 300),
    ]
    rows += [
        (pos, random_text(pos, 200)[:pos] + passage + random_text(-pos, 30))
        for pos in range(435, 505, 5)
    ]
    rows += [(900, "x" + "é" * 600 + filler)] * 3 + [
        (None, filler),
        (None, filler[::-1]),
    ]
    assert removed(spark, rows, block_bytes=2_000) == brute_force_substring_dedup(
        rows, 50
    )


def test_splits_oversized_text_into_chunks(spark):
    long_text = random.Random(0).randbytes(5 << 20).hex()
    boundary = 2 << 20
    docs_df = table(
        spark, [(1, long_text[boundary - 30 : boundary + 30]), (2, long_text)]
    )
    chunks_df = pieces.split(
        docs_df.selectExpr("doc_id AS id", "binary(text) AS text"), boundary, 49
    )
    assert chunks_df.selectExpr("max(length(text))").first()[0] == boundary + 2 * 49
    actual = remove_repeated_substrings(docs_df).filter("id = 2").collect()
    assert [row.removed for row in actual] == [[(boundary - 30, boundary + 30)]]
    assert (
        actual[0].kept
        == (long_text[: boundary - 30] + long_text[boundary + 30 :]).encode()
    )


def test_partition_count_scales_with_input_without_extra_shuffles(spark):
    rows = [(key, random_text(key, 100)[:492]) for key in range(120)]
    result_df = remove_repeated_substrings(table(spark, rows), block_bytes=5_000)
    assert "hashpartitioning" not in get_executed_plan(result_df)
    assert result_df.rdd.getNumPartitions() == 12


def test_ignores_conflicting_columns(spark):
    rows = [(key, random_text(0, 30)) for key in (1, 2)]
    conflicting_columns = ("id", "block", "offset", "digest", "kept", "at")
    docs_df = table(spark, rows).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in conflicting_columns)
    )
    actual = dict(remove_repeated_substrings(docs_df).select("id", "kept").collect())
    assert actual == {1: rows[0][1].encode(), 2: b""}


def test_empty_input_with_conflicting_columns_returns_no_rows(spark):
    docs_df = table(
        spark, [], "doc_id bigint, text string, id string, block int, kept int"
    )
    assert remove_repeated_substrings(docs_df).collect() == []


def test_query_digests_match_brute_force(spark, small_tables, documents):
    expected = {
        (
            key,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for key, size, spans, retained in brute_force_substring_dedup(
            documents.select("doc_id", "text").collect(), 50
        )
    }
    assert (
        set(map(tuple, queries.repeated_substrings(spark, small_tables).collect()))
        == expected
    )
    assert any(0 < n_removed < size for _, size, n_removed, _, _ in expected)
