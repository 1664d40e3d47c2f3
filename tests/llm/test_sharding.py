import hashlib
import json
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from panelcast.llm import queries
from panelcast.llm.sharding import assign_shards, write_shards
from tests.llm.building import (
    reference_xxhash64,
    reference_uniform,
    get_executed_plan,
    table,
)


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    shard_sizes = [len(slots[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def reference_interleaving(rows: list[tuple], n_shards: int, seed: int) -> set[tuple]:
    strata = defaultdict(list)
    keyed_rows = []
    shard_sizes = Counter()
    assignments = set()
    for row, n_copies in Counter(rows).items():
        fields = {
            name: value
            for name, value in zip(("text", "source"), row)
            if value is not None
        }
        digest = hashlib.md5(
            json.dumps(fields, separators=(",", ":")).encode()
        ).digest()
        strata[row[1]] += [
            (reference_uniform(seed, digest, copy), row) for copy in range(n_copies)
        ]
    for source, members in strata.items():
        offset, ranked = reference_uniform(seed, reference_xxhash64(source)), enumerate(
            sorted(members)
        )
        keyed_rows += [
            ((rank + offset) / len(members), row) for rank, (_, row) in ranked
        ]
    for rank, (_, row) in enumerate(sorted(keyed_rows)):
        shard = rank * n_shards // len(keyed_rows)
        assignments.add((*row, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    return assignments


def test_shard_assignments_match_reference_interleaving(spark):
    rows = [(f"text {key}", ("a", "a", "b", None)[key % 4]) for key in range(300)]
    rows += [("tie", "a")] * 40 + [(None, None), ("", "b"), ("long " * 200_000, "c")]
    docs_df = table(spark, rows, "text string, source string")
    actual = assign_shards(docs_df, 7, seed=3, rows_per_cell=16).collect()
    assert len(actual) == len(rows) and set(
        map(tuple, actual)
    ) == reference_interleaving(rows, 7, 3)


def test_each_shard_preserves_source_distribution(spark, tmp_path):
    source_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 4500 THEN string(id % 3) END AS source"
    docs_df = spark.range(4_903).selectExpr("id", source_expr)
    sharded_df = assign_shards(docs_df, 7)
    assert "Python" not in get_executed_plan(sharded_df)
    rows = sharded_df.collect()
    assert sorted(row.id for row in rows) == list(range(4_903))
    assert_balanced_and_contiguous(rows, 7)
    source_counts = Counter(row.source for row in rows)
    for (_, name), count in Counter((row.shard, row.source) for row in rows).items():
        assert abs(count - source_counts[name] / 7) < 3
    first_shard_ids = [row.id for row in rows if row.shard == 0 and row.source == "hot"]
    assert min(first_shard_ids) < 100 and max(first_shard_ids) > 2_900

    assert set(assign_shards(docs_df.repartition(3), 7).collect()) == set(rows)
    assert set(assign_shards(docs_df, 7, seed=1).collect()) != set(rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots))) and len(slots) >= 700


def test_preserves_rows_with_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(1, "copy", "a", "old", 5)] * 40 + [(None, None, None, None, None)] * 3
    rows += [(2, "x" * 500_000, "a", "old", 6), (2, "", "", "old", 7)]
    docs_df = table(
        spark, rows, "doc_id bigint, text string, source string, Shard string, row int"
    )
    sharded_df = assign_shards(docs_df, 60)
    assert sharded_df.columns == ["doc_id", "text", "source", "row", "shard", "slot"]
    actual = sharded_df.collect()
    assert Counter(tuple(row)[:4] for row in actual) == Counter(
        (*row[:3], row[4]) for row in rows
    )
    assert_balanced_and_contiguous(actual, 60)


def test_distributing_hot_row_duplicates_preserves_shard_assignments(spark):
    docs_df = spark.range(900).selectExpr(
        "greatest(id, 300) AS id", "string(id > 600) AS source"
    )
    actual = assign_shards(docs_df, 5, rows_per_cell=7).collect()
    assert Counter(row.id for row in actual) == Counter(
        [300] * 300 + [*range(300, 900)]
    )
    assert_balanced_and_contiguous(actual, 5)
    assert sorted(actual) == sorted(assign_shards(docs_df, 5).collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(table(spark, [], "doc_id bigint, source string"), 3).collect()
        == []
    )


def test_query_returns_metadata_for_every_document(spark, small_tables, documents):
    actual = queries.interleaved_shards(spark, small_tables).collect()
    assert_balanced_and_contiguous(actual, 24)
    assert {tuple(row)[:4] for row in actual} == {
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()), "rows")
        for row in documents.collect()
    }
