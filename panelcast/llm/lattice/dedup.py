"""Spark job for near-duplicate detection on embeddings.

Identical vectors are merged into one *node*, and each node is hashed to several lattice cells. A
pair that collides in multiple cells is counted only in the first, so links can be counted locally
without deduplicating pairs. An oversized cell is split into blocks, and each pair of blocks forms a
tile of bounded size.

Oversized cells are usually caused by a large group of near-duplicates. By the triangle inequality,
nodes within half the threshold angle of their centroid are all linked to each other. Links in such
a *dense group* (the ``clump`` column) are counted in aggregate, so its blocks need not be compared
with each other.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import total
from panelcast.functions.sql import column, to_column_map, to_aliased_columns
from panelcast.llm.components import find_component_roots
from panelcast.llm.frames import broadcast_if_small
from panelcast.llm.lattice.e8 import LatticeTables
from panelcast.llm.lattice.tiles import MATCHES_SCHEMA, verify_tiles
from panelcast.llm.vectors import as_lists, as_matrix, normalize_rows, is_valid_vector
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import get_full_parallelism, materialize

_BLOCKS_PER_CALL, _CALLS_PER_TASK = 16, 8
_ROUNDING_MARGIN = 1e-9


def embedding_classes(
    vectors: DataFrame,
    min_cosine: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    miss_rate: float = 0.005,
    n_probes: int = 1,
    block_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two vectors are linked if they share a lattice cell, their double-precision cosine similarity is
    at least ``min_cosine``, and, when ``label_column`` is set, their labels are equal and non-null.
    About ``miss_rate`` of the pairs exactly at the threshold share no cell; more similar pairs are
    missed far less often. ``n_links`` counts the other directly linked rows, ``component_id`` is
    the minimum id in the connected component, and ``kept`` flags the rows with that id.

    A row has no links and is kept if its id is null, or if its vector is null, zero or contains a
    null or non-finite element. Shorter vectors are zero-padded. Duplicate rows are linked like any
    other identical vectors, and valid rows with the same id belong to the same component. Other
    columns are ignored, and empty input returns no rows.
    """
    if not (
        0 < min_cosine < 1 and 0 <= miss_rate < 1 and n_probes >= 0 and block_rows >= 1
    ):
        raise ValueError(
            "The cosine and the miss rate must be fractions, and sizes positive"
        )
    label = column(label_column) if label_column else F.lit(0)
    row_id = column(id_column).cast("long")
    vector = column(vector_column)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), label, vector).alias(salt) for salt in "ab")
    )
    rows = vectors.select(
        row_id.alias("id"),
        F.when(
            row_id.isNotNull() & label.isNotNull() & is_valid_vector(vector), digest
        ).alias("digest"),
        F.xxhash64(label).alias("label"),
        vector.alias("vector"),
    )
    node_aggs = to_aliased_columns(
        id="min(id)", n_copies="count(*)", vector="any_value(vector)"
    )
    nodes = rows.filter("digest IS NOT NULL").groupBy("digest", "label").agg(*node_aggs)
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    label_stats = nodes.groupBy("label").agg(
        *to_aliased_columns(n="count(*)", width="max(size(vector))")
    )
    max_label_size, n_dimensions = (
        value or 1 for value in label_stats.selectExpr("max(n)", "max(width)").first()
    )
    # Size the cells so that random collisions between unrelated vectors fill about half a block.
    collision_probability = block_rows / (2 * max_label_size * (1 + n_probes))
    tables = LatticeTables.planned(
        n_dimensions, min_cosine, collision_probability, miss_rate, n_probes, seed
    )
    hashed_nodes = _assign_dense_groups(_filed(nodes, tables), min_cosine, block_rows)
    matches = _verify_candidates(
        _tiled(hashed_nodes, block_rows), tables, min_cosine, block_rows
    )
    matches = materialize(matches.unionByName(_dense_group_matches(hashed_nodes)))

    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_found"))
    roots = find_component_roots(
        matches.filter("id > least").selectExpr("id AS high", "least AS low")
    )
    node_components = (
        nodes.join(degrees, "node", "left")
        .join(roots.toDF("id", "root"), "id", "left")
        .withColumns(
            to_column_map(
                n_links="n_copies - 1 + coalesce(n_found, 0)", root="nvl(root, id)"
            )
        )
        .select("digest", "n_copies", "n_links", "root")
    )
    row_digests = materialize(rows.select("id", "digest"))
    valid_rows = join_group_facts(row_digests, node_components, ["digest"], "n_copies")
    invalid_rows = row_digests.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS root"
    )
    all_rows = valid_rows.select(invalid_rows.columns).unionByName(invalid_rows)
    return all_rows.selectExpr(
        "id", "n_links", "root AS component_id", "id <=> root AS kept"
    )


def _filed(nodes: DataFrame, tables: LatticeTables) -> DataFrame:
    """Add a sorted ``cells`` array to each node. Cell ids are offset by label to separate labels."""
    nodes = nodes.drop("digest")

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tables.cells(
                normalize_rows(as_matrix(batch["vector"], tables.n_dimensions))
            )
            cells += batch["label"].to_numpy()[:, None]
            cells.sort()
            yield batch.append_column("cells", as_lists(cells))

    schema = nodes.withColumn("cells", F.lit(None).cast("array<bigint>")).schema
    return materialize(nodes.mapInArrow(assign_cells, schema).drop("label"))


def _assign_dense_groups(
    hashed_nodes: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Group nodes by their largest oversized cell and set ``clump`` on those near the centroid."""
    node_cells = hashed_nodes.select("node", F.explode("cells").alias("cell"))
    oversized_cells = materialize(
        node_cells.groupBy("cell").count().filter(F.col("count") > block_rows)
    )
    if oversized_cells.isEmpty():
        return hashed_nodes.withColumn("clump", F.lit(None).cast("long"))
    assignments = node_cells.join(broadcast_if_small(oversized_cells), "cell").groupBy(
        "node"
    )
    assignments = assignments.agg(
        *to_aliased_columns(clump="xxhash64(max(struct(count, cell)).cell)")
    )
    unit_vectors = materialize(
        hashed_nodes.join(assignments, "node").select(
            "node", "clump", _unit_vector_column("vector")
        )
    )
    centroids = (
        unit_vectors.select("clump", F.posexplode("unit"))
        .groupBy("clump", "pos")
        .agg(*to_aliased_columns(sum="sum(col)", n="count(*)"))
        .groupBy("clump")
        .agg(
            *to_aliased_columns(
                sums="sort_array(collect_list(struct(pos, sum))).sum", n="max(n)"
            )
        )
        .select("clump", "n", _unit_vector_column("sums").alias("centre"))
    )
    cosine = F.expr(
        total("zip_with(unit, centre, (ours, theirs) -> coalesce(ours * theirs, 0))")
    )
    is_near_centroid = cosine.between(
        math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN, 2
    )
    members = join_group_facts(unit_vectors, centroids, ["clump"], "n").filter(
        is_near_centroid
    )
    return materialize(
        hashed_nodes.join(members.select("node", "clump"), "node", "left")
    )


def _unit_vector_column(vector_column: str) -> Column:
    @F.arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return as_lists(
            normalize_rows(as_matrix(vectors, vectors.value_lengths().to_numpy().max()))
        )

    return normalize(vector_column).alias("unit")


def _dense_group_matches(hashed_nodes: DataFrame) -> DataFrame:
    members = hashed_nodes.filter("clump IS NOT NULL").select(
        "clump", "node", "id", "n_copies"
    )
    group_stats = members.groupBy("clump").agg(
        *to_aliased_columns(n_rows="sum(n_copies)", least="min(id)")
    )
    joined = join_group_facts(members, group_stats, ["clump"], "n_rows")
    return joined.selectExpr("node", "id", "n_rows - n_copies AS n_links", "least")


def _tiled(hashed_nodes: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per node and tile. ``earlier`` lists its preceding cells and its dense group.

    An oversized cell is split into ``n_loose`` blocks for nodes outside its largest dense group,
    followed by ``n_clumped`` blocks for that group.
    """
    node_cells = hashed_nodes.select("*", F.posexplode("cells").alias("place", "cell"))
    size_aggs = to_aliased_columns(
        n="sum(count)", top="max(if(clump IS NULL, NULL, struct(count, clump)))"
    )
    split_columns = to_aliased_columns(
        main_clump="top.clump",
        n_loose=f"int(ceil((n - coalesce(top.count, 0)) / {block_rows:d}))",
        n_clumped=f"int(ceil(top.count / {block_rows:d}))",
    )
    oversized_cells = (
        node_cells.groupBy("cell", "clump").count().groupBy("cell").agg(*size_aggs)
    )
    oversized_cells = oversized_cells.filter(F.col("n") > block_rows).select(
        "cell", *split_columns
    )
    block_expr = """if(clump = main_clump,
        n_loose + pmod(hash(node), n_clumped), pmod(hash(node), n_loose))"""
    n_partners = "n_loose + if(block < n_loose, n_clumped, 0)"
    return (
        node_cells.join(broadcast_if_small(oversized_cells), "cell", "left")
        .fillna({"n_loose": 1, "n_clumped": 0})
        .filter("n_loose > 0")
        .withColumns(to_column_map(block=block_expr))
        .withColumns(to_column_map(partner=f"explode(sequence(0, {n_partners} - 1))"))
        .selectExpr(
            "cell",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "array_compact(array_append(slice(cells, 1, place), clump)) AS earlier",
            "node",
            "id",
            "n_copies",
            "vector",
        )
    )


def _verify_candidates(
    tile_rows: DataFrame, tables: LatticeTables, min_cosine: float, block_rows: int
) -> DataFrame:
    """Verify many tiles per UDF call, since most are tiny. The task count scales with input size."""

    def verify(rows: pa.Table) -> pa.Table:
        return verify_tiles(rows, tables.n_dimensions, min_cosine)

    n_calls = max(1, math.ceil(tile_rows.count() / (_BLOCKS_PER_CALL * block_rows)))
    n_tasks = max(
        min(n_calls, get_full_parallelism(tile_rows.sparkSession)),
        n_calls // _CALLS_PER_TASK,
    )
    call_id = F.pmod(F.xxhash64("cell", "low", "high"), n_calls).cast("int")
    grouped = (
        tile_rows.withColumn("call", call_id)
        .repartitionById(n_tasks, "call")
        .groupBy("call")
    )
    return grouped.applyInArrow(verify, MATCHES_SCHEMA)
