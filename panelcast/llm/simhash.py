"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Charikar (2002) for the fingerprint and Manku, Jain and Das Sarma (2007) for the blocking.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.components import find_component_roots
from panelcast.llm.frames import (
    batched_udf,
    broadcast_if_small,
    packed,
    row_digest,
    unpack_row,
    utf8,
)
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import materialize, scratch_tables

_HASH_SEED = 42
_HASHES_PER_CHUNK = 65_535


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text column as a signed long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")
    return batched_udf(partial(_compute_simhash, shingle_words), "bigint")(
        utf8(text_column)
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document with ``id``, ``text_hash``, ``fingerprint``, ``component_id`` and
    ``leads``. Clusters are the connected components of the graph linking fingerprints within
    Hamming distance ``max_distance``. ``component_id`` is the smallest id in the cluster, and
    ``leads`` flags the document with that id as the cluster's representative.

    Blank texts are clustered like any others. Null ids sort last, ties on id are broken by
    ``text_hash``, and duplicate rows each produce an output row. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.

    Fingerprints are deduplicated before the search, so a large group of copies is a single node.
    """
    fingerprints = materialize(
        docs.select(
            column(id_column).alias("id"),
            F.xxhash64(utf8(text_column)).alias("text_hash"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    roots = find_component_roots(find_close_pairs(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    nodes = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = nodes.groupBy("root").agg(F.min("first").alias("leader"))
    clusters = nodes.join(representatives, "root").select("fingerprint", "leader", "n")
    return join_group_facts(fingerprints, clusters, ["fingerprint"], "n").select(
        "id",
        "text_hash",
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        (F.col("leader") == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`find_near_duplicate_clusters`.

    The cluster's representative is kept. If several rows share its id and text, the remaining
    columns break the tie so that the result is deterministic. Only those tied rows are ranked; all
    other duplicates are removed with an anti join.
    """
    clusters = find_near_duplicate_clusters(
        docs, id_column=id_column, text_column=text_column, **options
    )
    key_counts = clusters.groupBy(
        F.struct("id", "text_hash").alias("key"), "leads"
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    key = F.struct(
        column(id_column).alias("id"), F.xxhash64(utf8(text_column)).alias("text_hash")
    )
    rows = packed(docs, key=key)
    tied_keys = duplicate_keys.filter("leads").select("key")
    unique_rows = rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    if tied_keys.isEmpty():
        return unpack_row(unique_rows)
    row_num = F.row_number().over(Window.partitionBy("key").orderBy(row_digest("row")))
    tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "left_semi").withColumn(
        "n", row_num
    )
    return unpack_row(unique_rows.unionByName(tied_rows.filter("n = 1").drop("n")))


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``high > low`` within Hamming distance ``max_distance``.

    When the bits are split into ``max_distance + 1`` blocks, any such pair matches exactly on at
    least one block, so candidates are found by a self-join on each block and then filtered by
    distance. Buckets larger than ``max_bucket_size`` are not self-joined; their varying bits are
    recursively split into blocks in the same way. No pairs are missed, and join keys get longer as
    the corpus grows or becomes more skewed. The result may contain duplicate pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    bucket_keys = ["mask", "bits"]
    pending = fingerprints.select(
        "fingerprint", F.lit(_initial_block_masks(max_distance)).alias("masks")
    )
    pair_dfs = []
    with scratch_tables(fingerprints.sparkSession) as save:
        while True:
            entries = pending.select("fingerprint", F.explode("masks").alias("mask"))
            entries = save(entries.distinct()) if pair_dfs else entries
            entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
            skewed_buckets = save(
                _split_skewed_buckets(entries, max_distance, max_bucket_size)
            )
            unskewed_entries = entries.join(skewed_buckets, bucket_keys, "left_anti")
            pair_dfs.append(
                unskewed_entries.withColumnRenamed("fingerprint", "high")
                .join(
                    unskewed_entries.withColumnRenamed("fingerprint", "low"),
                    bucket_keys,
                )
                .filter(f"high > low AND bit_count(high ^ low) <= {max_distance}")
                .select("high", "low")
            )
            if skewed_buckets.isEmpty():
                return materialize(reduce(DataFrame.unionByName, pair_dfs))
            pending = entries.join(skewed_buckets, bucket_keys)


def _initial_block_masks(max_distance: int) -> np.ndarray:
    bits = np.int64(1) << np.arange(64)
    n_blocks = max_distance + 1
    return np.array(
        [np.bitwise_or.reduce(bits[block::n_blocks]) for block in range(n_blocks)]
    )


def _split_skewed_buckets(
    entries: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return the oversized buckets along with the ``masks`` that subdivide them.

    Each mask combines the bucket's constant bits with one block of its varying bits.
    """
    return (
        entries.groupBy("mask", "bits")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        )
        .filter(f"size > {max_bucket_size} AND bit_count(varying) > {max_distance}")
        .withColumn(
            "places", F.expr("filter(sequence(0, 63), at -> getbit(varying, at) = 1)")
        )
        .selectExpr(
            "mask",
            "bits",
            f"""transform(sequence(0, {max_distance}), block -> aggregate(
                filter(places, (at, index) -> index % {max_distance + 1} = block),
                ~varying, (fixed, at) -> fixed | shiftleft(1L, at))) AS masks""",
        )
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
