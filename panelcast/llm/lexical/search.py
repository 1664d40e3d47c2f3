"""Spark job for lexical search over a document-partitioned inverted index.

Texts are read once and indexed within their input partition, so they are never shuffled and no
global posting list is built for a frequent term. Only per-term counts and each task's top documents
are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sql import column, to_aliased_columns
from panelcast.llm.frames import against_blocks, batched_udf, utf8
from panelcast.llm.lexical.best_position import ImpactLists, Ranking
from panelcast.llm.lexical.segments import (
    SEGMENT_SCHEMA,
    TERM_BITMAP_BITS,
    build_segments,
    distinct_terms,
)
from panelcast.workspace import materialize


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalization parameter b, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def weight(self, n_holders: Column, n_documents: int) -> Column:
        """Return the inverse document frequency, in thousandths, of a term in ``n_holders`` docs."""
        return F.floor(1000 * F.ln(F.lit(2.0 * n_documents + 2) / (2 * n_holders + 1)))

    def damping(self, length: int, n_documents: int, n_terms: int) -> int:
        """Return the half-saturation term frequency, in thousandths, for a document of ``length``."""
        length_norm = (
            100 - self.b_percent + self.b_percent * length * n_documents // n_terms
        )
        return self.k1_tenths * length_norm


def top_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    scoring: Bm25 = Bm25(),
    segment_bytes: int = 8 << 20,
    terms_per_block: int = 100_000,
) -> DataFrame:
    """Return each query's top ``k`` documents: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    The score is the sum of weight times impact over the query's distinct terms. Only positive
    scores are returned, and ties are broken by ascending id. Results are exact regardless of
    segment and query block sizes. Texts are never split, so a very long one closes its segment.

    A null or empty text has no terms: such documents are excluded from the corpus statistics, and
    such queries return no rows. Every row of ``docs`` counts as a document, including duplicates,
    but documents with a null id are never returned. Rows of ``queries`` that share an id, including
    null, are merged into one query. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    if min(k, segment_bytes, terms_per_block) < 1:
        raise ValueError("k and the sizes of segments and blocks must be at least 1")
    term = F.explode(
        batched_udf(distinct_terms, "array<binary>")(utf8(query_text_column))
    )
    query_terms = queries.select(
        column(query_id_column).alias("query_id"), term.alias("term")
    )
    query_terms = materialize(query_terms.distinct())
    term_bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_term_bitmap(query_terms)
    )
    texts = docs.select(
        column(id_column).cast("long").alias("id"), utf8(text_column).alias("text")
    )
    segments = materialize(
        texts.mapInArrow(
            lambda batches: build_segments(batches, term_bitmap.value, segment_bytes),
            SEGMENT_SCHEMA,
        )
    )
    term_bitmap.unpersist()

    doc_lengths = segments.select(F.explode("lengths").alias("length"))
    n_documents, n_terms = doc_lengths.agg(F.count("*"), F.sum("length")).first()
    term_weights = (
        segments.select(
            F.inline(F.arrays_zip("terms", "n_holders")).alias("term", "n_holders")
        )
        .groupBy("term")
        .agg(scoring.weight(F.sum("n_holders"), n_documents).alias("weight"))
    )
    n_blocks = max(1, math.ceil(query_terms.count() / terms_per_block))
    query_blocks = (
        query_terms.join(term_weights.filter("weight > 0"), "term")
        .groupBy("query_id")
        .agg(*to_aliased_columns(terms="collect_list(struct(term, weight))"))
        .groupBy(F.pmod(F.hash("query_id"), n_blocks).alias("block"))
        .agg(*to_aliased_columns(queries="collect_list(struct(query_id, terms))"))
    )
    damping = partial(scoring.damping, n_documents=n_documents, n_terms=n_terms)
    schema = query_terms.selectExpr("query_id", "0L AS id", "0L AS score").schema
    candidates = against_blocks(segments, query_blocks).mapInArrow(
        partial(_search_partition, k, damping), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _build_term_bitmap(query_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap filter of all query terms. False positives are harmless."""
    bits = query_terms.select(
        F.pmod(F.crc32("term"), TERM_BITMAP_BITS).cast("int").alias("bit")
    )
    words = bits.groupBy(F.expr("bit div 64")).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    word_indices, word_values = (array.to_numpy() for array in words.toArrow().columns)
    bitmap = np.zeros(TERM_BITMAP_BITS // 64, np.int64)
    bitmap[word_indices] = word_values
    return bitmap


def _search_partition(
    k: int, damping: Callable[[int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top documents per query, carrying the score threshold across segments."""
    current_block, queries, rankings = None, None, []
    for batch in batches:
        for row in range(len(batch)):
            if batch["block"][row].as_py() != current_block:
                yield from _rankings_to_batches(queries, rankings)
                current_block = batch["block"][row].as_py()
                queries = batch["queries"][row].values
                rankings = [Ranking()] * len(queries)
            impact_lists = _build_impact_lists(batch.slice(row, 1), damping)
            for index, weighted_terms in enumerate(
                _lookup_query_terms(queries, batch["terms"][row].values)
            ):
                rankings[index] = impact_lists.top(*weighted_terms, k, rankings[index])
    yield from _rankings_to_batches(queries, rankings)


def _build_impact_lists(
    segment: pa.RecordBatch, damping: Callable[[int], int]
) -> ImpactLists:
    """Compute impacts in millionths. Documents with a null id get 0, so they are never returned."""
    ids = segment["ids"].flatten()
    doc_lengths, doc_freqs, doc_indices, term_freqs = (
        segment[name].flatten().to_numpy().astype(np.int64)
        for name in ("lengths", "n_holders", "holders", "repeats")
    )
    half_saturation = np.array(list(map(damping, doc_lengths.tolist())))
    impacts = 10**9 * term_freqs // (1000 * term_freqs + half_saturation[doc_indices])
    impacts *= ids.is_valid().to_numpy(zero_copy_only=False)[doc_indices]
    return ImpactLists(ids.fill_null(0).to_numpy(), doc_freqs, doc_indices, impacts)


def _lookup_query_terms(
    queries: pa.StructArray, terms: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query, yield the indices of its terms in the segment vocabulary and their weights."""
    term_lists = queries.field("terms")
    term_indices = (
        pc.index_in(term_lists.flatten().field("term"), terms).fill_null(-1).to_numpy()
    )
    weights = term_lists.flatten().field("weight").to_numpy()
    offsets = term_lists.value_lengths().to_numpy().cumsum()[:-1]
    for indices, query_weights in zip(
        np.split(term_indices.astype(np.int64), offsets), np.split(weights, offsets)
    ):
        yield indices[indices >= 0], query_weights[indices >= 0]


def _rankings_to_batches(
    queries: pa.StructArray | None, rankings: list[Ranking]
) -> Iterator[pa.RecordBatch]:
    if rankings:
        ids, scores, _ = zip(*rankings)
        query_indices = np.repeat(np.arange(len(rankings)), list(map(len, ids)))
        columns = [
            queries.field("query_id").take(query_indices),
            *map(np.concatenate, (ids, scores)),
        ]
        yield pa.record_batch(columns, ["query_id", "id", "score"])
