"""Distributed nearest neighbour search over one-bit codes.

Each query first probes its most promising cell to get a pruning threshold (``floor``): a score
that at least k vectors reach. It is then routed only to the cells whose bounding ball can reach
that threshold. These steps shuffle only codes and queries. Only candidates whose upper bounds
reach the final threshold are joined to their full-precision vectors and reranked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import total
from panelcast.functions.sql import column, to_aliased_columns
from panelcast.llm.frames import broadcast_if_small
from panelcast.llm.neighbours.codes import ROUNDING_MARGIN, QuantizedVectors, Quantizer
from panelcast.llm.vectors import as_lists, as_matrix, is_valid_vector
from panelcast.workspace import get_full_parallelism, materialize

_KEY = ["id", "digest"]
_QUERY_KEY = ["query_id", "query_digest"]
_CODES_SCHEMA = """id bigint, digest bigint, cell int, radius double, signs array<bigint>,
    scalars array<double>"""
_PROBE_SCHEMA = """cell int,
    queries array<struct<id: bigint, digest: bigint, vector: array<double>, floor: double>>"""
_CANDIDATES_SCHEMA = """query_id bigint, query_digest bigint, ids array<bigint>, uppers array<double>,
    lowers array<double>"""

_WORD_BITS = 64
_SAMPLE_ROWS_PER_CELL = 16
_QUERIES_PER_PROBE = 1_024
_BLOCKS_PER_TASK = 16
# The k-th best estimate has far less error than a single one, so thresholds need a smaller margin.
_THRESHOLD_SHARE = 1 / 3


@dataclass(frozen=True)
class _CellStats:
    """Vector count, block count and maximum distance from the centroid for each cell."""

    sizes: np.ndarray
    n_blocks: np.ndarray
    radii: np.ndarray


@dataclass(frozen=True)
class OneBitIndex:
    """An index of deduplicated, valid ``vectors`` and their ``codes`` from the ``quantizer``."""

    vectors: DataFrame
    codes: DataFrame
    quantizer: Broadcast

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        min_bits: int = 512,
        cell_rows: int = 2_048,
        sample_values: int = 1 << 22,
        seed: int = 0,
    ) -> "OneBitIndex":
        """Encode every valid row using one bit per dimension, and at least ``min_bits`` bits.

        ``cell_rows`` is the target cell size. Centroids are fitted on a hash-based sample of at
        most ``sample_values`` vector components, which also limits the number of cells.

        Rows are dropped if their id is null, or their vector is null, zero, or contains a null or
        non-finite component. Shorter vectors are zero-padded.
        """
        valid_vectors = materialize(
            _select_valid_vectors(vectors, id_column, vector_column)
        )
        n_rows, n_dims = valid_vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        shuffled = valid_vectors.orderBy(
            F.xxhash64(F.lit(seed), "id", "digest")
        ).select("vector")
        sample = as_matrix(
            shuffled.limit(max(sample_values // n_dims, 1)).toArrow()["vector"], n_dims
        )
        n_cells = max(
            1, min(math.ceil(n_rows / cell_rows), len(sample) // _SAMPLE_ROWS_PER_CELL)
        )
        n_bits = _WORD_BITS * math.ceil(max(n_dims, min_bits) / _WORD_BITS)
        sc = vectors.sparkSession.sparkContext
        quantizer = sc.broadcast(Quantizer.fit(sample, n_cells, n_bits, seed))
        codes = materialize(
            valid_vectors.mapInArrow(partial(_encode_vectors, quantizer), _CODES_SCHEMA)
        )
        return cls(valid_vectors, codes, quantizer)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        exclude_own: bool = True,
        deviations: float = 2.2,
        block_rows: int = 4_096,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``id`` and ``score``.

        A vector is reranked if its estimate plus ``deviations`` standard errors reaches the
        threshold; ``math.inf`` makes the search exact. Scores are exact, in double precision. Ranks
        start at 1, and ties go to the smaller id. Cells of any size are scanned in blocks of about
        ``block_rows`` rows.

        Invalid queries (see :meth:`build`) produce no rows. If there are fewer than ``k``
        candidates, all are returned. ``exclude_own`` excludes candidates with the query's id.
        Duplicate ids count once, with their best score. Other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = materialize(_select_valid_vectors(queries, id_column, vector_column))
        blocks, cells = self._blocks(k + exclude_own, block_rows)
        scan = partial(_scan_blocks, self.quantizer, k, exclude_own, deviations)

        def find_candidates(query_df: DataFrame, is_first: bool) -> DataFrame:
            route = partial(_route_queries, self.quantizer, cells, k, is_first)
            probes = query_df.mapInArrow(
                route, f"{_PROBE_SCHEMA}, n_blocks int"
            ).selectExpr(
                "cell", "explode(sequence(0, n_blocks - 1)) AS block", "queries"
            )
            n_tasks = max(
                get_full_parallelism(query_df.sparkSession),
                cells.n_blocks.sum() // _BLOCKS_PER_TASK,
            )
            join_sides = [
                df.repartition(int(n_tasks), "cell", "block") for df in (probes, blocks)
            ]
            joined = join_sides[0].join(join_sides[1].hint("merge"), ["cell", "block"])
            return joined.mapInArrow(scan, _CANDIDATES_SCHEMA)

        first_pass = find_candidates(
            queries.withColumn("floor", F.lit(-math.inf)), is_first=True
        )
        with_thresholds = queries.join(
            _floors(first_pass, k).toDF("id", "digest", "floor"), _KEY, "left"
        )
        candidates = materialize(find_candidates(with_thresholds, is_first=False))
        shortlist_sql = "filter(ids, (id, at) -> (uppers[at] < floor) IS NOT TRUE)"
        shortlist = candidates.join(
            _floors(candidates, k), _QUERY_KEY, "left"
        ).selectExpr(*_QUERY_KEY, f"explode({shortlist_sql}) AS id")
        return self._rerank(shortlist, queries, k)

    def _blocks(self, n_copies: int, block_rows: int) -> tuple[DataFrame, _CellStats]:
        """Group the codes into one row per block, and compute cell statistics.

        Among duplicate vectors, only the ``n_copies`` smallest ids can reach the top k and are kept.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy("digest", "signs").orderBy("id")
        )
        codes = materialize(
            self.codes.withColumn("place", duplicate_rank).filter(
                F.col("place") <= n_copies
            )
        )
        sizes, radii = np.zeros((2, len(self.quantizer.value.centres)))
        for cell, *stats in (
            codes.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
        ):
            sizes[cell], radii[cell] = stats
        cells = _CellStats(sizes, np.ceil(sizes / block_rows).astype(np.int32), radii)
        n_blocks = F.from_json(F.lit(str(cells.n_blocks.tolist())), "array<int>")[
            F.col("cell")
        ]
        by_block = codes.groupBy(
            "cell", F.pmod(F.hash("id", "digest"), n_blocks).alias("block")
        )
        return (
            materialize(
                by_block.agg(
                    *to_aliased_columns(codes="collect_list((id, signs, scalars))")
                )
            ),
            cells,
        )

    def _rerank(self, candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        dot_product = total(
            "zip_with(query, vector, (ours, theirs) -> coalesce(ours * theirs, 0))"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return (
            candidates.join(self.vectors.hint("merge"), "id")
            .join(broadcast_if_small(queries.toDF(*_QUERY_KEY, "query")), _QUERY_KEY)
            .groupBy("query_id", "id")
            .agg(*to_aliased_columns(score=f"max({dot_product})"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector_id = column(id_column).cast("long")
    vector = column(vector_column)
    valid_rows = vectors.filter(vector_id.isNotNull() & is_valid_vector(vector))
    deduplicated = valid_rows.select(
        vector_id.alias("id"), vector.alias("vector")
    ).distinct()
    return deduplicated.selectExpr(
        "id", "xxhash64(vector) digest", "CAST(vector AS array<double>)"
    )


def _floors(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th best lower bound, or null. Each probe contributes at most k."""
    threshold = to_aliased_columns(
        floor=f"get(sort_array(flatten(collect_list(lowers)), false), {k - 1:d})"
    )
    return candidates.groupBy(_QUERY_KEY).agg(*threshold)


def _relax_threshold(floor: float) -> float:
    """Return a tolerance so the bound that set a threshold still passes if rounded differently."""
    return ROUNDING_MARGIN * abs(floor)


def _encode_vectors(
    quantizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = quantizer.value.centres
    for batch in batches:
        vectors = as_matrix(batch["vector"], centroids.shape[1])
        cells = quantizer.value.cells(vectors)
        signs, scalars = map(as_lists, quantizer.value.encode(vectors, cells))
        radii = np.linalg.norm(vectors - centroids[cells], axis=1)
        yield pa.record_batch(
            [
                batch["id"],
                batch["digest"],
                cells.astype(np.int32),
                radii,
                signs,
                scalars,
            ],
            ["id", "digest", "cell", "radius", "signs", "scalars"],
        )


def _route_queries(
    quantizer: Broadcast,
    cells: _CellStats,
    k: int,
    is_first: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Batch queries by the cell to probe.

    The first pass probes one block of each query's best cell. The second pass probes every cell
    whose upper bound reaches the query's threshold.
    """
    centroids = quantizer.value.centres
    is_nonempty = cells.n_blocks > 0
    has_enough_rows = cells.sizes >= min(k + 1, cells.sizes.max())
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_PROBE):
            query_batch = batch.slice(start, _QUERIES_PER_PROBE)
            queries = as_matrix(query_batch["vector"], centroids.shape[1])
            centroid_scores = queries @ centroids.T
            if is_first:
                best_cells = np.where(has_enough_rows, centroid_scores, -np.inf).argmax(
                    axis=1
                )
                is_probed = np.arange(len(centroids)) == best_cells[:, None]
            else:
                residual_bounds = np.linalg.norm(queries, axis=1)[:, None] * cells.radii
                upper_bounds = (
                    centroid_scores
                    + residual_bounds
                    + ROUNDING_MARGIN * (np.abs(centroid_scores) + residual_bounds)
                )
                is_probed = ~(
                    upper_bounds < query_batch["floor"].to_numpy(False)[:, None]
                )
            for cell in np.flatnonzero(is_probed.any(axis=0) & is_nonempty):
                cell_queries = query_batch.filter(is_probed[:, cell]).to_struct_array()
                n_blocks = np.int32([1 if is_first else cells.n_blocks[cell]])
                columns = [
                    np.int32([cell]),
                    pa.ListArray.from_arrays([0, len(cell_queries)], cell_queries),
                    n_blocks,
                ]
                yield pa.record_batch(columns, ["cell", "queries", "n_blocks"])


def _scan_blocks(
    quantizer: Broadcast,
    k: int,
    exclude_own: bool,
    deviations: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates that may reach the threshold, for each query and block.

    Each row also includes up to k of the best lower bounds that reach the threshold.
    """
    probes = (zip(batch["cell"], batch["queries"], batch["codes"]) for batch in batches)
    for cell, query_batch, block in chain.from_iterable(probes):
        query_batch, ids, candidates = (
            query_batch.values,
            block.values.field("id").to_numpy(),
            [],
        )
        arrays = (
            block.values.field(name).flatten().to_numpy()
            for name in QuantizedVectors._fields
        )
        codes = QuantizedVectors(*(array.reshape(len(ids), -1) for array in arrays))
        queries = as_matrix(
            query_batch.field("vector"), quantizer.value.centres.shape[1]
        )
        query_ids, thresholds = (
            query_batch.field(name).to_numpy(False) for name in ("id", "floor")
        )
        estimates = quantizer.value.estimates(cell.as_py(), codes, queries)
        for query_id, threshold, (estimate, std_error) in zip(
            query_ids, thresholds, estimates
        ):
            margin = np.nan_to_num(deviations * std_error, nan=0, posinf=np.inf)
            upper = estimate + margin
            lower = estimate - _THRESHOLD_SHARE * margin
            rows = np.flatnonzero(
                ~(upper < threshold) & ~((ids == query_id) & exclude_own)
            )
            top_k = np.sort(lower[rows])[-k:]
            rows = rows[~(upper[rows] < top_k[0])] if len(top_k) == k else rows
            candidates.append(
                (
                    ids[rows],
                    upper[rows],
                    top_k[~(top_k < threshold - _relax_threshold(threshold))],
                )
            )
        typed_values = zip(zip(*candidates), (pa.int64(), pa.float64(), pa.float64()))
        columns = [pa.array(values, pa.list_(dtype)) for values, dtype in typed_values]
        names = [*_QUERY_KEY, "ids", "uppers", "lowers"]
        yield pa.record_batch(
            [query_batch.field("id"), query_batch.field("digest"), *columns], names
        )
