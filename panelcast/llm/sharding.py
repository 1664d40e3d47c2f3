"""Stratified sharding that preserves the corpus's source mix in each shard. Uses no Python UDFs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.frames import packed, row_digest, uniform, unpack_row
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import (
    get_full_parallelism,
    materialize,
    materialize_with_metrics,
)

_CELLS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    source_column: str = "source",
    seed: int = 0,
    rows_per_cell: int = 500_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns using proportional stratified interleaving.

    Rows within each source are ranked by a seeded hash. Row r of n gets the fractional rank
    ``(r + phase) / n``, so sorting by fractional rank spreads every source evenly. The sorted rows
    are split into shards whose row counts differ by at most one, with consecutive zero-based
    slots. The result depends on the rows and the seed, not on the input partitioning.

    A null source is treated as a separate source, and other columns may hold any values. Duplicate
    rows are all kept and ordered independently, as are rows with identical text. Existing ``shard``
    or ``slot`` columns are overwritten. If there are fewer rows than shards, some shards are empty.
    Text length has no effect on assignment, and ties in fractional rank are broken by row digest.

    Ranking operates on digests only and splits each source into cells (range buckets) of up to
    about ``rows_per_cell`` rows, so a dominant source does not cause task skew. Full rows are
    shuffled once, to join them to their assignments. If a row has more than ``rows_per_cell``
    copies, a second shuffle distributes the copies in batches of that size.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = packed(docs, stratum=F.xxhash64(column(source_column)))
    rows = rows.withColumn("digest", row_digest("row"))
    batches, (n_rows, n_extra_batches) = materialize_with_metrics(
        _batch_duplicate_rows(rows, rows_per_cell),
        F.coalesce(F.sum("n_copies"), F.lit(0)),
        F.count_if(F.col("first") > 0),
    )
    n_cells = max(
        _CELLS_PER_PARTITION * get_full_parallelism(docs.sparkSession),
        n_rows // rows_per_cell,
    )
    deduped = rows.select("digest", "row").dropDuplicates(["digest"])
    join_keys = ["digest"]
    if n_extra_batches:
        deduped = deduped.join(batches.select("digest", "first"), join_keys)
        join_keys = ["digest", "first"]
        batches = batches.repartition(
            get_full_parallelism(docs.sparkSession), *join_keys
        )

    row_keys = batches.withColumn(
        "copy", F.expr("explode(sequence(first, first + n_copies - 1))")
    )
    randomized = row_keys.withColumn("fraction", uniform(seed, "digest", "copy"))
    interleaved = _rank_in_stratum(randomized, n_cells).select(
        "digest",
        "copy",
        ((F.col("rank") + uniform(seed, "stratum")) / F.col("n_ranks")).alias(
            "fraction"
        ),
        F.lit(0).alias("stratum"),
    )
    assignments = (
        _rank_in_stratum(materialize(interleaved), n_cells)
        .withColumn("shard", F.expr(f"int(rank * {n_shards} div n_ranks)"))
        .withColumn(
            "slot", F.expr(f"rank - (shard * n_ranks + {n_shards - 1}) div {n_shards}")
        )
        .withColumn("first", F.col("copy") - F.col("copy") % rows_per_cell)
        .select(*join_keys, "shard", "slot")
    )
    return unpack_row(deduped.join(assignments, join_keys), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _batch_duplicate_rows(rows: DataFrame, batch_size: int) -> DataFrame:
    """Split the copies of each distinct row into batches of at most ``batch_size``.

    Each batch covers ``n_copies`` copies, starting at copy index ``first``.
    """
    return (
        rows.groupBy("digest", "stratum")
        .count()
        .withColumn("first", F.expr(f"explode(sequence(0, count - 1, {batch_size}))"))
        .selectExpr(
            "digest",
            "stratum",
            "first",
            f"least(count - first, {batch_size}) AS n_copies",
        )
    )


def _rank_in_stratum(df: DataFrame, n_cells: int) -> DataFrame:
    """Add a zero-based ``rank`` by ``fraction`` and the row count ``n_ranks`` per ``stratum``.

    Fractions are uniform over [0, 1), so equal-width cells are balanced. A row's rank is the
    number of rows in preceding cells plus its position within its own cell.
    """
    df = df.withColumn("cell", F.floor(F.col("fraction") * n_cells))
    stratum_window = Window.partitionBy("stratum")
    cell_stats = (
        df.groupBy("stratum", "cell")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("cell")) - F.col("count"),
        )
        .withColumn("n_ranks", F.sum("count").over(stratum_window))
    )
    cell_window = Window.partitionBy("stratum", "cell").orderBy(
        "fraction", "digest", "copy"
    )
    return join_group_facts(df, cell_stats, ["stratum", "cell"], "count").withColumn(
        "rank", F.col("before") + F.row_number().over(cell_window) - 1
    )
