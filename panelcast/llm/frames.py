"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelcast.functions.sql import column
from panelcast.operators.joins import BROADCAST_THRESHOLD_BYTES
from panelcast.workspace import get_full_parallelism, materialize

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_ROW_BITS = 33


def packed(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten ``row`` and append ``result_columns``, replacing input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def row_digest(row: Column | str) -> Column:
    """Return a 128-bit hash of a struct's values, for any field types."""
    return F.unhex(F.md5(F.to_json(row, _LOSSLESS_JSON_OPTIONS)))


def utf8(name: str) -> Column:
    """Cast a text column to bytes, treating null as empty. Invalid UTF-8 is preserved."""
    return F.coalesce(column(name).cast("string"), F.lit("")).cast("binary")


def uniform(seed: int, *values: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def batched_udf(func: Callable, return_type: str | DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row of a batch."""
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = zip(*arrays)
        return pa.array(
            [func(*(cell.as_py() for cell in row)) for row in rows], arrow_type
        )

    return F.arrow_udf(apply, spark_type)


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits ``limit`` bytes, else sort-merge."""
    df = materialize(df)
    n_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (n_bytes or 0) <= limit else df.hint("merge")


def against_blocks(
    rows: DataFrame, blocks: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Cross join the ``rows`` of an index with a few query ``blocks``, numbered by ``block``.

    If the blocks fit within ``limit`` bytes, they are broadcast to avoid shuffling the index.
    Otherwise the join is salted: index rows are hashed into buckets (``lane``), and each block is
    replicated to every bucket.
    """
    blocks = materialize(blocks)
    n_bytes, max_block = blocks.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*")))), F.max("block")
    ).first()
    rows = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(max_block or 0)))
    )
    if (n_bytes or 0) <= limit:
        return rows.join(F.broadcast(blocks), "block")
    n_buckets = get_full_parallelism(rows.sparkSession)
    rows = rows.withColumn("lane", F.pmod(F.hash(*rows.columns), n_buckets))
    blocks = blocks.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return rows.join(blocks.hint("merge"), ["block", "lane"]).drop("lane")


def with_row_number(df: DataFrame, order_by: Column) -> DataFrame:
    """Add ``number``, a zero-based global row number, without a single-partition window.

    Only the row count of each sorted partition is collected to the driver.
    """
    sorted_df = materialize(
        df.sort(order_by).withColumn("number", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("number", _ROW_BITS)
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(index, 0) for index in range(max(counts, default=0)))
    offsets = F.from_json(
        F.lit(str(list(accumulate(partition_sizes, initial=0)))), "array<bigint>"
    )
    index_in_partition = F.col("number") % (1 << _ROW_BITS)
    return sorted_df.withColumn(
        "number", offsets[partition_id.cast("int")] + index_in_partition
    )
