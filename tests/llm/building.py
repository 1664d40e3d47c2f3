"""Helpers for building small test tables. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    row_type = to_arrow_type(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type)), schema
    )


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def reference_xxhash64(*values: int | str | bytes | None) -> int:
    """Compute Spark's ``xxhash64``, unsigned. Each hash seeds the next; integers hash as longs."""
    state = 42
    for value in values:
        if isinstance(value, int):
            value = (value % 2**64).to_bytes(8, "little")
        elif isinstance(value, str):
            value = value.encode()
        if value is not None:
            state = xxhash.xxh64_intdigest(value, state)
    return state


def reference_uniform(seed: int, *values: int | str | bytes | None) -> float:
    return (reference_xxhash64(seed.to_bytes(4, "little"), *values) >> 11) / 2**53


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_tables(output_dir: Path, **tables: tuple[list[tuple], str]) -> str:
    """Write each (rows, schema) pair to a Parquet file and return the directory path."""
    for name, (rows, schema) in tables.items():
        values = pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
        pq.write_table(
            pa.Table.from_struct_array(values), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
