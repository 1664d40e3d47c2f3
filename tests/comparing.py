"""Helpers for querying Parquet tables with DuckDB and comparing results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing doubles within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        return _assert_same_values(actual.flatten(), expected.flatten(), name)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_np, expected_np = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if actual.type == pa.float64():
        return np.testing.assert_allclose(
            actual_np, expected_np, rtol=1e-11, atol=1e-7, err_msg=name
        )
    return np.testing.assert_array_equal(actual_np, expected_np, err_msg=name)
