"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match a DuckDB query, with 1e-9 relative tolerance for floats."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two DataFrames using the same rules as ``assert_matches_sql``."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Compare two Arrow tables as multisets of rows."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {mismatch[0]} != {mismatch[1]}")


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def _sort_table(table: pa.Table) -> pa.Table:
    # Drop time zones so that timestamps are compared in UTC.
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_keys = [
        (name, "ascending") for name, dtype in fields if not pa.types.is_floating(dtype)
    ]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)
