"""Helpers for running reference DuckDB queries over Parquet tables and comparing results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for file in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(conn.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert rows match on the columns of `expected`, ignoring order and float rounding error."""
    actual = actual.select(expected.column_names)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if row != expected_row:
            assert row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = pa.table(columns, names=table.column_names).to_pylist()
    return sorted(
        rows,
        key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
    )
