"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns, so rounding cannot affect the order. Timestamps keep their time zone."""
    sort_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as tuples sorted with nulls first, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, ignoring timestamp time zones."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def assert_matches_sql(actual: pa.Table, folder: Path | str, query: str) -> None:
    """Assert that ``actual`` matches the DuckDB query's columns, types and rows, with a tolerance for floats."""
    with connect(folder) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
