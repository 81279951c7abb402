"""Helpers for order-insensitive table comparison."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "reviews",
    "review_files",
    "keyed_reviews",
    "review_changes",
    "review_votes",
    "products",
)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert that the rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = connect(data_dir).sql(query).to_arrow_table()
    assert sorted(actual_table.column_names) == sorted(expected_table.column_names)
    expected_table = expected_table.select(actual_table.column_names)
    assert actual_table.schema.types == expected_table.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual_table, expected_table))
    )


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run the query in DuckDB and return all rows."""
    return connect(data_dir).sql(query).fetchall()


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
