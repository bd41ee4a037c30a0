"""Compare Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.plain_sql import with_typed_tables

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the export's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(export_dir).glob("*.parquet"):
        table = path.stem
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(export_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the export's typed tables and return the rows."""
    with connect(export_dir) as connection:
        return connection.execute(with_typed_tables(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(export_dir) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected)
