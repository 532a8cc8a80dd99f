"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.frames import create_literal_df
from tillstar.schemas import INPUT_SCHEMAS, TIMESTAMP, to_ddl
from tillstar.sources.shop import Shop

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_dir(scale: str) -> str:
    """Return the directory containing the sample extracts for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create an input table from partial rows. Missing columns are null, and timestamps may be ISO strings."""
    schema = INPUT_SCHEMAS[name]

    def conform_to_schema(row: dict) -> list:
        assert set(row) <= set(schema), f"{name} has no column {set(row) - set(schema)}"
        values = [(row.get(column), dtype) for column, dtype in schema.items()]
        return [
            at(value) if dtype == TIMESTAMP and isinstance(value, str) else value
            for value, dtype in values
        ]

    return create_literal_df(spark, map(conform_to_schema, rows), to_ddl(schema))


def create_shop(spark: SparkSession, **tables: Sequence[dict]) -> Shop:
    """Create a Shop from the given rows for each table. All other tables are empty."""
    return Shop(spark, lambda name: table(spark, name, tables.get(name, [])))


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted in ascending order with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, allowing for floating-point rounding error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if both_doubles
                else a == b
            ), f"{actual_row} != {expected_row}"


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual_df.collect(), expected.fetchall())
