"""Helpers for comparing query results with expected rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.sources.tables import ALL_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            location = table.location(data_dir)
            files = f"{location}/*.parquet" if os.path.isdir(location) else location
            connection.read_parquet(files).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, converting timestamps to epoch microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition, evaluating all columns."""
    return max(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the reference query, which must return at least one row."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "an empty result proves nothing"
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr(
        [None if isinstance(value, float) else [value] for value in row]
    )
    return non_float_key, [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
