"""Comparing query results with DuckDB's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgertide.sources.schemas import SCHEMAS_BY_TABLE


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view for every Parquet table in a folder."""
    connection = duckdb.connect()
    for name in SCHEMAS_BY_TABLE:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _normalize_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(kind):
        return pa.timestamp("us")
    return pa.string() if pa.types.is_large_string(kind) else kind


def _normalize_schema(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema({field.name: _normalize_type(field.type) for field in table.schema})
    )


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Equal rows: exactly for all types but doubles, which may differ in their last digits."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_row_sort_key), sorted(
            expected, key=_row_sort_key
        )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, folder, statement: str, ordered: bool = False
) -> int:
    """Equal column names, types and rows. Returns the number of rows."""
    actual = _normalize_schema(result.toArrow())
    with connect_duckdb(folder) as connection:
        expected = _normalize_schema(connection.sql(statement).to_arrow_table())
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows_equal(_rows(actual), _rows(expected), ordered)
    return len(actual)
