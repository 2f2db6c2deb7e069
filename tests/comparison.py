"""Order-insensitive comparison of results against each other or the library's reference SQL."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeloom.plans import sql


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


@cache
def expected_rows(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    return pa.table(_get_connection(data_dir).sql(sql.statement(name)))


def expected_groups(name: str, data_dir: str) -> dict[tuple, object]:
    """Return the last column of a statement's result, keyed and sorted by the preceding columns."""
    rows = [tuple(row.values()) for row in expected_rows(name, data_dir).to_pylist()]
    return dict(sorted((row[:-1], row[-1]) for row in rows))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    absolute: float = 1e-12,
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error from summation order."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.column_names == expected.column_names
    actual_sorted = _sorted_rows(actual)
    expected_sorted = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert_same_values(actual_row, expected_row, absolute=absolute)
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def assert_same_values(
    actual: tuple, expected: tuple, relative: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that two rows are equal, comparing doubles within a tolerance."""
    for left, right in zip(actual, expected, strict=True):
        are_doubles = isinstance(left, float) and isinstance(right, float)
        is_equal = (
            math.isclose(left, right, rel_tol=relative, abs_tol=absolute)
            if are_doubles
            else left == right
        )
        assert is_equal, f"{actual} instead of {expected}"


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))
