"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tumbleturn.sources.tables import SCHEMAS, table_path
from tumbleturn.sql_text import load_sql_definitions, build_standalone_sql

DEFINITIONS = load_sql_definitions()


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(tables_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(tables_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB."""
    return run_sql(tables_dir, build_standalone_sql(name, DEFINITIONS))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = _normalise_types(table.select(columns) if columns else table)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual, expected = (
        _normalise_types(result if isinstance(result, pa.Table) else result.toArrow())
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if a != b and not _is_close(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ, such as {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalise_types(table: pa.Table) -> pa.Table:
    """Strip time zones and list element names, which differ between Spark and DuckDB."""

    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalise_type(field.type)) for field in table.schema])
    )


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple | list):
        return (1, [_sort_key(item) for item in value])
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, tuple):
        return all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b
