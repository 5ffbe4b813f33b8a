"""Helpers for comparing a DataFrame with a DuckDB reference query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rentloom.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so that rounding errors cannot change the order."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = list(zip(*[column.to_pylist() for column in table.columns]))

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{row[i]:.9e}" if isinstance(row[i], float) else repr(row[i])
            for i in column_order
        ]

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if (
        isinstance(actual, float)
        and isinstance(expected, float)
        and math.isfinite(expected)
    ):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return repr(actual) == repr(expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, non-nested types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_item.type)
            or actual_item.type == expected_item.type
        ), f"{actual_item} is not {expected_item}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_item, expected_item in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_item, expected_item)
            if not _values_equal(*pair)
        }
        assert (
            not mismatches
        ), f"[actual, expected] differ in {mismatches} of {actual_item}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))
