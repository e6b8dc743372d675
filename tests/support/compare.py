"""Helpers to look up catalog queries, run their reference SQL, and compare results ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rollbook.queries.catalog import all_queries
from rollbook.queries.expected import expected_sql

QUERIES = all_queries()


def run_sql(statement: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query_name: str, data_dir: Path) -> None:
    expected_columns, expected_rows = run_sql(expected_sql(query_name), data_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


def to_sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted by the repr of their non-float values."""
    rows = table.collect() if isinstance(table, DataFrame) else table
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
