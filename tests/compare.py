"""Helpers for comparing tables and computing expected results without Spark."""

import csv
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from hazecast.plain_sql import with_shared_ctes


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def select(folder: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared CTEs and return its result."""
    with connect(folder) as connection:
        return connection.sql(with_shared_ctes(query)).df()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=tolerance, abs=tolerance)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a self-contained DuckDB query."""
    with connect(folder) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def read_csv_parts(folder: Path) -> list[list[dict[str, str]]]:
    """Return the rows of each CSV part file under `folder`, with files sorted by path."""
    return [
        list(csv.DictReader(path.read_text().splitlines()))
        for path in sorted(folder.rglob("part-*.csv"))
    ]


def _sort_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pd.DataFrame):
        rows = rows.astype(object).where(rows.notna(), None).itertuples(index=False)

    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
