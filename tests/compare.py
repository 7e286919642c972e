"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwise.jobs.definitions import build_definition_query


class Database:
    """An in-process DuckDB database that exposes the tables in a data directory as views."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect(config={"threads": 2})
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )

    def query(self, sql: str) -> list[tuple]:
        return self._connection.execute(sql).fetchall()

    def defined(self, name: str, columns: str = "*") -> list[tuple]:
        """Run the library's SQL definition `name` and return its rows."""
        return self.query(f"SELECT {columns} FROM ({build_definition_query(name)})")

    def exchange(self, **tables: str) -> Database:
        """Replace tables with query results, evaluating every query before any table is replaced."""
        for name, sql in tables.items():
            self._connection.execute(f"CREATE TABLE new_{name} AS {sql}")
        for name in tables:
            self._connection.execute(
                f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM new_{name}"
            )
        return self

    def assert_defines(self, name: str, result: DataFrame) -> None:
        """Assert that `result` has the same columns and rows as the SQL definition `name`."""
        cursor = self._connection.execute(build_definition_query(name))
        assert result.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result, cursor.fetchall())


def database_with_feeds_applied(data_dir: str) -> Database:
    """Return a database with the point-of-sale feeds merged in, as of the latest message."""
    return Database(data_dir).exchange(
        card_transactions=build_definition_query("merged_transactions"),
        checks=build_definition_query("merged_checks"),
        date_formation_analysis="SELECT max(received_at) AS analysis_formation FROM transaction_feed",
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    for got, wanted in zip(left, right, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
