"""Comparing results with each other and with their SQL specification."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    'STRUCT("day" DATE, "value" BIGINT)[]': "array<struct<day:date,value:bigint>>",
    'STRUCT("day" DATE, "value" DOUBLE)[]': "array<struct<day:date,value:double>>",
}


def connect(folder: str):
    """An in-process DuckDB in which each table of ``folder`` is a view."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch(sql: str, folder: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def rows_of(frame: DataFrame) -> list[tuple]:
    return list(
        zip(*(map(_plain, column.to_pylist()) for column in frame.toArrow().columns))
    )


def _exact_first(row: tuple) -> tuple[str, str]:
    return repr(
        [None if isinstance(value, (float, tuple)) else value for value in row]
    ), repr(row)


def _close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """The same rows in any order; doubles may differ in their last digits."""
    wanted = (
        rows_of(expected) if isinstance(expected, DataFrame) else map(_plain, expected)
    )
    found, wanted = sorted(rows_of(actual), key=_exact_first), sorted(
        wanted, key=_exact_first
    )
    different = [
        pair for pair in zip(found, wanted) if pair[0] != pair[1] and not _close(*pair)
    ]
    assert (
        len(found) == len(wanted) and not different
    ), f"{len(found)} rows for {len(wanted)}; {different[:2]}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> int:
    """The same column names, types and rows as ``sql`` gives on the tables of ``folder``. Returns how many rows."""
    columns = [
        (name, SQL_TYPES[kind]) for name, kind, *_ in fetch(f"DESCRIBE {sql}", folder)
    ]
    assert actual.dtypes == columns, f"{actual.dtypes} for {columns}"
    expected = fetch(sql, folder)
    assert_rows(actual, expected)
    return len(expected)
