"""Test helpers for comparing rows, running plain SQL in DuckDB and overriding Spark config."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from claimlake.sources.stored import StoredTable


def connect(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `tables_dir`."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(
    tables_dir: str | Path, sql: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Fetch a query's rows. If `columns` is given, require exactly those columns and use their order."""
    with connect(tables_dir) as connection:
        result = connection.sql(sql)
        if columns is None:
            return result.fetchall()
        assert sorted(result.columns) == sorted(columns)
        positions = [result.columns.index(name) for name in columns]
        return [
            tuple(row[position] for position in positions) for row in result.fetchall()
        ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-14)
    return found == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("+- == Initial Plan ==")[0]


@contextmanager
def stopping_before_commit(table: StoredTable | None = None) -> Iterator[None]:
    """Simulate a job failure between writing and publishing rows for `table` (any table if None)."""
    with patch.object(
        table or StoredTable, "publish", side_effect=RuntimeError("stopped")
    ):
        with pytest.raises(Exception, match="stopped"):
            yield
