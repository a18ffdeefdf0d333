"""Helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from timepoint.queries import sql
from timepoint.sources.dataset import TABLE_SCHEMAS


def run_sql(
    query_name: str, data_dir: str, columns: Iterable[str] | None = None
) -> list[tuple]:
    """Run a named query or subquery in DuckDB against a dataset directory and return its rows."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    select_list = (
        "*" if columns is None else ", ".join(f'"{column}"' for column in columns)
    )
    return connection.execute(
        f"SELECT {select_list} FROM ({sql.build_statement(query_name)})"
    ).fetchall()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the output of the named SQL query, and return the row count."""
    expected = run_sql(query_name, data_dir, result_df.columns)
    assert_rows_equal(result_df, expected)
    return len(expected)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that two results contain the same rows in any order, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the context."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        explain = writer._spark._jvm.PythonSQLUtils.explainString
        plans.append(explain(writer._df._jdf.queryExecution(), "formatted"))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield plans


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.timestamp() if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder otherwise distinct rows."""
    float_values = [value for value in row if isinstance(value, float)]
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [round(number, 6) for number in float_values]


def _is_close(one, another) -> bool:
    if isinstance(one, tuple) and isinstance(another, tuple):
        return len(one) == len(another) and all(map(_is_close, one, another))
    if isinstance(one, float) and isinstance(another, float):
        return math.isclose(one, another, rel_tol=1e-9, abs_tol=1e-7)
    return one == another
