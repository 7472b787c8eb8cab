"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same Parquet tables."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from storetally.queries.definitions import prepend_common_ctes
from storetally.schemas import INPUT_COLUMNS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with every input table registered as a view."""
    connection = duckdb.connect()
    for table_name in INPUT_COLUMNS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the common CTEs and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(prepend_common_ctes(sql)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the query's output, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def start_concurrent_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected test that uses the calling fixture, and yield the futures by test name.

    Small queries spend most of their time in single-threaded planning, so several are run concurrently.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case.name: pool.submit(check, **case.callspec.params)
            for case in cases
            if case.module is request.module
        }
        pool.shutdown(cancel_futures=True)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
