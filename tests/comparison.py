"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.functions.clock import to_utc
from tests.builders import INPUT_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: to_utc(value) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(result)]


def column(result: DataFrame, name: str) -> list:
    return [record[name] for record in collect_records(result)]


def shuffle_row_counts(result: DataFrame) -> list[float]:
    """Run the query and return each shuffle's row count to three significant digits, last shuffle first."""
    result.collect()
    with redirect_stdout(StringIO()) as plan:
        result.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", plan.getvalue()
        )
    ]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, ordered: bool = False
) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(rows(actual), rows(expected), ordered)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
