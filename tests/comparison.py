"""Helpers for comparing query results against reference SQL."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    """Run ``sql`` in DuckDB against a snapshot folder and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def assert_matches_sql(actual_rows: Sequence[dict], sql: str, data_dir: str) -> None:
    """Assert that the rows match the result of ``sql`` on every column it returns, ignoring row order."""
    columns, expected_rows = run_sql(sql, data_dir)
    actual, expected = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual_rows, expected_rows)
    )
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{columns}\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: list) -> list:
    """Sort by exact values first, so that floating-point error cannot reorder the rows."""
    scalars = [value for value in row if not isinstance(value, list)]
    exact = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in scalars
    ]
    return [exact, [value for value in scalars if isinstance(value, float)]]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _is_close(
            list(got.values()), list(wanted.values())
        )
    return got == wanted
