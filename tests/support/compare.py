"""Helpers for order-insensitive DataFrame comparisons and DuckDB reference queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, optionally selecting columns first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, preserving row order."""
    return [row[name] for row in df.collect()]


def by_column(profile: DataFrame, *metrics: str) -> dict:
    """Map each profiled column to its metric value, or to a tuple for multiple metrics."""
    rows = {
        row.column_name: tuple(row[name] for name in metrics)
        for row in profile.collect()
    }
    return {name: row[0] if len(metrics) == 1 else row for name, row in rows.items()}


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert rows are equal as multisets. Floats are compared with a tolerance; NaN equals NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB query over `data_dir`."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    columns = (column.to_pylist() for column in df.toArrow().columns)
    assert_same_rows(zip(*columns, strict=True), expected.fetchall())


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def row_key(row: tuple) -> tuple:
        exact = [(v is None, "" if isinstance(v, float) else _sort_key(v)) for v in row]
        rounded = [
            (math.isnan(v), 0 if math.isnan(v) else round(v, 9))
            for v in row
            if _is_float(v)
        ]
        return exact, rounded

    return sorted(map(tuple, rows), key=row_key)


def _sort_key(value: object) -> object:
    return (
        repr(value)
        if value is None or isinstance(value, list | tuple | dict)
        else value
    )


def _is_float(value: object) -> bool:
    return isinstance(value, float)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if (_is_float(a) or _is_float(b)) and None not in (a, b):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
