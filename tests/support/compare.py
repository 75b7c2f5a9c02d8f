"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame

Rows = list[dict]


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> Rows:
    columns = list(columns)
    return [{name: row[name] for name in columns} for row in rows]


def collect_concurrently(
    queries: dict[str, Callable[[], DataFrame]],
) -> dict[str, Future]:
    """Collect several queries concurrently, since planning dominates Spark's runtime on small data."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query=query: collect_rows(query()))
            for name, query in queries.items()
        }


def assert_same_rows(
    actual: Rows | DataFrame, expected: Rows | DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that rows and their counts match in any order, comparing floats with a relative or absolute tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(got, expected) {mismatches} in {actual_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_key = [
        "number" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [round(value, 6) for value in values if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
