"""Compare results as multisets of rows, allowing for floating-point error."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-aware timestamps in UTC and naive rig times unchanged."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: Iterable[dict | tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order. Expected tuples or dict keys must be in column order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if actual and expected and isinstance(expected[0], dict):
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for actual_row, expected_row in zip(left, right):
        rows_match = all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"of {len(left)} and {len(right)} rows, got\n{actual_row}\ninstead of\n{expected_row}"
    extra_rows = left[len(right) :] or right[len(left) :]
    assert (
        not extra_rows
    ), f"got {len(left)} rows instead of {len(right)}, differing in {extra_rows[:3]}"


def _sort_rows(rows: list[dict | tuple]) -> list[tuple]:
    tuples = [
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    ]
    float_indices = {
        i for row in tuples for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_key, [
            "" if row[i] is None else f"{row[i] + 0.0:.6e}"
            for i in sorted(float_indices)
        ]

    return sorted(tuples, key=sort_key)


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
