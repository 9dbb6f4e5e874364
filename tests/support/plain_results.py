"""Pure-Python helpers for filtering and grouping result rows."""

import math

import numpy as np

from tests.support.lab_data import group_by
from tests.support.plain_report import strip_whitespace


def all_finite(row: dict, *columns: str) -> bool:
    return all(row[name] is not None and math.isfinite(row[name]) for name in columns)


def all_positive(row: dict, *columns: str) -> bool:
    return all_finite(row, *columns) and all(row[name] > 0 for name in columns)


def direction(row: dict) -> str | None:
    normalized = strip_whitespace(row["test_direction"]).upper()
    return normalized if normalized in ("MD", "TD") else None


def group_strengths_by_material(rows: list[dict]) -> dict[tuple[str, str], np.ndarray]:
    valid_rows = [
        r
        for r in rows
        if r["pellet_id"] and direction(r) and all_finite(r, "max_stress_mpa")
    ]
    groups = group_by(valid_rows, lambda row: (row["pellet_id"], direction(row)))
    return {
        key: np.array([r["max_stress_mpa"] for r in group])
        for key, group in groups.items()
    }
