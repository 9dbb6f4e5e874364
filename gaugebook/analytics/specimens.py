"""Specimen filters shared by the analyses. Ids are compared exactly, without normalisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.numbers import all_finite
from gaugebook.functions.text import strip

STRENGTH_COLUMN = "max_stress_mpa"

# Films are much stronger along the machine direction (MD) than across it (TD), so specimens are
# compared only within one direction.
MATERIAL_KEYS = ("pellet_id", "direction")
FILM_KEYS = ("extrusion_id", "direction")


def direction() -> Column:
    """Normalise `test_direction` to MD, TD or null, ignoring case and surrounding whitespace."""
    raw = F.col("test_direction")
    stripped = strip("test_direction")
    return (
        F.when(raw.isin("MD", "TD"), raw)
        .when(stripped.isin("MD", "Md", "mD", "md"), "MD")
        .when(stripped.isin("TD", "Td", "tD", "td"), "TD")
    )


def filter_with_direction(results: DataFrame, *id_columns: str) -> DataFrame:
    """Add `direction` and keep rows where it is not null and all `id_columns` are non-empty."""
    predicate = " AND ".join(
        ["direction IS NOT NULL", *(f"{name} != ''" for name in id_columns)]
    )
    return results.withColumn("direction", direction()).where(predicate)


def strengths(results: DataFrame, *id_columns: str) -> DataFrame:
    """Return specimens with a known direction, non-empty `id_columns` and a finite strength."""
    return filter_with_direction(results, *id_columns).where(
        all_finite(STRENGTH_COLUMN)
    )
