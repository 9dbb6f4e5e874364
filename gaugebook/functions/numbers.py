"""Parse numbers from cells and validate measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "1d", "0x1p3" and "NaN". \s and \d are ASCII only.
_DECIMAL_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_NUMBER_PATTERN = rf"\A(?:{_DECIMAL_PATTERN}|[+-]?(?i:inf|infinity))\z"
_DIGITS_PATTERN = r"(?=[.\d])(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?"
_SHORT_INTEGER_PATTERN = r"\A\d{1,18}\z"


def is_number(cell: Column) -> Column:
    """Return whether a cell is a decimal (with optional sign, point and exponent) or infinity."""
    return cell.rlike(_NUMBER_PATTERN)


def to_number(cell: Column) -> Column:
    """Parse a cell as a double, or return null if it is not numeric."""
    return F.when(is_number(cell), cell.try_cast("double"))


def to_whole_number(cell: Column) -> Column:
    """Parse a cell as a long, or return null unless it is an integer within range.

    Both "3.0" and "30e-1" parse as 3. The check uses the digits, since a double could lose a small
    fractional part.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(cell, _DIGITS_PATTERN, group) for group in (1, 2, 3)
    )
    digit_count = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    point_position = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return (
        F.when(cell.rlike(_SHORT_INTEGER_PATTERN), cell.try_cast("long"))
        .when(~cell.rlike(rf"\A{_DECIMAL_PATTERN}\z"), None)
        .when(digit_count == 0, 0)
        .when(
            digit_count <= point_position,
            cell.try_cast("decimal(20, 0)").try_cast("long"),
        )
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def finite(name: str) -> Column:
    """Return the column's value if finite, otherwise null. Spark orders NaN above infinity."""
    return F.when(F.abs(name) < math.inf, F.col(name))


def positive(name: str) -> Column:
    """Return the column's value if finite and positive, otherwise null."""
    return F.when(all_positive(name), F.col(name))


def all_finite(*names: str) -> Column:
    """Return whether all columns are finite, using range predicates to allow Parquet pushdown."""
    return _all_finite_above(names, "double('-inf')")


def all_positive(*names: str) -> Column:
    """Return whether all columns are finite and positive."""
    return _all_finite_above(names, "0")


def _all_finite_above(names: tuple[str, ...], lower_bound: str) -> Column:
    return F.expr(
        " AND ".join(
            f"{name} > {lower_bound} AND {name} < double('inf')" for name in names
        )
    )
