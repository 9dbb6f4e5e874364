"""Parse the rigs' test timestamps from cells as `timestamp_ntz`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values that exports use for a missing timestamp.
MISSING_TIMESTAMPS = ("", "NaT", "nat", "NAT", "NaN", "nan", "NAN")

_FIELD_PATTERN = r"\d\d?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = rf"{_FIELD_PATTERN}:{_FIELD_PATTERN}(?::{_FIELD_PATTERN})?"
_SLASHED_DATE_PATTERN = rf"\A({_FIELD_PATTERN})/({_FIELD_PATTERN})/({_YEAR_PATTERN})"

_ISO_PATTERN = (
    rf"\A{_YEAR_PATTERN}-{_FIELD_PATTERN}-{_FIELD_PATTERN}(?:[ T]{_TIME_PATTERN})?\z"
)
_SLASHED_TIMESTAMP_PATTERN = rf"{_SLASHED_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"
_SLASHED_WITH_SECONDS_PATTERN = (
    rf"{_SLASHED_DATE_PATTERN} {_FIELD_PATTERN}:{_FIELD_PATTERN}:{_FIELD_PATTERN}\z"
)

_DAY_FIRST_AS_ISO = "$3-$2-$1"
_MONTH_FIRST_AS_ISO = "$3-$1-$2"


def is_recorded(cell: Column) -> Column:
    """Return whether a cell is neither null nor a placeholder. Blanks must already be emptied."""
    return cell.isNotNull() & ~cell.isin(*MISSING_TIMESTAMPS)


def parse_strict(cell: Column) -> Column:
    """Parse day/month/year hour:minute:second, or return null if invalid."""
    return _parse_slashed(cell, _SLASHED_WITH_SECONDS_PATTERN, _DAY_FIRST_AS_ISO)


def parse_day_first(cell: Column) -> Column:
    """Parse day/month/year with an optional time, or return null if invalid."""
    return _parse_slashed(cell, _SLASHED_TIMESTAMP_PATTERN, _DAY_FIRST_AS_ISO)


def parse_month_first(cell: Column) -> Column:
    """Parse month/day/year with an optional time, or return null if invalid."""
    return _parse_slashed(cell, _SLASHED_TIMESTAMP_PATTERN, _MONTH_FIRST_AS_ISO)


def parse_iso(cell: Column) -> Column:
    """Parse year-month-day with an optional time, or return null if invalid."""
    return F.when(cell.rlike(_ISO_PATTERN), cell.try_cast("timestamp_ntz"))


def date_order(cell: Column) -> Column:
    """Infer a cell's date order by trying "iso", "month_first" and "day_first" in turn.

    Returns "unknown" if the cell cannot be parsed, and "none" if it is null.
    """
    return (
        F.when(cell.isNull(), "none")
        .when(parse_iso(cell).isNotNull(), "iso")
        .when(parse_month_first(cell).isNotNull(), "month_first")
        .when(parse_day_first(cell).isNotNull(), "day_first")
        .otherwise("unknown")
    )


def parse_with_inferred_format(cell: Column, example: Column, order: Column) -> Column:
    """Parse a cell using the format of `example`, whose `date_order` is `order`.

    Other formats yield null. If the order is unknown, any supported format is accepted, and
    ambiguous dates are parsed as month first.
    """
    iso = parse_iso(cell)
    month_first = parse_month_first(cell)
    day_first = parse_day_first(cell)
    return (
        F.when(order == "unknown", F.coalesce(iso, month_first, day_first))
        .when(_extract_separators(cell) != _extract_separators(example), None)
        .when(order == "iso", iso)
        .when(order == "month_first", month_first)
        .when(order == "day_first", day_first)
    )


def _extract_separators(cell: Column) -> Column:
    return F.translate(cell, "0123456789", "")


def _parse_slashed(cell: Column, pattern: str, iso_replacement: str) -> Column:
    reordered = F.regexp_replace(cell, _SLASHED_DATE_PATTERN, iso_replacement)
    return F.when(cell.rlike(pattern), reordered.try_cast("timestamp_ntz"))
