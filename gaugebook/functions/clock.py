"""Date and time arithmetic that is independent of the session time zone.

An *instant* is a `timestamp`, whose date and month are derived in UTC. A *rig time* is a
`timestamp_ntz`, which has no time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_RIG_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(instant), 86_400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate an instant to the hour in UTC."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(instant), 3_600) * 3_600)


def utc_month(instant: Column | str) -> Column:
    """Return the UTC month of an instant as YYYY-MM."""
    return _format_month(utc_date(instant))


def rig_month(name: str) -> Column:
    """Return the month of a rig time as YYYY-MM."""
    return _format_month(F.col(name).cast("date"))


def rig_micros(name: str) -> Column:
    """Convert a rig time to epoch microseconds, which match its instant if the rig runs on UTC."""
    seconds = (F.col(name) - F.expr(_RIG_EPOCH)).cast("decimal(20, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def _format_month(date: Column) -> Column:
    return F.substring_index(date.cast("string"), "-", 2)
