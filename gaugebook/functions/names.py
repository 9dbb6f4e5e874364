"""Object name helpers. Names are literal: never trimmed, percent-decoded or treated as patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugebook.layout import Zones


def base_name(name: Column | str) -> Column:
    """Return the part after the last slash, or the whole name if it has no slash."""
    return F.substring_index(name, "/", -1)


def is_csv(name: Column) -> Column:
    """Return whether a name ends in .csv (case-insensitive)."""
    return F.substring(name, -4, 4).rlike(r"(?i)\.csv")


def is_archived_or_quarantined(name: Column, zones: Zones) -> Column:
    """Return whether an object is under the archive or quarantine prefix."""
    return name.startswith(zones.processed) | name.startswith(zones.failed)


def is_pending(name: Column, zones: Zones) -> Column:
    """Return whether an object is a report awaiting ingestion."""
    return (
        name.startswith(zones.watch)
        & ~is_archived_or_quarantined(name, zones)
        & is_csv(name)
    )


def is_report(name: Column, zones: Zones) -> Column:
    """Return whether an object is a report in any of the three zones."""
    return (
        name.startswith(zones.watch) | is_archived_or_quarantined(name, zones)
    ) & is_csv(name)


def rig_folder(name: Column, zones: Zones) -> Column:
    """Return the first folder under the watch prefix, or an empty string for a top-level report."""
    return F.regexp_extract(
        F.substr(name, F.lit(len(zones.watch) + 1)), r"\A([^/]*)/", 1
    )
