"""Configuration for the report file layout and the bucket prefixes that hold reports."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from gaugebook.schema import (
    MEASUREMENT_COLUMNS,
    REPORT_COLUMNS,
    SPECIMEN_RESULTS_SCHEMA,
)

# The CSV header that the rigs export for each report column. Headers must match exactly, including
# the repeated units, the space after "Start" and the two spaces after "Number".
RIG_HEADERS = {
    "sample": "Sample",
    "youngs_modulus_mpa": "Young's Modulus (MPa)",
    "offset_yield_mpa": "Offset Yield (MPa)",
    "max_load_n": "Max Load (N) (N)",
    "max_stress_mpa": "Max Stress (MPa) (MPa)",
    "break_pct": "Break (%)",
    "toughness_mpa": "Toughness (MPa)",
    "timestamp_start": "Timestamp - Start ",
    "pellet_id": "Pellet ID (Prompt For Value - Before Test)",
    "extrusion_id": "Extrusion ID (Prompt For Value - Before Test)",
    "test_direction": "Test Direction (Prompt For Value - Before Test)",
    "sample_number": "Sample Number  (Prompt For Value - Before Test)",
    "sample_thickness_mm": "Sample Thickness (mm) (Prompt For Value - Before Test)",
    "relative_humidity_pct": "Relative Humidity (%) (Prompt For Value - Before Test)",
    "notes": "Notes (Prompt For Value - After Test)",
    "user_initials": "User Initials (Prompt For Value - After Test)",
}

# Sample column values that label the summary statistics rows below the specimen records.
FOOTER_LABELS = ("mean", "sd", "min", "max")


@dataclass(frozen=True)
class TemplateChange:
    """Schema changes in newer reports, relative to the base template.

    `added_columns` maps each new measurement column to its header. `renamed_headers` maps each new
    header to the measurement column that it populates when a report lacks the original header.
    """

    added_columns: Mapping[str, str] = field(default_factory=dict)
    renamed_headers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in self.added_columns:
            if name in SPECIMEN_RESULTS_SCHEMA.names or not re.fullmatch(
                "[a-z][a-z0-9_]*", name
            ):
                raise ValueError(
                    f"a new column needs a new name in snake case, not {name!r}"
                )

    @property
    def columns(self) -> list[str]:
        """The measurement columns populated by added or renamed headers."""
        return list(
            dict.fromkeys([*self.added_columns, *self.renamed_headers.values()])
        )

    def joined(self, other: TemplateChange) -> TemplateChange:
        """Merge with a later change, raising `ValueError` if their mappings conflict."""
        mapping_pairs = list(zip(vars(self).values(), vars(other).values()))
        if conflicts := [
            k for old, new in mapping_pairs for k in new if old.get(k, new[k]) != new[k]
        ]:
            raise ValueError(f"the template already defines {conflicts} otherwise")
        return TemplateChange(*({**old, **new} for old, new in mapping_pairs))


@dataclass(frozen=True)
class ReportLayout:
    """CSV report layout: title lines, a header record, specimen records and a statistics footer."""

    headers: Mapping[str, str] = field(default_factory=RIG_HEADERS.copy)
    title_lines: int = 1
    footer_labels: tuple[str, ...] = FOOTER_LABELS
    changes: TemplateChange = field(default_factory=TemplateChange)

    def __post_init__(self) -> None:
        if mismatch := set(self.headers) ^ set(REPORT_COLUMNS):
            raise ValueError(
                f"headers must name exactly the report columns: {sorted(mismatch)}"
            )
        if unknown := set(self.changes.columns) - {
            *MEASUREMENT_COLUMNS,
            *self.changes.added_columns,
        }:
            raise ValueError(
                f"only headers of measurements can be renamed: {sorted(unknown)}"
            )

    @property
    def columns(self) -> list[str]:
        """The base report columns, followed by any added columns."""
        return [*self.headers, *self.changes.added_columns]

    def headers_of(self, column: str) -> list[str]:
        """Return the headers that map to `column`, in order of precedence."""
        canonical = {**self.headers, **self.changes.added_columns}
        aliases = [
            header
            for header, name in self.changes.renamed_headers.items()
            if name == column
        ]
        return [canonical[column], *aliases] if column in canonical else []

    @property
    def min_lines(self) -> int:
        """The minimum line count of a report: the title lines, the header and one record."""
        return self.title_lines + 2


@dataclass(frozen=True)
class Zones:
    """Object name prefixes for pending, archived and quarantined reports."""

    watch: str = "inbox/"
    processed: str = "processed/"
    failed: str = "failed/"

    def __post_init__(self) -> None:
        if self.watch.startswith((self.processed, self.failed)):
            raise ValueError(
                "the watch prefix must not lie under the processed or failed prefix"
            )


class DateMode(StrEnum):
    """Parsing mode for test timestamps.

    STRICT accepts only day/month/year hour:minute:second and rejects reports with any other format.
    INFERRED infers each report's format from its first value and sets non-matching values to null.
    """

    STRICT = "strict"
    INFERRED = "inferred"


DEFAULT_LAYOUT = ReportLayout()
DEFAULT_ZONES = Zones()
