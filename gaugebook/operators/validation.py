"""Accept or reject each report as a whole. Rejections are returned as error codes, never raised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.frames import compute_once
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout
from gaugebook.schema import TEXT_COLUMNS


def validate_reports(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add `error_code`: the code of the first failed check, or null if the report is accepted."""
    return compute_once(reports, error_code=error_code(layout))


def error_code(
    layout: ReportLayout = DEFAULT_LAYOUT, check_timestamps: bool = True
) -> Column:
    """Return the code of the first validation check that a report fails, or null if all pass."""
    checks = _syntax_checks(layout) | {
        "NO_SAMPLE_COLUMN": "positions.sample = 0",
        "NO_FOOTER": "footer_pos = 0",
        "NO_DATA_ROWS": "size(body) = 0",
        "BAD_SAMPLE": "bad_sample",
        "BAD_TIMESTAMP": "bad_timestamp" if check_timestamps else "false",
        "MISSING_TEXT_COLUMN": " OR ".join(
            f"positions.{name} = 0" for name in TEXT_COLUMNS
        ),
        "NO_VALID_SAMPLES": "array_max(samples) IS NULL",
    }
    return _first_error_code(checks)


def filter_well_formed(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Keep the reports that parsed into a header and records, even if they fail other checks."""
    return reports.where(_first_error_code(_syntax_checks(layout)).isNull())


def filter_accepted(reports: DataFrame) -> DataFrame:
    """Keep the validated reports that passed every check."""
    return reports.where(F.col("error_code").isNull())


def specimen_count() -> Column:
    """Return the number of specimens in a validated report, or 0 if it is rejected."""
    return F.expr(
        "bigint(if(error_code IS NULL AND samples IS NOT NULL, size(array_compact(samples)), 0))"
    )


def _syntax_checks(layout: ReportLayout) -> dict[str, str]:
    return {
        "READ_FAILED": "line_count IS NULL",
        "TOO_SHORT": f"line_count < {layout.min_lines}",
        "MALFORMED_CSV": "malformed",
    }


def _first_error_code(checks: dict[str, str]) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN '{code}'" for code, condition in checks.items()
    )
    return F.expr(f"CASE {branches} END")
