"""End-to-end extraction from report files to results table rows, in a single stage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.layout import DEFAULT_LAYOUT, DateMode, ReportLayout
from gaugebook.operators import conversion, parsing, validation

# Columns required, in addition to error_code, to extract specimens from a validated report.
_RECORD_ARRAY_COLUMNS = ("body", "samples", "test_times")
SPECIMEN_SOURCE_COLUMNS = ("positions", *_RECORD_ARRAY_COLUMNS)


def parse_and_validate_reports(
    files: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    date_mode: DateMode = DateMode.STRICT,
) -> DataFrame:
    """Parse and validate files (source_file, content) into one row each, with an `error_code`.

    Any other columns of `files` are passed through.
    """
    return (
        parsing.read_records(files, layout)
        .transform(parsing.clean_body)
        .transform(conversion.coerce_sample)
        .transform(conversion.parse_timestamps, date_mode)
        .transform(validation.validate_reports, layout)
    )


def select_records(reports: DataFrame, record_nos: Column) -> DataFrame:
    """Keep only the body records at the 1-based `record_nos` in each validated report."""

    def select_elements(column: str) -> Column:
        return F.transform(
            record_nos, lambda record_no: F.element_at(column, record_no.cast("int"))
        )

    return reports.withColumns(
        {column: select_elements(column) for column in _RECORD_ARRAY_COLUMNS}
    )


def explode_specimen_cells(reports: DataFrame) -> DataFrame:
    """Explode accepted reports into one row per specimen, leaving measurements as strings."""
    return (
        validation.filter_accepted(reports)
        .transform(conversion.explode_body)
        .transform(conversion.drop_invalid_samples)
        .transform(conversion.map_columns)
    )


def specimen_rows(reports: DataFrame) -> DataFrame:
    """Return one typed row per specimen of the accepted reports, with the report-level columns."""
    return (
        explode_specimen_cells(reports)
        .transform(conversion.coerce_measurements)
        .transform(conversion.keep_text_fields)
    )


def extract_specimens(
    files: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    date_mode: DateMode = DateMode.STRICT,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Convert files (source_file, content) to results table rows. Rejected files yield no rows."""
    return (
        parse_and_validate_reports(files, layout, date_mode)
        .transform(specimen_rows)
        .transform(conversion.add_lineage, processed_at)
        .transform(conversion.to_results_schema)
    )
