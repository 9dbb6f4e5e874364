"""Tests for migrating to a new report template, checked against the pure-Python reference parser."""

import pytest

from gaugebook.layout import ReportLayout, TemplateChange
from gaugebook.plans.backfill import run_backfill
from gaugebook.plans.migration import (
    UPDATED_TEMPLATE,
    migrate_results_schema,
)
from gaugebook.schema import (
    REPORT_COLUMNS,
    SPECIMEN_RESULTS_SCHEMA,
    NON_TIMESTAMP_COLUMNS,
)
from gaugebook.streaming.changes import replicate
from tests.support.builders import (
    record,
    report,
    specimen,
    without,
)
from tests.support.compare import assert_same_rows
from tests.support.lab_data import base_name
from tests.support.plain_report import number

WIDTH = "Width (mm)"
HUMIDITY = "relative_humidity_pct"
NEW_COLUMNS = [*without(HUMIDITY), "RH", WIDTH]


def make_new_layout_record(
    sample: int, humidity: object, width: object
) -> dict[str, str]:
    return record(sample, **{"RH": humidity, WIDTH: width})


def migrated(data) -> list[dict]:
    new_header_by_column = {
        column: header for header, column in UPDATED_TEMPLATE.renamed_headers.items()
    }
    archived_reports = data.reports("processed/")
    rows = [row | {"width_mm": None} for row in data.results]
    for row in rows:
        if not (
            parsed_report := archived_reports.get(
                f"processed/{base_name(row['source_file'])}"
            )
        ):
            continue
        matching_records = [
            cells
            for cells, parsed_row in zip(
                parsed_report.with_role("specimen"),
                parsed_report.specimens(strict=False),
            )
            if all(parsed_row[name] == row[name] for name in NON_TIMESTAMP_COLUMNS)
        ]
        for column, header in (
            new_header_by_column | UPDATED_TEMPLATE.added_columns
        ).items():
            candidates = [
                cells for cells in matching_records if header in parsed_report.header
            ]
            if column in new_header_by_column:
                candidates = [
                    cells
                    for cells in candidates
                    if parsed_report.cell(cells, column) is None
                ]
            values = {
                number(cells[parsed_report.header.index(header)])
                for cells in candidates
            } - {None}
            if row[column] is None and len(values) == 1:
                row[column] = float(values.pop())
    return rows


def test_migrated_table_matches_reference_parser(spark, data):
    assert_same_rows(migrate_results_schema(spark, data.path), migrated(data))


def test_rejects_conflicting_template_changes():
    with pytest.raises(ValueError, match="new name"):
        TemplateChange({REPORT_COLUMNS[1]: "Modulus"})
    with pytest.raises(ValueError, match="already defines"):
        UPDATED_TEMPLATE.joined(TemplateChange({"width_mm": "Width (in)"}))
    with pytest.raises(ValueError, match="measurements"):
        ReportLayout(changes=TemplateChange(renamed_headers={"Remarks": "notes"}))
