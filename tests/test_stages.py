"""Tests for the output of each ingestion stage, checked against the Python reference parser."""

import json

import pytest

from gaugebook.plans import stages
from gaugebook.schema import MEASUREMENT_COLUMNS, REPORT_COLUMNS, TEXT_COLUMNS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lab_data import base_name
from tests.support.plain_report import strip_whitespace


def emptied(record):
    return [cell if strip_whitespace(cell) else "" for cell in record]


def unpadded(record):
    return unpadded(record[:-1]) if record and not record[-1] else record


def specimens(data, strict=True):
    """Yield each specimen's report, raw record and typed row, with file name and record number."""
    for name, reference in data.reports().items():
        roles = [role for role in reference.roles if role in ("specimen", "no_sample")]
        record_numbers = [
            record_no for record_no, role in enumerate(roles, 1) if role == "specimen"
        ]
        for record_no, row in zip(record_numbers, reference.specimens(strict)):
            yield reference, reference.body[record_no - 1], {
                "source_file": name,
                "record_no": record_no,
            } | row


def test_decodes_reports_and_strips_title(spark, odd_data):
    decoded_texts = dict(stages.decode_reports(spark, odd_data.path).collect())
    assert decoded_texts.keys() == odd_data.reports().keys()
    for name, text, line_count in stages.strip_title(spark, odd_data.path).collect():
        content = odd_data.objects[name]["content"]
        if content is None:
            assert (decoded_texts[name], text, line_count) == (None, None, None)
        else:
            assert decoded_texts[name] == content.decode("utf-8", "replace")
            assert line_count == len(decoded_texts[name].splitlines())
            assert text.splitlines() == decoded_texts[name].splitlines()[1:]


def test_parses_reports_and_locates_footer(spark, odd_data):
    reports = odd_data.reports()
    for name, is_malformed, header, records in stages.parse_reports(
        spark, odd_data.path
    ).collect():
        reference = reports[name]
        if reference.syntax_error in (None, "MALFORMED_CSV"):
            assert is_malformed == bool(reference.syntax_error)
            assert json.loads(header or "[]") == reference.header
            assert [*map(unpadded, json.loads(records or "[]"))] == [
                *map(unpadded, reference.records)
            ]
    assert_same_rows(
        stages.locate_footer(spark, odd_data.path),
        [
            (
                name,
                len(reference.records),
                reference.roles.index("footer") + 1 if has_footer else 0,
            )
            for name, reference in reports.items()
            for has_footer in ["footer" in reference.roles]
            if not reference.syntax_error
        ],
    )


@pytest.mark.parametrize(
    "stage, clean",
    [
        (stages.cut_footer, list),
        (stages.normalize_blanks, lambda body: map(emptied, body)),
        (stages.drop_blank_rows, lambda body: filter(any, map(emptied, body))),
    ],
)
def test_cleaning_stages_match_reference_parser(spark, odd_data, stage, clean):
    expected = {}
    for name, reference in odd_data.reports().items():
        body = reference.records[
            : reference.roles.index("footer") if "footer" in reference.roles else None
        ]
        expected |= {
            (name, record_no): unpadded(cells)
            for record_no, cells in enumerate(clean(body), 1)
        }
    rows = stage(spark, odd_data.path).collect()
    assert {
        (name, record_no): unpadded(json.loads(cells))
        for name, record_no, cells in rows
    } == expected


@pytest.mark.parametrize(
    "stage, column, strict",
    [
        (stages.coerce_sample, "sample", True),
        (stages.parse_timestamps_strict, "timestamp_start", True),
        (stages.parse_timestamps_inferred, "timestamp_start", False),
    ],
)
def test_coercion_stages_return_raw_and_parsed_values(
    spark, odd_data, stage, column, strict
):
    rows = collect_rows(stage(spark, odd_data.path))
    actual = {
        (row["source_file"], row["record_no"]): (row["cell"], row[column])
        for row in rows
    }
    for reference, record, row in specimens(odd_data, strict):
        cell = reference.cell(emptied(record), column)
        assert actual[row["source_file"], row["record_no"]] == (cell, row[column])


def test_maps_cells_to_columns(spark, odd_data):
    columns = MEASUREMENT_COLUMNS + TEXT_COLUMNS
    expected = [
        (
            row["source_file"],
            row["record_no"],
            *(reference.cell(cells, c) or "" for c in columns),
        )
        for reference, record, row in specimens(odd_data)
        for cells in [emptied(record)]
    ]
    assert_same_rows(stages.map_columns(spark, odd_data.path).fillna(""), expected)


@pytest.mark.parametrize(
    "stage, columns",
    [
        (stages.drop_invalid_samples, ("source_file", "record_no", "sample")),
        (stages.add_lineage, ("source_file", "record_no", "sample")),
        (
            stages.coerce_measurements,
            ("source_file", "record_no", *MEASUREMENT_COLUMNS),
        ),
        (stages.keep_text_fields, ("source_file", "record_no", *TEXT_COLUMNS)),
        (stages.to_results_schema, (*REPORT_COLUMNS, "source_file")),
        (stages.append_results, (*REPORT_COLUMNS, "source_file")),
    ],
)
def test_typed_rows_match_reference_parser(spark, odd_data, stage, columns):
    expected = [
        {column: row[column] for column in columns} for _, _, row in specimens(odd_data)
    ]
    assert_same_rows(stage(spark, odd_data.path).drop("processed_at"), expected)


def test_file_routing_and_run_summary_match_reference_parser(spark, data):
    expected = []
    for name, reference in data.reports().items():
        status = "failed" if reference.error() else "processed"
        row_count = len(reference.specimens())
        expected.append(
            (name, status, reference.error(), row_count, f"{status}/{base_name(name)}")
        )
    assert_same_rows(stages.route_files(spark, data.path), expected)

    failed_count = sum(row[1] == "failed" for row in expected)
    totals = (
        len(expected),
        len(expected) - failed_count,
        failed_count,
        sum(row[3] for row in expected),
    )
    assert_same_rows(stages.run_summary(spark, data.path), [totals])
