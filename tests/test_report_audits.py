"""Test the report file audits against the pure-Python reference parser."""

import math
import re
import statistics

from gaugebook.audits import backlog, dates, headers, reconciliation, records
from gaugebook.layout import RIG_HEADERS
from gaugebook.schema import (
    MEASUREMENT_COLUMNS,
    PROPERTY_COLUMNS,
    TEXT_COLUMNS,
    NON_TIMESTAMP_COLUMNS,
)
from tests.support.compare import assert_same_rows
from tests.support.lab_data import base_name, group_by
from tests.support.plain_report import (
    TIMESTAMP_FORMATS,
    detect_timestamp_format,
    number,
    strip_whitespace,
)


def test_validation(spark, data):
    expected = [
        (name, report.error(), report.error(strict=False))
        for name, report in data.reports().items()
    ]
    assert_same_rows(backlog.validate_reports(spark, data.path), expected)


def test_encoding(spark, data):
    expected = []
    for name in data.reports():
        if (content := data.objects[name]["content"]) is None:
            continue
        text = content.decode("utf-8", "replace")
        bom_encodings = {
            b"\xef\xbb\xbf": "utf8",
            b"\xff\xfe": "utf16",
            b"\xfe\xff": "utf16",
        }
        bom = bom_encodings.get(content[:3]) or bom_encodings.get(content[:2], "none")
        newlines = b"|".join(set(re.findall(b"\r\n|\r|\n", content)))
        line_ending = {b"": "none", b"\r\n": "crlf", b"\n": "lf", b"\r": "cr"}.get(
            newlines, "mixed"
        )
        replacement_count = text.count("\N{REPLACEMENT CHARACTER}")
        expected.append(
            (
                name,
                bom,
                text.encode() == content,
                replacement_count,
                len(text.splitlines()),
                line_ending,
            )
        )
    assert_same_rows(backlog.audit_report_encoding(spark, data.path), expected)


def test_raw_cells(spark, data):
    expected = [
        (name, row_no, column_no, header, cell)
        for name, report in data.reports().items()
        for row_no, record in enumerate(report.records, 1)
        for column_no, (header, cell) in enumerate(zip(report.header, record), 1)
    ]
    assert_same_rows(records.parse_report_cells(spark, data.path), expected)


def test_row_classification(spark, data):
    expected = [
        (name, row_no, report.cell(record, "sample"), role)
        for name, report in data.reports().items()
        for row_no, (record, role) in enumerate(zip(report.records, report.roles), 1)
    ]
    assert_same_rows(records.classify_report_rows(spark, data.path), expected)


def test_coercion_losses(spark, data):
    losses = [
        (column, cell, name)
        for name, report in data.reports().items()
        if not report.error()
        for record in report.with_role("specimen")
        for column in MEASUREMENT_COLUMNS
        if strip_whitespace(cell := report.cell(record, column) or "")
        and number(cell) is None
    ]
    expected = [
        (*key, len(group), len(set(group)), min(group)[2])
        for key, group in group_by(losses, lambda loss: loss[:2]).items()
    ]
    assert_same_rows(records.coercion_losses(spark, data.path), expected)


def test_footer_statistics(spark, data):
    agg_funcs = {
        "mean": statistics.fmean,
        "sd": statistics.stdev,
        "min": min,
        "max": max,
    }
    expected = []
    for name, report in data.reports().items():
        rows, footer = report.specimens(), {}
        for record in report.with_role("footer"):
            footer.setdefault(
                strip_whitespace(report.cell(record, "sample")).lower(), record
            )
        for column in PROPERTY_COLUMNS:
            values = [
                x for row in rows if (x := row[column]) is not None and math.isfinite(x)
            ]
            for label, record in footer.items():
                reported = number(report.cell(record, column))
                if (
                    reported is None
                    or not reported.is_finite()
                    or len(values) <= (label == "sd")
                ):
                    continue
                computed = agg_funcs[label](values)
                if abs(float(reported) - computed) > 0.006:
                    expected.append(
                        (name, column, label, float(reported), computed, len(values))
                    )
    assert_same_rows(records.verify_footer_statistics(spark, data.path), expected)


def test_header_issues(spark, data):
    normalized_headers = {
        "".join(header.lower().split()): column
        for column, header in RIG_HEADERS.items()
    }
    expected = []
    for name, report in data.reports().items():
        if report.syntax_error:
            continue
        for column, header in RIG_HEADERS.items():
            requirement = (
                "required" if column in ("sample", *TEXT_COLUMNS) else "optional"
            )
            if (count := report.header.count(header)) != 1:
                expected.append(
                    (
                        name,
                        header,
                        "repeated" if count else f"missing_{requirement}",
                        column,
                    )
                )
        for header in set(report.header) - set(RIG_HEADERS.values()):
            expected.append(
                (
                    name,
                    header,
                    "unknown",
                    normalized_headers.get("".join(header.lower().split())),
                )
            )
    assert_same_rows(headers.map_report_headers(spark, data.path), expected)


def test_header_drift(spark, data):
    reports = data.reports("inbox/", "processed/", "failed/")
    parseable_files = [
        name for name, report in reports.items() if not report.syntax_error
    ]
    expected = []
    for header, names in group_by(
        parseable_files, lambda name: tuple(reports[name].header)
    ).items():
        known_count = len(set(header) & set(RIG_HEADERS.values()))
        update_times = [data.objects[name]["updated_at"] for name in names]
        layout = (min(names), "|".join(header), len(header), known_count)
        expected.append((*layout, len(names), min(update_times), max(update_times)))
    assert_same_rows(headers.header_drift(spark, data.path), expected)


def test_date_format_inference(spark, data):
    expected = []
    for name, report in data.reports().items():
        if report.error(strict=False):
            continue
        first_timestamp = next(iter(report.times), None)
        if fmt := detect_timestamp_format(first_timestamp):
            parsed_values = {
                candidate.read(first_timestamp) for candidate in TIMESTAMP_FORMATS
            } - {None}
            expected.append(
                (
                    name,
                    first_timestamp,
                    fmt.order,
                    fmt.time_fields,
                    len(parsed_values) > 1,
                )
            )
        else:
            expected.append(
                (
                    name,
                    first_timestamp,
                    "unknown" if first_timestamp else "none",
                    None,
                    False,
                )
            )
    assert_same_rows(dates.infer_report_date_forms(spark, data.path), expected)


def test_date_mode_disagreements(spark, data):
    expected = []
    for name, report in data.reports().items():
        timestamps = (
            [row["timestamp_start"] for row in report.specimens(mode)]
            for mode in (True, False)
        )
        pairs = list(zip(*timestamps))
        match_count = sum(strict == inferred for strict, inferred in pairs)
        day_diffs = [abs(a - b).days for a, b in pairs if a and b and a != b]
        if match_count < len(pairs):
            unparsed_count = len(pairs) - match_count - len(day_diffs)
            expected.append(
                (
                    name,
                    len(pairs),
                    match_count,
                    len(day_diffs),
                    unparsed_count,
                    max(day_diffs, default=None),
                )
            )
    assert_same_rows(dates.date_mode_disagreements(spark, data.path), expected)


def test_archive_reconciliation(spark, data):
    by_basename = group_by(data.results, lambda row: base_name(row["source_file"]))
    expected = []
    for name, report in data.reports("processed/").items():
        loads = [
            (row["processed_at"], row["source_file"])
            for row in by_basename[base_name(name)]
        ]
        load_times = [time for time, _ in loads]
        source_count = len(report.specimens(strict=False))
        target_count = load_times.count(max(load_times, default=0))
        status = (
            "match"
            if target_count == source_count
            else "short" if target_count < source_count else "over"
        )
        expected.append(
            (
                name,
                source_count,
                len(set(loads)),
                target_count,
                status if loads else "missing",
            )
        )
    assert_same_rows(
        reconciliation.reconcile_archive_with_results(spark, data.path), expected
    )


def test_backlog_by_rig(spark, data):
    reports, expected = data.reports(), []
    for folder, names in group_by(
        reports, lambda name: "".join(name.split("/")[:-1][1:2])
    ).items():
        total_bytes = sum(len(data.objects[name]["content"] or b"") for name in names)
        specimen_count = sum(len(reports[name].specimens()) for name in names)
        oldest_update = min(data.objects[name]["updated_at"] for name in names)
        errors = sorted(filter(None, (reports[name].error() for name in names)))
        top_error = max(errors, key=errors.count, default=None)
        expected.append(
            (
                folder,
                len(names),
                total_bytes,
                specimen_count,
                oldest_update,
                len(errors),
                top_error,
            )
        )
    assert_same_rows(backlog.backlog_by_rig(spark, data.path), expected)


def test_amendments(spark, data):
    def group_by_sample(rows):
        values = {
            tuple(row[column] for column in NON_TIMESTAMP_COLUMNS) for row in rows
        }
        return {
            sample: set(group)
            for sample, group in group_by(values, lambda v: v[0]).items()
        }

    by_file = group_by(data.results, lambda row: row["source_file"])
    expected = []
    for name, report in data.reports().items():
        loads = group_by(by_file[name], lambda row: row["processed_at"])
        if loads and not report.error():
            old, new = group_by_sample(loads[max(loads)]), group_by_sample(
                report.specimens()
            )
            matches = [old[sample] == new[sample] for sample in old.keys() & new.keys()]
            added_and_removed = (len(new) - len(matches), len(old) - len(matches))
            expected.append(
                (name, matches.count(True), matches.count(False), *added_and_removed)
            )
    assert_same_rows(reconciliation.preview_amendments(spark, data.path), expected)
