"""Tests for restoring, curating and rolling back the results table, and for rejection reasons."""

import pytest

from gaugebook.audits.backlog import explain_rejected_reports, record_rejections
from gaugebook.layout import RIG_HEADERS
from gaugebook.plans import rollback
from gaugebook.plans.backfill import run_backfill
from gaugebook.plans.curation import curate_results
from gaugebook.plans.ingestion import Ingestion
from gaugebook.plans.restoration import restore_specimens
from gaugebook.schema import TEXT_COLUMNS, NON_TIMESTAMP_COLUMNS
from gaugebook.sinks.tables import ParquetTable, create_scratch_table
from gaugebook.sources import lab
from gaugebook.sources.bucket import Bucket
from tests.support.builders import (
    make_files_df,
    read_files,
    make_timestamp,
    list_file_names,
    write_files,
    record,
    report,
    make_results_df,
    specimen,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lab_data import base_name, group_by
from tests.support.settings import get_executed_plan


def find_missing_specimens(data) -> list[dict]:
    def make_specimen_key(name, row):
        return base_name(name), *(row[column] for column in NON_TIMESTAMP_COLUMNS)

    log_rows = sorted(
        data.rows("ingest_log"), key=lambda row: (row["logged_at"], row["log_id"])
    )
    processed_files = [
        row["source_file"] for row in log_rows if row["kind"] == "processed"
    ]
    source_by_base_name = {
        base_name(name): name for name in processed_files if name is not None
    }
    existing_keys = {make_specimen_key(row["source_file"], row) for row in data.results}
    rows_by_file = group_by(data.results, lambda row: row["source_file"])
    missing_rows = []
    for name, parsed_report in data.reports("processed/").items():
        source_file, archived_at = (
            source_by_base_name.get(base_name(name), name),
            data.objects[name]["updated_at"],
        )
        load_times = [row["processed_at"] for row in rows_by_file[source_file]]
        loaded_at = max(
            (time for time in load_times if time <= archived_at), default=archived_at
        )
        loaded_samples = {
            row["sample"]
            for row in rows_by_file[source_file]
            if row["processed_at"] == loaded_at
        }
        for row in parsed_report.specimens() or parsed_report.specimens(strict=False):
            if (
                row["sample"] not in loaded_samples
                and make_specimen_key(name, row) not in existing_keys
            ):
                missing_rows.append(
                    row | {"source_file": source_file, "processed_at": loaded_at}
                )
    return missing_rows


def test_restores_missing_specimens_idempotently(spark, data):
    table = create_scratch_table(
        spark, "restored", lab.table(spark, data.path, "specimen_results")
    )
    inputs = lab.read_archived_reports(spark, data.path), lab.ingest_log(
        spark, data.path
    )
    missing_rows = find_missing_specimens(data)
    assert_same_rows(restore_specimens(table, *inputs), missing_rows)
    assert restore_specimens(table, *inputs).isEmpty()
    assert_same_rows(table.read(), [*data.results, *missing_rows])


def test_curation_corrects_valid_rows_and_quarantines_invalid_rows_unchanged(spark):
    rows = [
        specimen(sample=n, pellet_id="P100", source_file=f"{n}.csv")
        for n in (1, 2, 3, 3)
    ]
    rows += [
        specimen(sample=4, pellet_id=" p10", test_direction="md\t", break_pct=None)
    ]
    rows += [
        specimen(sample=5, pellet_id="p10", relative_humidity_pct=480.0, break_pct=-1.0)
    ]
    tables = create_scratch_table(spark, "curated"), create_scratch_table(
        spark, "quarantine"
    )
    columns = (
        "sample",
        "pellet_id",
        "entered_pellet_id",
        "test_direction",
        "destination",
    )
    expected = [(n, "P100", "P100", "MD", "curated", "") for n in (1, 2, 3)]
    expected += [(4, "P100", " p10", "MD", "curated", "")]
    expected += [(5, "p10", "p10", "MD", "quarantine", "break_pct,humidity_pct")]
    for _ in range(2):
        published_df = curate_results(make_results_df(spark, rows), *tables)
        assert_same_rows(published_df.select(*columns, "broken_rules"), expected)
    assert [table.read().count() for table in tables] == [4, 1]


def test_curation_does_not_broadcast_corrections_of_unknown_size(spark, monkeypatch):
    def capture_plan_and_replace(df, **kwargs):
        plans.append(get_executed_plan(df))
        return ParquetTable.replace(curated_table, df, **kwargs)

    rows = [
        specimen(sample=n, pellet_id="P100", source_file=f"{n}.csv") for n in (1, 2, 3)
    ]
    rows.append(specimen(sample=4, pellet_id="P10"))
    rows += [specimen(sample=5, pellet_id=f"Q{number**9}") for number in range(500)]
    curated_table = create_scratch_table(spark, "curated")
    plans = []
    monkeypatch.setattr(curated_table, "replace", capture_plan_and_replace)
    published_df = curate_results(
        make_results_df(spark, rows),
        curated_table,
        create_scratch_table(spark, "quarantine"),
    )
    assert [row.pellet_id for row in published_df.where("sample < 5").collect()] == [
        "P100"
    ] * 4
    (plan,) = plans
    assert "Broadcast" not in plan


def test_interrupted_rollback_resumes_and_requeues_reports(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    loads = [
        ("inbox/a.csv", -1),
        ("inbox/a.csv", 0),
        ("inbox/x/b.csv", 1),
        ("inbox/y/b.csv", 1),
    ]
    loads += [(f"inbox/{name}.csv", 1) for name in ("taken", "gone", "edited")]
    table = ParquetTable(spark, str(tmp_path / "results"))
    root = tmp_path / "bucket"
    rows = [
        specimen(source_file=name, processed_at=make_timestamp(days=days))
        for name, days in loads
    ]
    table.append(make_results_df(spark, rows))
    names = [
        "processed/a.csv",
        "processed/b.csv",
        "processed/taken.csv",
        "inbox/taken.csv",
    ]
    files = dict.fromkeys(names, report(record())) | {
        "processed/edited.csv": report(record(2))
    }
    write_files(root, files)
    ingestion = Ingestion(spark, Bucket(str(root)), table, str(tmp_path / "journal"))

    monkeypatch.setattr(rollback, "archive_files", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        rollback.roll_back(ingestion, make_timestamp())
    assert read_files(root) == files and table.read().count() == len(rows) - 2
    monkeypatch.undo()

    skip_reasons = {
        "x/b": "no_archive",
        "taken": "name_taken",
        "gone": "no_archive",
        "edited": "differs",
    }
    expected = [
        (f"inbox/{name}.csv", action, 0, 1) for name, action in skip_reasons.items()
    ]
    assert_same_rows(rollback.roll_back(ingestion, make_timestamp()), expected)
    first_run_df = rollback.read_rollback_history(ingestion).where(
        "action IN ('requeued', 'overwritten')"
    )
    assert_same_rows(
        first_run_df.select("source_file", "rows_removed", "moved_to"),
        [(name, 1, name) for name in ("inbox/a.csv", "inbox/y/b.csv")]
        + [(loads[2][0], 0, None)],
    )
    assert run_backfill(ingestion).collect() == [(3, 3, 0, 3, len(rows) + 1)]


@pytest.fixture
def loaded_report(spark, tmp_path) -> Ingestion:
    """Return an Ingestion with a single-row report already loaded and archived."""
    table = ParquetTable(spark, str(tmp_path / "results"))
    root = tmp_path / "bucket"
    table.append(make_results_df(spark, [specimen()]))
    write_files(root, {"processed/a.csv": report(record())})
    return Ingestion(spark, Bucket(str(root)), table, str(tmp_path / "journal"))


def test_next_rollback_retries_failed_move(loaded_report, tmp_path):
    def collect_moves():
        history_df = rollback.read_rollback_history(loaded_report)
        return history_df.selectExpr("moved_to", "move_error IS NOT NULL").collect()

    root = tmp_path / "bucket"
    write_files(root, {"inbox": b"in the way"})
    rollback.roll_back(loaded_report, make_timestamp())
    assert collect_moves() == [(None, True)] and loaded_report.results.read().isEmpty()

    (root / "inbox").rename(root / "aside")
    assert rollback.roll_back(loaded_report, make_timestamp()).isEmpty()
    assert list_file_names(root) == {"inbox/a.csv", "aside"}
    assert collect_moves() == [("inbox/a.csv", False)]


def test_backfill_after_interrupted_rollback_does_not_duplicate_rows(
    loaded_report, monkeypatch
):
    original_archive_files = rollback.archive_files

    def move_then_interrupt(*args, **kwargs):
        original_archive_files(*args, **kwargs).collect()
        raise KeyboardInterrupt

    monkeypatch.setattr(rollback, "archive_files", move_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        rollback.roll_back(loaded_report, make_timestamp())
    monkeypatch.undo()
    assert run_backfill(loaded_report).collect() == [(1, 1, 0, 1, 1)]

    rollback.roll_back(loaded_report, make_timestamp())
    assert run_backfill(loaded_report).collect() == [(1, 1, 0, 1, 1)]
    moves_df = rollback.read_rollback_history(loaded_report).select(
        "rows_removed", "moved_to"
    )
    assert_same_rows(moves_df, [(1, "inbox/a.csv")] * 2)


def test_rejections_list_found_and_missing_headers(spark, data):
    required_headers = [RIG_HEADERS[name] for name in ("sample", *TEXT_COLUMNS)]
    expected = []
    for name, parsed_report in data.reports().items():
        missing_headers = [
            header for header in required_headers if header not in parsed_report.header
        ]
        headers = (
            (None, None)
            if parsed_report.syntax_error
            else map("|".join, (parsed_report.header, missing_headers))
        )
        expected += (
            [(name, parsed_report.error(), *headers, True)]
            if parsed_report.error()
            else []
        )
    rejections_df = explain_rejected_reports(spark, data.path)
    assert_same_rows(
        rejections_df.selectExpr(*rejections_df.columns[:4], "error_detail != ''"),
        expected,
    )


def test_rejections_identify_first_invalid_record(spark):
    # These reports are intentionally malformed.
    valid_report = report(record(1), record(2), record(3))
    cases = {
        "fraction": (report(record(1), {}, record(" 2.5"), record(3.5)), 3, " 2.5"),
        "time": (report({}, record("void", timestamp_start="soon")), 2, "soon"),
        "wide": (
            valid_report.replace(b"\n2,", b"\n2,,").replace(b"\n3,", b'\n"3,'),
            2,
            None,
        ),
        "open quote": (valid_report.replace(b"\n3,", b'\n\n"3,'), 3, None),
        "open header": (valid_report.replace(b"\nSample", b'\n"Sample'), 0, None),
        "no header": (b"title\n\n\n", None, None),
    }
    files_df = make_files_df(
        spark, {name: case[0] for name, case in cases.items()} | {"good": valid_report}
    )
    rows = collect_rows(
        record_rejections(files_df, create_scratch_table(spark, "rejected"))
    )
    actual = {row["source_file"]: (row["row_no"], row["bad_cell"]) for row in rows}
    assert actual == {name: case[1:] for name, case in cases.items()}
    assert all(
        f"Record {row['row_no']}" in row["error_detail"]
        for row in rows
        if row["row_no"]
    )
