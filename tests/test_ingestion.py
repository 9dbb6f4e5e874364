"""Tests for the ingestion jobs on a real file system, including crashes and I/O failures."""

import logging
import time
from pathlib import Path

import pytest

from gaugebook.folders import Folder
from gaugebook.layout import DateMode, Zones
from gaugebook.lease import LeaseError
from gaugebook.plans import ingestion as journal
from gaugebook.plans.backfill import (
    archive_without_loading,
    read_backfill_history,
    run_backfill,
)
from gaugebook.plans.ingestion import Ingestion
from gaugebook.plans.recovery import resume_interrupted, retry_quarantined, sweep_missed
from gaugebook.schema import ARRIVAL_EVENTS_SCHEMA, SPECIMEN_RESULTS_SCHEMA
from gaugebook.sinks.tables import CatalogTable
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.inbox_stream import stream_reports
from gaugebook.sources.reports import scan_reports
from gaugebook.streaming.runner import start
from tests.support.builders import (
    make_arrow_table,
    read_files,
    make_timestamp,
    list_file_names,
    write_files,
    record,
    report,
    make_results_df,
    specimen,
)
from tests.support.compare import assert_same_rows
from tests.support.flaky_bucket import (
    OverwriteOnReadBucket,
    CountingBucket,
    FlakyBucket,
)
from tests.support.jobs import SimulatedCrash, collect_loaded_samples, inject_crash

TWO_ROW_REPORT = report(record(1), record(1))
ISO_DATE_REPORT = report(record(5, timestamp_start="2025-04-03"))
EDGE_CASE_FILE_NAMES = [
    "_a.csv",
    ".b.csv",
    "_c/.d/e.CSV",
    "f g+h%20#[1]*.csv",
    "1/2/3/4/5/é.csv",
    "i:j.csv",
]


def append_one_row(append, specimens, table, retry_of):
    append(specimens.limit(1), table)


def move_one_file(archive, routes, *arguments):
    archive(routes.where("source_file = 'inbox/a.csv'"), *arguments).collect()


def test_backfill_drains_inbox(spark, ingestion, root, tmp_path):
    ignored_files = dict.fromkeys(
        ["inbox/a.txt", "Inbox/a.csv", "inbox-old/a.csv", "failed/z.csv"], b"x"
    )
    valid_files = {f"inbox/{name}": TWO_ROW_REPORT for name in EDGE_CASE_FILE_NAMES} | {
        "inbox/iso.csv": ISO_DATE_REPORT
    }
    write_files(root, ignored_files | valid_files | {"inbox/x/empty.csv": b""})
    ingestion.results.append(
        make_results_df(spark, [specimen(source_file="inbox/iso.csv")])
    )

    assert run_backfill(ingestion, DateMode.INFERRED).collect() == [(8, 7, 1, 13, 14)]
    archived_files = {
        f"processed/{Path(name).name}": content for name, content in valid_files.items()
    }
    assert read_files(root) == ignored_files | archived_files | {
        "failed/empty.csv": b""
    }
    assert {name for name, _ in collect_loaded_samples(ingestion)} == set(valid_files)
    assert (
        spark.read.parquet(str(tmp_path / "results")).schema == SPECIMEN_RESULTS_SCHEMA
    )
    failures_df = (
        ingestion.outcomes()
        .where("status = 'failed'")
        .select("error_code", "stored_as")
    )
    assert failures_df.collect() == [("TOO_SHORT", "failed/empty.csv")]

    assert run_backfill(ingestion).collect() == [(0, 0, 0, 0, 14)]
    runs = read_backfill_history(ingestion).orderBy("finished_at").collect()
    assert [run.found_files for run in runs] == [8, 0]


def test_scan_supports_zones_nested_under_non_directory_watch_prefix(spark, root):
    names = ["lab/rig1/a.csv", "lab/rig.csv", "lab/other/b.csv", "lab/rig1/done/c.csv"]
    write_files(root, dict.fromkeys(names, b"x"))
    bucket = Bucket(f"file://{root}", Zones("lab/rig", "lab/rig1/done/", "bad/"))
    reports_df = scan_reports(spark, bucket).select("source_file", "content")
    assert_same_rows(reports_df, [(name, b"x") for name in names[:2]])


def test_backfill_uses_stale_inventory_instead_of_listing(spark, ingestion, root):
    write_files(
        root,
        dict.fromkeys(
            ["inbox/a.csv", "inbox/newer.csv", "inbox/a.txt"], TWO_ROW_REPORT
        ),
    )
    names = ["inbox/a.csv", "inbox/a.csv", "inbox/gone.csv", "inbox/a.txt"]
    inventory_df = spark.createDataFrame([(name,) for name in names], "name string")
    assert run_backfill(ingestion, inventory=inventory_df).collect() == [
        (1, 1, 0, 2, 2)
    ]
    assert list_file_names(root) == {
        "processed/a.csv",
        "inbox/newer.csv",
        "inbox/a.txt",
    }


def test_backfill_tolerates_unreadable_remote_objects_and_task_failures(
    ingestion, root
):
    large_report = report(record(notes="x" * 3_000_000))
    files = {
        f"inbox/{n % 7}/{n}.csv": large_report if n < 6 else report(record(n))
        for n in range(300)
    }
    write_files(root, files | {"inbox/locked.csv": TWO_ROW_REPORT})
    ingestion.bucket = FlakyBucket(str(root))

    assert run_backfill(ingestion).collect() == [(301, 300, 1, 300, 300)]
    archived_files = {
        f"processed/{Path(name).name}": content for name, content in files.items()
    }
    assert read_files(root) == archived_files | {"failed/locked.csv": TWO_ROW_REPORT}
    failures_df = ingestion.outcomes().where(
        "error_code IS NOT NULL OR moved_to IS NULL"
    )
    assert failures_df.select("error_code", "read_error").collect() == [
        ("READ_FAILED", "locked")
    ]


def test_archiving_does_not_overwrite_files_or_load_rows(ingestion, root):
    names = [
        "inbox/x/a.csv",
        "inbox/y/a.csv",
        "inbox/b.csv",
        "inbox/c.csv",
        "processed/b.csv",
    ]
    files = {name: report(record(notes=name)) for name in names} | {
        "inbox/z/a.csv": b""
    }
    write_files(root, files)

    rows = archive_without_loading(ingestion).collect()
    assert {row.source_file: (row.destination, row.clash) for row in rows} == {
        "inbox/x/a.csv": ("processed/a.csv", True),
        "inbox/y/a.csv": ("processed/a.csv", True),
        "inbox/z/a.csv": ("failed/a.csv", False),
        "inbox/b.csv": ("processed/b.csv", True),
        "inbox/c.csv": ("processed/c.csv", False),
    }
    moved_files = {row.stored_as: files[row.source_file] for row in rows}
    assert read_files(root) == moved_files | {
        "processed/b.csv": files["processed/b.csv"]
    }
    assert len(read_files(root)) == len(files)
    assert collect_loaded_samples(ingestion) == []


@pytest.mark.parametrize(
    "stop",
    [
        ("append_results",),
        ("append_results", append_one_row),
        ("resolve_clashes",),
        ("archive_files", move_one_file),
    ],
    ids=["before loading", "while loading", "after loading", "while moving"],
)
def test_interrupted_backfill_does_not_lose_or_duplicate_rows(
    ingestion, root, monkeypatch, stop
):
    write_files(
        root,
        {
            "inbox/a.csv": TWO_ROW_REPORT,
            "inbox/b.csv": TWO_ROW_REPORT,
            "inbox/c.csv": b"",
        },
    )
    inject_crash(monkeypatch, *stop)
    with pytest.raises(SimulatedCrash):
        run_backfill(ingestion)
    assert "inbox/b.csv" in read_files(root)
    monkeypatch.undo()

    assert run_backfill(ingestion).collect() == [(3, 2, 1, 4, 4)]
    assert (
        collect_loaded_samples(ingestion)
        == [("inbox/a.csv", 1)] * 2 + [("inbox/b.csv", 1)] * 2
    )
    assert list_file_names(root) == {
        "processed/a.csv",
        "processed/b.csv",
        "failed/c.csv",
    }


def test_failed_move_is_recorded_and_retried_without_reloading(ingestion, root):
    write_files(
        root,
        {"inbox/a.csv": TWO_ROW_REPORT, "inbox/b.csv": b"", "processed": b"in the way"},
    )
    assert run_backfill(ingestion).collect() == [(2, 1, 1, 2, 2)]
    failed_moves_df = ingestion.outcomes().where("move_error IS NOT NULL")
    assert failed_moves_df.select("source_file", "status", "moved_to").collect() == [
        ("inbox/a.csv", "processed", None)
    ]
    assert run_backfill(ingestion).collect() == [(0, 0, 0, 0, 2)]

    (root / "processed").rename(root / "aside")
    ingestion.recover()
    assert list_file_names(root) == {"processed/a.csv", "failed/b.csv", "aside"}
    assert ingestion.recover() == []


def test_file_overwritten_between_read_and_move_is_loaded_before_archiving(
    ingestion, root, monkeypatch
):
    write_files(root, {"inbox/a.csv": TWO_ROW_REPORT})
    inject_crash(monkeypatch, "archive_files")
    with pytest.raises(SimulatedCrash):
        run_backfill(ingestion)
    monkeypatch.undo()

    write_files(root, {"inbox/a.csv": report(record(7))})
    run_backfill(ingestion)
    assert [sample for _, sample in collect_loaded_samples(ingestion)] == [1, 1, 7]
    assert read_files(root) == {"processed/a.csv": report(record(7))}


def test_backfill_into_catalog_table_recovers_from_crash(
    spark, ingestion, root, tmp_path, monkeypatch
):
    spark.sql(f"CREATE DATABASE tensile LOCATION '{tmp_path / 'warehouse'}'")
    ingestion.results = CatalogTable(spark, "tensile.results", provider="orc")
    write_files(root, {"inbox/a.csv": TWO_ROW_REPORT})
    inject_crash(monkeypatch, "append_results", append_one_row)
    with pytest.raises(SimulatedCrash):
        run_backfill(ingestion)
    monkeypatch.undo()
    assert run_backfill(ingestion).collect() == [(1, 1, 0, 2, 2)]


def test_resume_moves_files_loaded_since_upload_without_reloading(
    spark, ingestion, root
):
    files = {
        "inbox/stored.csv": b"",
        "inbox/again.csv": TWO_ROW_REPORT,
        "inbox/bad.csv": ISO_DATE_REPORT,
    }
    write_files(root, files, updated_at=make_timestamp(hours=1))
    existing_rows = [
        specimen(source_file="inbox/stored.csv", processed_at=make_timestamp(hours=1)),
        specimen(
            source_file="inbox/again.csv", processed_at=make_timestamp(minutes=59)
        ),
    ]
    ingestion.results.append(make_results_df(spark, existing_rows))
    assert_same_rows(
        resume_interrupted(ingestion),
        [
            ("inbox/stored.csv", "move_only", 0, 1, "processed/stored.csv"),
            ("inbox/again.csv", "load", 2, 3, "processed/again.csv"),
            ("inbox/bad.csv", "quarantine", 0, 0, "failed/bad.csv"),
        ],
    )
    assert not any(name.startswith("inbox/") for name in read_files(root))


def test_quarantine_retry_appends_only_missing_rows(spark, ingestion, root):
    partially_loaded_report = report(
        record(1, break_pct=""), record("void"), record(2), record(2)
    )
    write_files(
        root,
        {"failed/a.csv": partially_loaded_report, "failed/x/b.csv": ISO_DATE_REPORT},
    )
    existing_rows = [
        specimen(source_file="inbox/rig/a.csv", break_pct=None, timestamp_start=None),
        specimen(source_file="inbox/other.csv", sample=2),
    ]
    ingestion.results.append(make_results_df(spark, existing_rows))
    assert_same_rows(
        retry_quarantined(ingestion),
        [
            ("failed/a.csv", None, 3, 2, "processed/a.csv"),
            ("failed/x/b.csv", "BAD_TIMESTAMP", 0, 0, "failed/x/b.csv"),
        ],
    )
    assert list_file_names(root) == {"processed/a.csv", "failed/x/b.csv"}

    write_files(root, {"failed/a.csv": partially_loaded_report})
    inventory_df = spark.createDataFrame(
        [("failed/a.csv",), ("processed/a.csv",)], "name string"
    )
    assert retry_quarantined(ingestion, inventory_df).count() == 1
    assert [row for row in collect_loaded_samples(ingestion) if "failed" in row[0]] == [
        ("failed/a.csv", 2)
    ] * 2


def test_sweep_loads_only_reports_without_current_arrival_event(spark, ingestion, root):
    names = [f"inbox/{name}.csv" for name in ("announced", "stale", "elsewhere")]
    write_files(
        root, dict.fromkeys(names, TWO_ROW_REPORT), updated_at=make_timestamp(hours=1)
    )
    events = [
        {"bucket": bucket, "name": name, "event_time": make_timestamp(hours=hours)}
        for name, bucket, hours in zip(names, ("lab", "lab", "other"), (1, 0, 2))
    ]
    assert_same_rows(
        sweep_missed(
            ingestion, spark.createDataFrame(make_arrow_table("arrival_events", events))
        ),
        [
            ("inbox/stale.csv", make_timestamp(), None, 2, "processed/stale.csv"),
            ("inbox/elsewhere.csv", None, None, 2, "processed/elsewhere.csv"),
        ],
    )
    assert "inbox/announced.csv" in read_files(root)
    assert len(collect_loaded_samples(ingestion)) == 4


def test_sweep_cannot_take_over_in_progress_batch(spark, ingestion, root, monkeypatch):
    concurrent_ingestion = Ingestion(
        spark, ingestion.bucket, ingestion.results, ingestion.journal.path
    )
    empty_events_df = spark.createDataFrame([], ARRIVAL_EVENTS_SCHEMA)
    append = journal.append_results

    def append_with_concurrent_sweep(*arguments):
        monkeypatch.undo()
        with pytest.raises(LeaseError):
            sweep_missed(concurrent_ingestion, empty_events_df)
        return append(*arguments)

    write_files(root, {"inbox/a.csv": report(record(1))})
    monkeypatch.setattr(journal, "append_results", append_with_concurrent_sweep)
    assert run_backfill(ingestion).collect() == [(1, 1, 0, 1, 1)]
    assert sweep_missed(concurrent_ingestion, empty_events_df).isEmpty()
    assert collect_loaded_samples(ingestion) == [("inbox/a.csv", 1)]


def test_file_overwritten_between_listing_and_read_is_loaded_once(ingestion, root):
    write_files(
        root,
        {
            "inbox/a.csv": TWO_ROW_REPORT,
            "inbox/a.csv.next": report(record(70), record(8)),
        },
    )
    ingestion.bucket = OverwriteOnReadBucket(str(root))
    assert [run_backfill(ingestion).first().found_files for _ in range(2)] == [0, 1]
    assert collect_loaded_samples(ingestion) == [
        ("inbox/a.csv", 8),
        ("inbox/a.csv", 70),
    ]


def test_backfill_runs_in_logged_batches_with_seven_requests_per_file(
    ingestion, root, caplog
):
    write_files(root, {f"inbox/{n}.csv": report(record(n or 0.5)) for n in range(8)})
    ingestion.bucket, ingestion.files_per_batch = CountingBucket(str(root)), 4
    with caplog.at_level(logging.INFO, "gaugebook"):
        assert run_backfill(ingestion).collect() == [(8, 7, 1, 7, 7)]
    assert len((root / "requests").read_text().split()) == 7 * 8
    assert ingestion.batch_counts().select("processed_at").distinct().count() == 2

    error_detail = 'Record 1: sample "0.5" is no whole number.'
    assert ingestion.outcomes().select("error_detail").dropna().collect() == [
        (error_detail,)
    ]
    assert f"lab/inbox/0.csv with BAD_SAMPLE: {error_detail}" in caplog.text
    assert "bucket lab, BAD_SAMPLE: 1 files, 0 rows" in caplog.text


@pytest.mark.parametrize("by_inventory", [False, True])
def test_report_stream_emits_each_upload_exactly_once(
    spark, root, tmp_path, by_inventory
):
    def upload_and_stream(run_number, files):
        write_files(root, files)
        write_files(
            tmp_path / "names",
            {f"{run_number}.csv": "\n".join(list_file_names(root)).encode()},
        )
        inventory_df = spark.readStream.csv(str(tmp_path / "names"), "name string")
        reports_df = stream_reports(
            spark, Bucket(str(root)), inventory_df if by_inventory else None
        )
        writer = reports_df.writeStream.format("parquet").option(
            "path", str(tmp_path / "seen")
        )
        start(
            writer, Folder(spark, str(tmp_path / "checkpoint")), None
        ).awaitTermination()
        return spark.read.parquet(str(tmp_path / "seen")).select(
            "source_file", "content"
        )

    initial_files = {"inbox/a.csv": b"1", "inbox/x/_b.csv": b"2", "inbox/.c.csv": b""}
    assert_same_rows(upload_and_stream(1, initial_files), initial_files.items())
    assert_same_rows(upload_and_stream(2, {}), initial_files.items())
    updated_files = {"inbox/a.csv": b"11"}
    assert_same_rows(
        upload_and_stream(3, updated_files),
        [*initial_files.items(), *updated_files.items()],
    )
