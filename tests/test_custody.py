"""Tests for reconciling the archive with the journal after job runs and manual changes."""

from dataclasses import replace

from gaugebook.audits.custody import verify_archive
from gaugebook.cli import main
from gaugebook.plans.backfill import run_backfill
from gaugebook.plans.recovery import retry_quarantined
from gaugebook.plans.retirement import ColdStore, retire_from_bucket
from gaugebook.plans.rollback import roll_back
from tests.support.builders import make_timestamp, write_files, record, report
from tests.support.flaky_bucket import RacingBucket

GOOD, LOCKED, LOCKED_LATER = (report(record(sample)) for sample in (1, 2, 3))


def collect_verdicts(*args) -> list[tuple]:
    verdicts_df = verify_archive(*args).select("name", "verdict", "source_file")
    return sorted(map(tuple, verdicts_df.collect()))


def test_classifies_each_type_of_integrity_issue(spark, ingestion, root, tmp_path):
    ingestion.bucket = RacingBucket(str(root), unreadable=LOCKED)
    write_files(
        root, {f"inbox/{name}.csv": GOOD for name in ("kept", "edited", "lost")}
    )
    write_files(root, {"inbox/locked.csv": LOCKED, "inbox/later.csv": LOCKED_LATER})
    write_files(
        root,
        {"inbox/old.csv": GOOD, "inbox/empty.csv": b""},
        updated_at=make_timestamp(),
    )
    run_backfill(ingestion)
    cold_store = ColdStore(spark, str(tmp_path / "cold"))
    retire_from_bucket(
        ingestion.bucket, ingestion.results, cold_store, make_timestamp(days=1)
    )

    # Inject synthetic integrity issues into the archive.
    write_files(
        root, {"processed/edited.csv": report(record(4)), "processed/by hand.csv": GOOD}
    )
    for name in ("lost", "old"):
        (root / f"processed/{name}.csv").unlink()
    ingestion.bucket = replace(ingestion.bucket, unreadable=LOCKED_LATER)
    assert collect_verdicts(ingestion, cold_store) == [
        ("failed/empty.csv", "intact", "inbox/empty.csv"),
        ("failed/locked.csv", "unread", "inbox/locked.csv"),
        ("processed/by hand.csv", "unrecorded", None),
        ("processed/edited.csv", "altered", "inbox/edited.csv"),
        ("processed/kept.csv", "intact", "inbox/kept.csv"),
        ("processed/later.csv", "unreadable", "inbox/later.csv"),
        ("processed/lost.csv", "missing", "inbox/lost.csv"),
        ("processed/old.csv", "retired", "inbox/old.csv"),
    ]


def test_files_moved_by_retry_or_rollback_are_not_reported_missing(ingestion, root):
    ingestion.bucket = RacingBucket(str(root), unreadable=LOCKED)
    write_files(
        root, {"inbox/a.csv": GOOD, "inbox/b.csv": GOOD, "inbox/x/b.csv": LOCKED}
    )
    run_backfill(ingestion)
    roll_back(ingestion, make_timestamp())
    ingestion.bucket = replace(ingestion.bucket, unreadable=None)
    retry_quarantined(ingestion)
    assert collect_verdicts(ingestion) == [
        ("processed/b.csv", "intact", "failed/b.csv")
    ]


def test_verify_command_runs_without_existing_journal(root, tmp_path, spark):
    write_files(root, {"failed/a.csv": GOOD, "failed/a.txt": b"", "inbox/b.csv": GOOD})
    path_args = (
        f"--{name}={tmp_path / name}" for name in ("results", "journal", "output")
    )
    main(["verify", f"--bucket={root}", *path_args])
    actual = spark.read.parquet(str(tmp_path / "output")).collect()
    assert actual == [("lab", "failed/a.csv", "unrecorded", None, None)]
