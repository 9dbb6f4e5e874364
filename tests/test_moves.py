"""Test that concurrent uploads are never archived unread, whether moves rename or copy objects."""

from dataclasses import replace

import pytest

from gaugebook.plans import rollback
from gaugebook.plans.backfill import run_backfill
from gaugebook.plans.recovery import resume_interrupted
from tests.support.builders import (
    read_files,
    make_timestamp,
    list_file_names,
    write_files,
    record,
    report,
    make_results_df,
    specimen,
)
from tests.support.flaky_bucket import RacingBucket
from tests.support.jobs import SimulatedCrash, collect_loaded_samples, inject_crash

FIRST, SECOND, THIRD = (report(record(sample)) for sample in (1, 2, 3))
LONGER_REPORT = report(record(20))

parametrize_move_modes = pytest.mark.parametrize(
    "copies", [False, True], ids=["renaming", "copying"]
)


def move_all(archive, *arguments):
    archive(*arguments).collect()


@parametrize_move_modes
@pytest.mark.parametrize("dies", [False, True], ids=["task lives", "task dies"])
def test_upload_during_move_is_loaded_exactly_once(ingestion, root, copies, dies):
    ingestion.bucket = RacingBucket(
        str(root), copies=copies, dies_after="inbox/a.csv" * dies
    )
    write_files(
        root,
        {f"inbox/{name}.csv": FIRST for name in "abc"},
        updated_at=make_timestamp(),
    )
    write_files(
        root, {"before/inbox/a.csv": SECOND, "before/inbox/b.csv": LONGER_REPORT}
    )

    run_backfill(ingestion)
    pending_files = {"inbox/a.csv": SECOND, "inbox/b.csv": LONGER_REPORT}
    assert read_files(root) == pending_files | {"processed/c.csv": FIRST}
    moves_df = (
        ingestion.outcomes().orderBy("source_file").select("moved_to", "move_error")
    )
    assert moves_df.collect() == [(None, None), (None, None), ("processed/c.csv", None)]

    run_backfill(ingestion)
    assert [sample for _, sample in collect_loaded_samples(ingestion)] == [
        1,
        2,
        1,
        20,
        1,
    ]
    archived_files = dict(
        zip((f"processed/{name}.csv" for name in "abc"), (SECOND, LONGER_REPORT, FIRST))
    )
    assert read_files(root) == archived_files


@parametrize_move_modes
def test_same_size_overwrite_of_move_only_file_is_loaded(
    spark, ingestion, root, copies
):
    ingestion.bucket, names = RacingBucket(str(root), copies=copies), [
        "inbox/a.csv",
        "inbox/b.csv",
    ]
    write_files(root, dict.fromkeys(names, FIRST), updated_at=make_timestamp())
    write_files(root, {"before/inbox/a.csv": SECOND})
    ingestion.results.append(
        make_results_df(spark, [specimen(source_file=name) for name in names])
    )

    assert {row.action for row in resume_interrupted(ingestion).collect()} == {
        "move_only"
    }
    assert read_files(root) == {"inbox/a.csv": SECOND, "processed/b.csv": FIRST}
    run_backfill(ingestion)
    assert collect_loaded_samples(ingestion) == [
        ("inbox/a.csv", 1),
        ("inbox/a.csv", 2),
        ("inbox/b.csv", 1),
    ]


@parametrize_move_modes
def test_same_size_overwrite_of_unreadable_file_stays_in_inbox(ingestion, root, copies):
    ingestion.bucket = RacingBucket(str(root), copies=copies, unreadable=FIRST)
    write_files(
        root, {"inbox/a.csv": FIRST, "inbox/b.csv": FIRST}, updated_at=make_timestamp()
    )
    write_files(root, {"before/inbox/a.csv": SECOND})
    run_backfill(ingestion)
    assert read_files(root) == {"inbox/a.csv": SECOND, "failed/b.csv": FIRST}


def test_restoring_second_upload_does_not_overwrite_third(ingestion, root):
    ingestion.bucket = RacingBucket(str(root))
    write_files(root, {"inbox/a.csv": FIRST}, updated_at=make_timestamp())
    write_files(root, {"before/inbox/a.csv": SECOND, "after/inbox/a.csv": THIRD})
    assert [run_backfill(ingestion).first().found_files for _ in range(2)] == [1, 2]
    assert sorted(sample for _, sample in collect_loaded_samples(ingestion)) == [
        1,
        2,
        3,
    ]
    assert sorted(read_files(root / "processed").values()) == [SECOND, THIRD]


def test_replay_does_not_treat_basename_collision_as_concurrent_upload(ingestion, root):
    ingestion.bucket = RacingBucket(str(root), stuck="inbox/x/a.csv")
    write_files(root, {"inbox/x/a.csv": FIRST}, updated_at=make_timestamp())
    run_backfill(ingestion)
    write_files(root, {"inbox/y/a.csv": SECOND})
    run_backfill(ingestion)

    ingestion.bucket = replace(ingestion.bucket, stuck="")
    write_files(root, {"inbox/x/a.csv": THIRD})
    run_backfill(ingestion)
    assert sorted(sample for _, sample in collect_loaded_samples(ingestion)) == [
        1,
        2,
        3,
    ]
    assert not list_file_names(root / "inbox")


def test_replay_and_rollback_work_when_move_changes_mtime(ingestion, root, monkeypatch):
    ingestion.bucket = RacingBucket(str(root), copies=True)
    write_files(root, {"inbox/a.csv": FIRST}, updated_at=make_timestamp())
    inject_crash(monkeypatch, "archive_files", move_all)
    with pytest.raises(SimulatedCrash):
        run_backfill(ingestion)
    monkeypatch.undo()
    assert run_backfill(ingestion).collect() == [(1, 1, 0, 1, 1)]
    assert ingestion.outcomes().select("moved_to").collect() == [("processed/a.csv",)]

    inject_crash(monkeypatch, "archive_files", move_all, owner=rollback)
    with pytest.raises(SimulatedCrash):
        rollback.roll_back(ingestion, make_timestamp())
    monkeypatch.undo()
    assert run_backfill(ingestion).collect() == [(1, 1, 0, 1, 1)]

    assert rollback.roll_back(ingestion, make_timestamp(days=36_500)).isEmpty()
    assert rollback.read_rollback_history(ingestion).select("moved_to").collect() == [
        ("inbox/a.csv",)
    ]
    assert collect_loaded_samples(ingestion) == [("inbox/a.csv", 1)]
    assert read_files(root) == {"processed/a.csv": FIRST}
