"""Tests for parallel listing of large folders and for limiting stream state to pending files."""

from collections import Counter

import pytest

from gaugebook.folders import Folder
from gaugebook.session import get_parallelism
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.inbox_stream import stream_reports
from gaugebook.sources.reports import list_pending_reports
from gaugebook.streaming.runner import start
from tests.support.builders import make_timestamp, list_file_names, write_files
from tests.support.compare import assert_same_rows
from tests.support.flaky_bucket import CountingBucket


@pytest.mark.parametrize("folder", ["inbox", "inbox/rig", "inbox/rig/2025/03/deep"])
def test_metadata_lookups_for_one_folder_are_balanced_across_tasks(spark, root, folder):
    names = [f"{folder}/{number}.csv" for number in range(600)]
    write_files(
        root,
        dict.fromkeys([*names, f"{folder}/notes.txt"], b"x"),
        updated_at=make_timestamp(),
    )
    bucket = CountingBucket(str(root))
    assert not any(entry.version for entry in bucket.connect().entries(f"{folder}/"))

    listing_df = list_pending_reports(spark, bucket).select("source_file", "updated_at")
    assert_same_rows(listing_df, [(name, make_timestamp()) for name in names])
    lookups_by_task = Counter((root / "lookups").read_text().split())
    assert lookups_by_task.total() == len(names) and len(
        lookups_by_task
    ) == get_parallelism(spark)
    assert max(lookups_by_task.values()) < 1.25 * len(names) / get_parallelism(spark)


@pytest.mark.parametrize("by_inventory", [False, True])
def test_state_size_tracks_inbox_size(spark, root, tmp_path, by_inventory):
    def run_and_count_state_rows(run_number: int, inventory_names: set[str]) -> int:
        write_files(
            tmp_path / "names",
            {f"{run_number}.csv": "\n".join(inventory_names).encode()},
        )
        inventory_df = spark.readStream.csv(str(tmp_path / "names"), "name string")
        files_df = stream_reports(
            spark, Bucket(str(root)), inventory_df if by_inventory else None, 1
        )
        writer = files_df.writeStream.format("parquet").option(
            "path", str(tmp_path / "seen")
        )
        query = start(writer, Folder(spark, str(tmp_path / "checkpoint")), None)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    names = {"inbox/stays.csv", *(f"inbox/rig/{number}.csv" for number in range(20))}
    write_files(root, dict.fromkeys(names, b"x"))
    assert run_and_count_state_rows(1, names) == len(names)
    (root / "inbox/rig").rename(root / "handled")
    assert [run_and_count_state_rows(run_number, set()) for run_number in (2, 3)][
        -1
    ] == 1
    assert run_and_count_state_rows(4, names | list_file_names(root)) == 1
    output_df = spark.read.parquet(str(tmp_path / "seen")).select("source_file")
    assert_same_rows(output_df, [(name,) for name in names])


def test_files_in_same_state_shard_are_tracked_independently(
    spark, root, tmp_path, monkeypatch
):
    def run_and_count_state_rows() -> int:
        files_df = stream_reports(spark, Bucket(str(root)))
        writer = files_df.writeStream.format("parquet").option(
            "path", str(tmp_path / "seen")
        )
        query = start(writer, Folder(spark, str(tmp_path / "checkpoint")), None)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    monkeypatch.setattr("gaugebook.sources.inbox_stream._SHARDS", 1)
    initial_files = {
        f"inbox/{name}.csv": b"x" for name in ("stays", "changes", "returns")
    }
    write_files(root, initial_files)
    assert run_and_count_state_rows() == 1
    (root / "inbox/returns.csv").rename(root / "away.csv")
    write_files(root, {"inbox/changes.csv": b"yy"})
    assert [run_and_count_state_rows(), run_and_count_state_rows()] == [1, 1]
    # The file's version is unchanged, so it is re-emitted only if it was evicted from state.
    (root / "away.csv").rename(root / "inbox/returns.csv")
    assert run_and_count_state_rows() == 1
    output_df = spark.read.parquet(str(tmp_path / "seen")).select(
        "source_file", "content"
    )
    reemitted_rows = [("inbox/changes.csv", b"yy"), ("inbox/returns.csv", b"x")]
    assert_same_rows(output_df, [*initial_files.items(), *reemitted_rows])
