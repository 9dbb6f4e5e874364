"""Test that backlogs of any size are committed in bounded batches and failures are reported."""

import logging
from collections import Counter

import pytest

from gaugebook.folders import Folder
from gaugebook.plans.backfill import (
    archive_without_loading,
    read_backfill_history,
    run_backfill,
)
from gaugebook.plans.recovery import resume_interrupted, retry_quarantined, sweep_missed
from gaugebook.schema import ARRIVAL_EVENTS_SCHEMA
from gaugebook.sinks.slices import SlicedDataset
from gaugebook.sources import reports
from tests.support.builders import list_file_names, write_files, record, report
from tests.support.jobs import SimulatedCrash, collect_loaded_samples, inject_crash
from tests.support.settings import settings

VALID_REPORT = report(record())


def get_batch_sizes(ingestion) -> list[int]:
    return sorted(
        Counter(row.processed_at for row in ingestion.outcomes().collect()).values()
    )


@pytest.mark.parametrize("rows, sizes", [(0, []), (30, [30]), (91, [30, 30, 30, 1])])
def test_slices_contain_each_row_once_and_share_no_files(spark, tmp_path, rows, sizes):
    folder = Folder(spark, str(tmp_path))
    SlicedDataset.cut(
        spark.range(rows, numPartitions=4).selectExpr("id DIV 2 AS id"), 30, folder
    )
    slices = [
        [row.id for row in slice_df.collect()] for slice_df in SlicedDataset(folder)
    ]
    assert list(map(len, slices)) == sizes
    assert sorted(sum(slices, [])) == [i // 2 for i in range(rows)]
    files = [
        file for slice_df in SlicedDataset(folder) for file in slice_df.inputFiles()
    ]
    assert len(files) == len(set(files))


def test_restarted_backfill_resumes_without_relisting_files(
    ingestion, root, monkeypatch
):
    write_files(root, {f"inbox/{n}.csv": VALID_REPORT if n else b"" for n in range(5)})
    ingestion.files_per_batch = 2
    inject_crash(monkeypatch, "append_results", calls=1)
    with pytest.raises(SimulatedCrash):
        run_backfill(ingestion)
    monkeypatch.undo()
    assert len(list_file_names(root / "inbox")) == 3

    write_files(root, {"inbox/later.csv": VALID_REPORT})
    inject_crash(monkeypatch, "list_reports", owner=reports)
    assert run_backfill(ingestion).collect() == [(5, 4, 1, 4, 4)]
    assert (
        get_batch_sizes(ingestion) == [1, 2, 2]
        and read_backfill_history(ingestion).count() == 1
    )
    monkeypatch.undo()
    assert run_backfill(ingestion).collect() == [(1, 1, 0, 1, 5)]


@pytest.mark.parametrize("job", ["resume", "retry", "sweep", "archive"])
def test_batch_size_does_not_affect_results(spark, ingestion, root, job):
    zone = "failed" if job == "retry" else "inbox"
    names = [f"{zone}/{folder}/a.csv" for folder in "xy"]
    write_files(root, dict.fromkeys(names, VALID_REPORT))
    ingestion.files_per_batch = 1
    if job == "archive":
        assert [row.clash for row in archive_without_loading(ingestion).collect()] == [
            True,
            True,
        ]
    else:
        run_job = {
            "resume": resume_interrupted,
            "retry": retry_quarantined,
            "sweep": sweep_missed,
        }[job]
        extra_args = [spark.createDataFrame([], ARRIVAL_EVENTS_SCHEMA)] * (
            job == "sweep"
        )
        assert [
            row.rows_inserted for row in run_job(ingestion, *extra_args).collect()
        ] == [1, 1]
        assert collect_loaded_samples(ingestion) == [(name, 1) for name in names]
    assert get_batch_sizes(ingestion) == [1, 1] and not list_file_names(root / zone)


def test_small_batch_uses_one_partition_per_core(spark, ingestion):
    objects_df = spark.createDataFrame(
        [("lab", "inbox/a.csv")], "bucket string, source_file string"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert ingestion.read(objects_df).rdd.getNumPartitions() == 200
        ingestion.files_per_batch = 100
        num_partitions = ingestion.read(objects_df).rdd.getNumPartitions()
    assert num_partitions == spark.sparkContext.defaultParallelism


def test_rejections_are_capped_in_log_but_complete_in_journal(
    ingestion, root, monkeypatch, caplog
):
    monkeypatch.setattr("gaugebook.plans.ingestion._REJECTIONS_LOGGED", 2)
    write_files(root, {f"inbox/{n}.csv": b"" for n in range(5)})
    with caplog.at_level(logging.INFO, "gaugebook"):
        run_backfill(ingestion)
    logged_files = [
        log.args[1] for log in caplog.records if log.msg.startswith("Rejected")
    ]
    assert logged_files == ["inbox/0.csv", "inbox/1.csv"]
    assert "rejected more files" in caplog.text and "TOO_SHORT: 5 files" in caplog.text
    assert ingestion.outcomes().where("error_code = 'TOO_SHORT'").count() == 5
