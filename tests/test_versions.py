"""Tests for results table versioning and streaming reads of the table."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gaugebook.plans.restoration import restore_specimens
from gaugebook.plans.rollback import roll_back
from gaugebook.schema import INGEST_LOG_SCHEMA
from gaugebook.sinks.tables import ParquetTable, append_results, data_files
from gaugebook.streaming import changes, strength
from tests.support.builders import (
    make_files_df,
    record,
    report,
    make_results_df,
    specimen,
)
from tests.support.jobs import SimulatedCrash, inject_crash
from tests.support.settings import get_executed_plan


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "lab + data/specimen_results.parquet"))


def samples(spark, *sample_numbers: int):
    return make_results_df(
        spark, [specimen(sample=number) for number in sample_numbers]
    ).coalesce(1)


def delete(table: ParquetTable, condition: str) -> None:
    snapshot = table.snapshot()
    affected_files = data_files(snapshot.rows.where(condition))
    table.patch(
        snapshot,
        affected_files,
        snapshot.in_files(affected_files).where(f"NOT ({condition})"),
    )


def restore(spark, table: ParquetTable, content: bytes):
    files_df = make_files_df(spark, {"inbox/a.csv": content}).selectExpr(
        "*", "now() AS updated_at"
    )
    return restore_specimens(
        table, files_df, spark.createDataFrame([], INGEST_LOG_SCHEMA)
    )


def collect_change_summary(changes_df) -> list[tuple]:
    return sorted(
        map(tuple, changes_df.select("version_no", "change_type", "sample").collect())
    )


def test_read_uses_single_scan_and_supports_time_travel_after_fifty_patches(
    spark, table
):
    table.append(samples(spark, 0, 100))
    for number in range(1, 50):
        table.patch(table.snapshot(), [], samples(spark, number))
    delete(table, "sample IN (7, 100)")
    plan = get_executed_plan(table.read())
    assert plan.count(") Scan parquet") == 1 and "Filter" not in plan
    assert sorted(row.sample for row in table.read().collect()) == sorted(
        {*range(50)} - {7}
    )
    assert sorted(row.sample for row in table.read(version=2).collect()) == [
        0,
        1,
        2,
        100,
    ]


def test_append_only_stream_fails_after_rows_are_deleted(spark, table, tmp_path):
    def start_monitor(checkpoint_name: str, trigger_interval: str | None = None):
        return strength.track_pellet_statistics(
            table.stream(), str(tmp_path / checkpoint_name), trigger_interval
        )

    table.append(samples(spark, 1, 2, 3))
    delete(table, "sample = 1")
    assert start_monitor("restarted").wait().first().specimens == 2
    table.append(samples(spark, 4))
    assert start_monitor("restarted").wait().first().specimens == 3

    running_query = start_monitor("running", "100 milliseconds").query
    delete(table, "sample = 2")
    for wait in (
        lambda: running_query.awaitTermination(120),
        lambda: start_monitor("restarted").wait(),
    ):
        with pytest.raises(
            StreamingQueryException, match="version 3 rewrote the table"
        ):
            wait()


def test_restore_resumes_after_crash_between_duplicate_rows(spark, table, monkeypatch):
    table.append(samples(spark, 1))
    archived_report = report(record(1), record(2), record(2))
    inject_crash(
        monkeypatch,
        "append",
        lambda append, rows, base: append(rows.limit(1)),
        owner=table,
    )
    with pytest.raises(SimulatedCrash):
        restore(spark, table, archived_report)
    monkeypatch.undo()
    assert restore(spark, table, archived_report).isEmpty()
    assert sorted(row.sample for row in table.read().collect()) == [1, 2, 2]
