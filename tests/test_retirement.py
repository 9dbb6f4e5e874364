"""Tests for retiring old reports to cold storage, checked against the Python reference parser."""

import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gaugebook.plans.retirement import (
    ColdStore,
    find_deletable_objects,
    retire_archived_reports,
    retire_from_bucket,
)
from gaugebook.schema import NON_TIMESTAMP_COLUMNS
from tests.support.builders import (
    read_files,
    make_timestamp,
    write_files,
    record,
    report,
    make_results_df,
    specimen,
)
from tests.support.compare import assert_same_rows
from tests.support.jobs import SimulatedCrash, inject_crash
from tests.support.lab_data import base_name


@pytest.fixture
def cold(spark, tmp_path) -> ColdStore:
    return ColdStore(spark, str(tmp_path / "cold"))


@pytest.fixture
def retire(ingestion, cold):
    return lambda: retire_from_bucket(
        ingestion.bucket, ingestion.results, cold, make_timestamp(days=1)
    )


def test_retirement_actions_match_reference_parser(spark, data):
    def get_row_key(name, row):
        return base_name(name), *(row[column] for column in NON_TIMESTAMP_COLUMNS)

    stored_keys = {get_row_key(row["source_file"], row) for row in data.results}
    expected = []
    for name, reference in data.reports("processed/", "failed/").items():
        _, updated_at, content = data.objects[name].values()
        unstored_count = sum(
            get_row_key(name, row) not in stored_keys
            for row in reference.specimens(strict=False)
        )
        if content is None or unstored_count:
            outcome = (
                "held" if unstored_count else "unreadable",
                unstored_count,
                None,
                None,
            )
        else:
            outcome = "retired", 0, len(content), hashlib.sha256(content).hexdigest()
        if updated_at < datetime(2025, 10, 1, tzinfo=UTC):
            expected.append((name, updated_at, *outcome))
    assert_same_rows(retire_archived_reports(spark, data.path), expected)


def test_retry_after_crash_is_idempotent_and_newer_uploads_are_not_deletable(
    spark, ingestion, root, cold, retire, monkeypatch
):
    ingestion.results.append(make_results_df(spark, [specimen()]))
    files_to_retire = {
        "processed/a.csv": report(record()),
        "failed/b.csv": b"",
        "failed/x/c.CSV": b"\xff",
    }
    write_files(
        root,
        files_to_retire | {"failed/a.csv": report(record(), record(2), record(2))},
        make_timestamp(),
    )
    write_files(root, {"processed/on the day.csv": b""}, make_timestamp(days=1))
    original_files = read_files(root)
    inject_crash(
        monkeypatch,
        "append",
        lambda append, rows: append(rows.limit(1)),
        owner=cold.table,
    )
    with pytest.raises(SimulatedCrash):
        retire()
    monkeypatch.undo()

    expected_actions = [
        *((name, "retired", 0) for name in files_to_retire),
        ("failed/a.csv", "held", 2),
    ]
    for _ in range(2):
        assert_same_rows(
            retire().select("name", "action", "unstored_rows"), expected_actions
        )
        assert_same_rows(
            cold.table.read(),
            [(n, make_timestamp(), files_to_retire[n]) for n in files_to_retire],
        )
    assert read_files(root) == original_files

    write_files(root, {"failed/b.csv": b"uploaded again"})
    deletable_df = find_deletable_objects(ingestion.bucket, cold).select("name")
    assert_same_rows(deletable_df, [("processed/a.csv",), ("failed/x/c.CSV",)])


def test_corrupt_copy_raises_and_records_no_run(root, cold, retire, monkeypatch):
    write_files(root, {"failed/a.csv": b"original"}, make_timestamp())
    append = cold.table.append
    corrupt_content = F.lit(b"made-up damage")
    monkeypatch.setattr(
        cold.table,
        "append",
        lambda df: append(df.withColumn("content", corrupt_content)),
    )
    with pytest.raises(SparkRuntimeException, match="failed/a.csv has no intact copy"):
        retire()
    assert not cold.runs.paths()
