"""Tests for the jobs that rewrite the results table and for their table sinks."""

import pytest
from pyspark.errors import SparkRuntimeException
from gaugebook.schema import SPECIMEN_RESULTS_SCHEMA
from gaugebook.sinks.tables import ParquetTable, append_results, data_files
from gaugebook.sources import lab
from gaugebook.streaming.strength import track_pellet_statistics_from_changes
from tests.support.builders import record, report, make_results_df, specimen
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lab_data import base_name


@pytest.fixture
def table(spark, data, tmp_path) -> ParquetTable:
    """Return a temporary copy of the results table."""
    table_copy = ParquetTable(spark, str(tmp_path / "results"))
    assert append_results(lab.specimen_results(spark, data.path), table_copy) == len(
        data.results
    )
    return table_copy


def test_patch_is_atomic_preserves_appends_and_rejects_stale_snapshot(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(make_results_df(spark, [specimen(sample=1)]))
    snapshot = table.snapshot()
    files = data_files(snapshot.rows)
    replacement_df = make_results_df(spark, [specimen(sample=3)])
    table.append(make_results_df(spark, [specimen(sample=2)]))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.patch(
            snapshot, files, replacement_df.where("raise_error('stopped') IS NULL")
        )
    assert_same_rows(table.read().select("sample"), [(1,), (2,)])

    table.patch(snapshot, files, replacement_df)
    with pytest.raises(RuntimeError, match="meanwhile"):
        table.patch(snapshot, files, replacement_df)
    assert_same_rows(table.read().select("sample"), [(2,), (3,)])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    def fail_validation(written_df):
        raise RuntimeError("stopped")

    table = ParquetTable(spark, str(tmp_path))
    table.append(make_results_df(spark, [specimen(sample=1)]))
    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(
            make_results_df(spark, [specimen(sample=2)]), check=fail_validation
        )
    assert collect_rows(table.read()) == [specimen(sample=1)]

    table.replace(make_results_df(spark, [specimen(sample=3)]))
    assert collect_rows(table.read()) == [specimen(sample=3)]


def test_new_table_is_empty_and_accepts_empty_append(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "new"))
    assert table.read().schema == SPECIMEN_RESULTS_SCHEMA
    assert append_results(table.read(), table) == 0
    assert table.read().isEmpty()
