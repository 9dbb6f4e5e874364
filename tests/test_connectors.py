"""Test ingestion through a Spark data source connector, using ORC files as a stand-in warehouse."""

import pytest
from pyspark.errors import AnalysisException

from gaugebook.cli import main
from gaugebook.plans.backfill import run_backfill
from gaugebook.schema import SPECIMEN_RESULTS_SCHEMA
from gaugebook.sinks.connectors import ConnectorTable
from gaugebook.sinks.tables import append_results
from tests.support.builders import (
    make_timestamp,
    list_file_names,
    write_files,
    record,
    report,
    make_results_df,
    specimen,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jobs import SimulatedCrash, collect_loaded_samples, inject_crash


@pytest.fixture
def warehouse(spark, tmp_path) -> ConnectorTable:
    return ConnectorTable(spark, "orc", {"path": str(tmp_path / "warehouse")})


def test_partial_append_is_completed_on_retry(ingestion, root, warehouse, monkeypatch):
    write_files(
        root, {"inbox/a.csv": report(record(1), record(1), record(2, break_pct=""))}
    )
    ingestion.results = warehouse
    warehouse.create()
    inject_crash(
        monkeypatch, "append", lambda append, df: append(df.limit(1)), owner=warehouse
    )
    with pytest.raises(SimulatedCrash):
        run_backfill(ingestion)
    monkeypatch.undo()
    assert list_file_names(root) == {"inbox/a.csv"} and warehouse.read().count() == 1

    warehouse.create()
    assert run_backfill(ingestion).collect() == [(1, 1, 0, 3, 3)]
    assert [sample for _, sample in collect_loaded_samples(ingestion)] == [1, 1, 2]


def test_unreadable_table_is_not_treated_as_empty(spark, warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        append_results(
            make_results_df(spark, [specimen()]), warehouse, retry_of=make_timestamp()
        )
    assert not (tmp_path / "warehouse").exists()


def test_read_casts_to_results_schema_and_drops_extra_columns(spark, warehouse):
    df = make_results_df(spark, [specimen(), specimen(sample=2, timestamp_start=None)])
    warehouse.append(
        df.selectExpr("1 AS row_id", *df.columns[1:], "int(sample) AS sample")
    )
    assert warehouse.read().dtypes == df.dtypes
    assert_same_rows(warehouse.read(), collect_rows(df))


def test_cli_creates_and_populates_table(warehouse, root, tmp_path):
    write_files(root, {"inbox/a.csv": report(record(1), record(2))})
    results_args = [
        "--results=connector:orc",
        "--results-option",
        "path",
        str(tmp_path / "warehouse"),
    ]
    main(
        [
            "backfill",
            f"--bucket={root}",
            f"--journal={tmp_path / 'journal'}",
            *results_args,
        ]
    )
    assert (
        warehouse.read().columns == SPECIMEN_RESULTS_SCHEMA.names
        and warehouse.read().count() == 2
    )
