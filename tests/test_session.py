"""Tests for shared scratch storage and for independence from Spark session settings."""

from types import SimpleNamespace

import pytest

from gaugebook.audits.backlog import validate_reports
from gaugebook.audits.ingest_log import ingest_daily_health, ingest_failure_streaks
from gaugebook.folders import (
    CHECKPOINT_DIR_KEY,
    Folder,
    materialize,
    release,
    create_scratch_folder,
    get_shared_folder,
)
from gaugebook.plans.extract import extract_specimens_inferred_dates
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import settings

ALTERNATE_SESSION_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///work"})
        ).path
        == "hdfs:///work"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_folder_and_release_deletes_files(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert {shared_path in path for path in materialized_df.inputFiles()} == {True}
    release(materialized_df)
    assert not Folder(spark, materialized_df.inputFiles()[0]).exists()


def test_path_without_scheme_is_qualified_with_default_filesystem(spark, tmp_path):
    assert Folder(spark, str(tmp_path)).qualified().path == f"file:{tmp_path}"


@pytest.mark.parametrize(
    "query",
    [
        validate_reports,
        extract_specimens_inferred_dates,
        ingest_daily_health,
        ingest_failure_streaks,
    ],
)
def test_results_do_not_depend_on_session_settings(spark, odd_data, query):
    expected = collect_rows(query(spark, odd_data.path).drop("processed_at"))
    with settings(spark, ALTERNATE_SESSION_CONF):
        assert_same_rows(query(spark, odd_data.path).drop("processed_at"), expected)


def test_discarding_scratch_folder_cancels_delete_on_exit(spark):
    active = create_scratch_folder(spark, "kept")
    discarded = create_scratch_folder(spark, "discarded")
    discarded.discard()
    resolved_paths = active._resolved, discarded._resolved
    assert [
        filesystem.cancelDeleteOnExit(path) for filesystem, path in resolved_paths
    ] == [True, False]
    active.discard()
