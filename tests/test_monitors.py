"""Test that streaming monitor output is independent of batching, input order and replays."""

from functools import partial
from pathlib import Path
from random import Random
from statistics import fmean, stdev

import pyarrow.parquet as pq
import pytest

from gaugebook.catalog import get_sql_definition
from gaugebook.folders import Folder
from gaugebook.sinks.batch_log import BatchLog
from gaugebook.sinks.keyed import KeyedTable
from gaugebook.sources import lab
from gaugebook.streaming import arrivals, log_monitors, strength
from tests.support.builders import make_arrow_table, make_timestamp, make_notification
from tests.support.compare import assert_same_rows
from tests.support.plain_results import (
    direction,
    all_finite,
    group_strengths_by_material,
)
from tests.support.settings import get_executed_plan

MONITORS = [
    (
        "arrival_events",
        arrivals.track_first_deliveries,
        arrivals.stream_first_deliveries,
    ),
    ("arrival_events", arrivals.track_arrival_rates, arrivals.stream_arrival_rates),
    ("arrival_events", arrivals.track_upload_bursts, arrivals.stream_upload_bursts),
    ("ingest_log", log_monitors.track_file_status, log_monitors.stream_file_status),
    (
        "ingest_log",
        log_monitors.track_call_durations,
        log_monitors.stream_call_durations,
    ),
    (
        "specimen_results",
        strength.track_pellet_statistics,
        strength.stream_pellet_statistics,
    ),
]


def run_in_batches(spark, data, table, base_dir: Path, start_monitor, waves: int = 2):
    """Stream a table's shuffled rows in `waves` batches, with a restart and replay between each."""
    rows = data.rows(table)
    Random(0).shuffle(rows)
    source_dir = base_dir / f"{table}.parquet"
    monitor_dir = base_dir / "monitor"
    source_dir.mkdir()

    for batch_id in range(waves):
        # Delete the previous commit to simulate a crash right after the batch wrote its output.
        for commit_file in (monitor_dir / "_checkpoint" / "commits").glob(
            f"*{batch_id - 1}*"
        ):
            commit_file.unlink()
        pq.write_table(
            make_arrow_table(table, rows[batch_id::waves]),
            source_dir / f"{batch_id}.parquet",
        )
        result_df = start_monitor(
            lab.stream_table(spark, str(base_dir), table), str(monitor_dir)
        ).wait()
    return result_df


def expected_alerts(data):
    baselines = {
        key: (fmean(values), stdev(values.tolist()))
        for key, values in group_strengths_by_material(data.results).items()
        if len(values) >= 10 and len(set(values)) > 1
    }
    for name, report in data.reports().items():
        for row in report.specimens():
            key, value = (row["pellet_id"], direction(row)), row["max_stress_mpa"]
            if key in baselines and all_finite(row, "max_stress_mpa"):
                mean, sd = baselines[key]
                if abs(value - mean) > 3 * sd:
                    yield name, row["sample"], *key, value, mean, (value - mean) / sd


@pytest.mark.parametrize("table, track, query", MONITORS)
def test_output_matches_sql_after_restart_and_replay(
    spark, odd_data, tmp_path, table, track, query
):
    result_df = run_in_batches(spark, odd_data, table, tmp_path, track)
    assert_same_rows(result_df, odd_data.sql(get_sql_definition(query)))


@pytest.mark.parametrize(
    "table, track, query, kept", [(*MONITORS[2], "notices"), (*MONITORS[4], "records")]
)
def test_batch_log_compaction_preserves_results(
    spark, odd_data, tmp_path, table, track, query, kept
):
    track_with_compaction = partial(track, parts_per_merge=2)
    result_df = run_in_batches(
        spark, odd_data, table, tmp_path, track_with_compaction, waves=3
    )
    assert_same_rows(result_df, odd_data.sql(get_sql_definition(query)))
    assert BatchLog(Folder(spark, str(tmp_path / "monitor" / kept))).keys() == [
        "1",
        "2",
    ]


def test_strength_alerts(spark, data):
    assert_same_rows(
        strength.stream_strength_alerts(spark, data.path), expected_alerts(data)
    )


def test_alerts_keep_initial_baseline_and_are_not_duplicated(
    spark, sample_data, tmp_path
):
    results_df = lab.specimen_results(spark, sample_data.path)
    history_dfs = iter([results_df, results_df.where("max_stress_mpa < 10")])

    def start_monitor(objects_df, path):
        pending_df = objects_df.where(objects_df.name.isin(*sample_data.reports()))
        files_df = pending_df.withColumnRenamed("name", "source_file")
        return strength.raise_strength_alerts(files_df, next(history_dfs), path)

    alerts_df = run_in_batches(
        spark, sample_data, "bucket_objects", tmp_path, start_monitor
    )
    assert_same_rows(alerts_df, expected_alerts(sample_data))


def test_keyed_table_compacts_recent_upserts_without_rewriting_older_parts(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_after=2)
    part_dirs = []
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        updates_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS seen_in"
        )
        table.upsert(updates_df, batch_id)
        part_dirs.append({Path(file).parent for file in table.read().inputFiles()})
    assert_same_rows(table.read(), [*((n, n) for n in range(6)), (6, 5)])
    assert [len(dirs) for dirs in part_dirs] == [1, 1, 2, 2, 1, 2, 2]
    assert part_dirs[4] < part_dirs[6]

    recent_df = table.read("seen_in > 3")
    assert_same_rows(recent_df, [(4, 4), (5, 5), (6, 5)])
    assert "GreaterThan(seen_in,3)" in get_executed_plan(recent_df)


def test_late_event_recomputes_only_affected_sessions(spark, tmp_path):
    source_dir = tmp_path / "arrival_events.parquet"
    monitor_dir = tmp_path / "monitor"
    source_dir.mkdir()
    for batch_id, minutes in enumerate([(-3_000, 0, 10, 16, 3_000), (5,)]):
        events = [
            make_notification(minute, event_time=make_timestamp(minutes=minute))
            for minute in minutes
        ]
        pq.write_table(
            make_arrow_table("arrival_events", events),
            source_dir / f"{batch_id}.parquet",
        )
        stream_df = lab.stream_table(spark, str(tmp_path), "arrival_events")
        bursts_df = arrivals.track_upload_bursts(stream_df, str(monitor_dir)).wait()
    assert_same_rows(
        bursts_df, [("rig", make_timestamp(), make_timestamp(minutes=10), 3)]
    )
    written_df = (
        BatchLog(Folder(spark, str(monitor_dir / "sessions")))
        .read()
        .where("_batch = 1")
    )
    assert_same_rows(
        written_df.select("burst_start"),
        [(make_timestamp(),), (make_timestamp(minutes=10),)],
    )


def test_event_merges_into_session_across_midnight(spark, tmp_path):
    source_dir = tmp_path / "arrival_events.parquet"
    midnight = 18 * 60
    day = 24 * 60
    source_dir.mkdir()
    for batch_id, minutes in enumerate(
        [(-3, -2, 5 * day + 2, 5 * day + 3), (3, 5 * day - 3)]
    ):
        events = [
            make_notification(
                offset, event_time=make_timestamp(minutes=midnight + offset)
            )
            for offset in minutes
        ]
        pq.write_table(
            make_arrow_table("arrival_events", events),
            source_dir / f"{batch_id}.parquet",
        )
        stream_df = lab.stream_table(spark, str(tmp_path), "arrival_events")
        bursts_df = arrivals.track_upload_bursts(
            stream_df, str(tmp_path / "monitor")
        ).wait()
    expected = [
        (make_timestamp(minutes=midnight + start), 3) for start in (-3, 5 * day - 3)
    ]
    assert_same_rows(bursts_df.select("burst_start", "notices"), expected)


def test_starting_stream_preserves_spark_conf(spark, empty_data):
    original_conf = spark.conf.getAll
    assert strength.stream_pellet_statistics(spark, empty_data.path).isEmpty()
    assert spark.conf.getAll == original_conf
