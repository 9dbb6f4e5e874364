"""Tests that every upload with an arrival event is reconciled, even if it was never read."""

from datetime import timedelta
from random import Random

from gaugebook.audits.uploads import reconcile_uploads, upload_fates
from gaugebook.catalog import get_sql_definition
from gaugebook.plans.backfill import run_backfill
from gaugebook.schema import ARRIVAL_EVENTS_SCHEMA
from gaugebook.sources.bucket import Bucket
from tests.support.builders import (
    make_arrow_table,
    make_timestamp,
    make_log_record,
    make_notification,
    write_files,
    record,
    report,
)
from tests.support.compare import assert_same_rows
from tests.support.flaky_bucket import RacingBucket
from tests.support.lab_data import LabData
from tests.support.settings import NO_BROADCAST_CONF, settings

FIRST = report(record(1))
SECOND = report(record(2))


def make_events_df(spark, notifications: list[dict]):
    return spark.createDataFrame(
        make_arrow_table("arrival_events", notifications), ARRIVAL_EVENTS_SCHEMA
    )


def test_distinguishes_upload_lost_in_copy_delete_race_from_redelivery(
    spark, ingestion, root
):
    ingestion.bucket = RacingBucket(str(root), copies=True, stuck="inbox/stuck.csv")
    files = {"inbox/raced.csv": FIRST, "inbox/stuck.csv": FIRST, "inbox/bad.csv": b""}
    write_files(root, files, updated_at=make_timestamp())
    later_files = {"during/inbox/raced.csv": SECOND, "inbox/amended.csv": SECOND}
    write_files(root, later_files, updated_at=make_timestamp(minutes=1))
    run_backfill(ingestion)
    write_files(root, {"inbox/bad.csv": SECOND}, updated_at=make_timestamp(minutes=2))

    expected = [
        ("lab", "inbox/raced.csv", make_timestamp(), 2, "processed"),
        ("lab", "inbox/raced.csv", make_timestamp(minutes=1), 1, "vanished"),
        ("lab", "inbox/amended.csv", make_timestamp(), 1, "superseded"),
        (
            "lab",
            "inbox/amended.csv",
            make_timestamp(minutes=1, milliseconds=700),
            1,
            "processed",
        ),
        ("lab", "inbox/stuck.csv", make_timestamp(), 1, "processed"),
        ("lab", "inbox/bad.csv", make_timestamp(), 3, "failed"),
        ("lab", "inbox/bad.csv", make_timestamp(minutes=2), 1, "waiting"),
    ]
    notifications = [
        make_notification(1, name=name, event_time=event_time)
        for _, name, event_time, delivery_count, _ in expected
        for _ in range(delivery_count)
    ]
    notifications += [
        make_notification(2, name=None),
        make_notification(3, name="inbox/a.txt"),
        make_notification(4, bucket="unknown"),
    ]
    assert_same_rows(
        reconcile_uploads(ingestion, make_events_df(spark, notifications)), expected
    )


def test_matches_uploads_per_bucket_within_tolerance(spark, ingestion, tmp_path):
    ingestion.other_buckets = [Bucket(str(tmp_path / "annex"), name="annex")]
    write_files(
        tmp_path / "annex",
        {"inbox/rig/1.csv": FIRST},
        updated_at=make_timestamp(seconds=30),
    )
    events_df = make_events_df(
        spark, [make_notification(1), make_notification(1, bucket="annex")]
    )
    reconciled_df = reconcile_uploads(
        ingestion, events_df, tolerance=timedelta(seconds=30)
    )
    assert_same_rows(
        reconciled_df.select("bucket", "fate"),
        [("annex", "waiting"), ("lab", "vanished")],
    )


def test_handles_uploads_and_log_records_skewed_on_file_name(spark, tmp_path):
    rng = Random(1)
    names = [f"inbox/{number}.csv" for number in range(200)]

    def pick_skewed_name() -> str:
        return rng.choice([names[0], rng.choice(names)])

    def pick_timestamp():
        """Return a random timestamp near the start of DST in the session time zone."""
        return make_timestamp(hours=1, seconds=rng.randrange(-400, 400) / 2)

    event_types = rng.choices(["received", "processed", "failed"], k=500)
    tables = {
        "arrival_events": [
            make_notification(i, name=pick_skewed_name(), event_time=pick_timestamp())
            for i in range(6_000)
        ],
        "bucket_objects": [
            {"name": name, "updated_at": pick_timestamp()} for name in names[:150]
        ],
        "ingest_log": [
            make_log_record(
                i,
                event_type,
                source_file=pick_skewed_name(),
                logged_at=pick_timestamp(),
            )
            for i, event_type in enumerate(event_types)
        ],
    }
    data = LabData.write(tmp_path, tables)
    expected = data.sql(get_sql_definition(upload_fates))
    assert len({upload["fate"] for upload in expected}) == 5
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(upload_fates(spark, data.path), expected)
