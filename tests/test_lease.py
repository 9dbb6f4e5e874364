"""Tests for lease mutual exclusion, renewal and expiry."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from gaugebook.folders import Folder
from gaugebook.lease import Lease, LeaseError
from tests.support.builders import write_files

SHORT_LEASE_DURATION = timedelta(seconds=2)


def inject_write_failures(monkeypatch, times: int) -> None:
    """Make the next `times` calls to `Folder.write_text` raise a file system error."""
    original_write_text = Folder.write_text
    failures = iter([True] * times)

    def write_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(failures, False):
            folder.read_text("missing")
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", write_or_fail)


def test_lease_serializes_concurrent_jobs(spark, tmp_path):
    events = []

    def run_job(job_id: int) -> None:
        lease = Lease(Folder(spark, str(tmp_path)))
        with lease.held(), lease.held():
            events.append(job_id)
            time.sleep(0.1)
            events.append(job_id)

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_job, range(4)))
    assert events[::2] == events[1::2] and len(events) == 8


def test_running_job_renews_lease_past_initial_expiry(spark, tmp_path):
    holder, contender = (
        Lease(Folder(spark, str(tmp_path)), SHORT_LEASE_DURATION, timedelta())
        for _ in range(2)
    )
    with holder.held():
        time.sleep(1.5 * SHORT_LEASE_DURATION.total_seconds())
        holder.check()
        with pytest.raises(LeaseError, match="another job"), contender.held():
            pass


def test_lease_of_killed_job_blocks_only_until_expiry(spark, tmp_path):
    start_time = time.monotonic()
    write_files(tmp_path, {"claim-killed/alive": b""})
    with Lease(Folder(spark, str(tmp_path)), SHORT_LEASE_DURATION).held():
        assert (
            time.monotonic() - start_time > 0.9 * SHORT_LEASE_DURATION.total_seconds()
        )


def test_stalled_job_fails_lease_check(spark, tmp_path, monkeypatch):
    lease = Lease(Folder(spark, str(tmp_path)))
    time_after_expiry = time.time() + 3_600
    with lease.held(), pytest.raises(LeaseError, match="expired"):
        monkeypatch.setattr(time, "time", lambda: time_after_expiry)
        lease.check()


def test_lease_tolerates_single_renewal_failure(spark, tmp_path, monkeypatch):
    lease = Lease(Folder(spark, str(tmp_path)), SHORT_LEASE_DURATION)
    with lease.held():
        inject_write_failures(monkeypatch, times=1)
        time.sleep(1.5 * SHORT_LEASE_DURATION.total_seconds())
        lease.check()


def test_job_is_cancelled_when_lease_cannot_be_renewed(spark, tmp_path, monkeypatch):
    sleep_expr = "reflect('java.lang.Thread', 'sleep', 200L)"
    slow_df = spark.range(400, numPartitions=400).selectExpr(sleep_expr)
    with Lease(Folder(spark, str(tmp_path)), SHORT_LEASE_DURATION).held():
        inject_write_failures(monkeypatch, times=100)
        with pytest.raises(Exception, match="cancelled"):
            slow_df.write.format("noop").mode("append").save()
    assert spark.range(3).count() == 3
