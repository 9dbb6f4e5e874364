"""Distributed lease for exclusive access to a folder, on any store with consistent listings.

A job writes its claim before listing other claims, so two jobs cannot both see the folder as free.
The holder renews its claim with a heartbeat. A killed job's claim expires by the store's clock.
A holder that cannot renew cancels its Spark jobs before another job can acquire the lease.
"""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError

from gaugebook.folders import Folder, Workspace

logger = logging.getLogger(__name__)

LEASE_TTL = timedelta(minutes=2)
ACQUIRE_TIMEOUT = timedelta(hours=1)

_HEARTBEAT_FILE = "alive"
_RENEWALS_PER_TTL = 6
_POLLS_PER_TTL = 60

# The holder treats the lease as expired after this fraction of the TTL, so tasks have time to stop.
_SAFE_TTL_FRACTION = 0.85

# Folder path -> id of the thread holding its lease in this process. Used to detect self-deadlock.
_holders: dict[str, int] = {}


class LeaseError(RuntimeError):
    """Raised when another job holds the lease or may have taken it over."""


class Lease:
    """A lease that expires `ttl` after its last renewal. Acquiring it waits up to `timeout`."""

    def __init__(
        self,
        folder: Folder,
        ttl: timedelta = LEASE_TTL,
        timeout: timedelta = ACQUIRE_TIMEOUT,
    ) -> None:
        self._folder = folder
        self._expiry = ttl.total_seconds()
        self._patience = timeout.total_seconds()
        self._thread: int | None = None
        self._renewed_at = 0.0

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the lease for the duration of a `with` block. Reentrant within a thread."""
        if self._thread == threading.get_ident():
            yield
            return
        claim = self._acquire()
        stop_event = threading.Event()
        self._thread = _holders[self._folder.path] = threading.get_ident()
        spark_context = self._folder.spark.sparkContext
        threads = [
            threading.Thread(target=target, args=(claim, stop_event), daemon=True)
            for target in (self._renew, self._cancel_once_expired)
        ]
        spark_context.addJobTag(claim.name)
        for thread in threads:
            thread.start()
        try:
            yield
        finally:
            stop_event.set()
            for thread in threads:
                thread.join()
            spark_context.removeJobTag(claim.name)
            self._thread = None
            _holders.pop(self._folder.path, None)
            claim.discard()

    def check(self) -> None:
        """Raise `LeaseError` if the lease has expired, since another job may have acquired it."""
        if self._has_expired():
            raise LeaseError(f"the lease on {self._folder.path} has expired")

    def _has_expired(self) -> bool:
        return time.time() > self._renewed_at + _SAFE_TTL_FRACTION * self._expiry

    def _acquire(self) -> Workspace:
        deadline = time.monotonic() + self._patience
        while True:
            claim = self._folder.make_workspace("claim")
            claimed_at = time.time()
            claim.write_text(_HEARTBEAT_FILE, "")
            heartbeats = self._folder.modified_in_subfolders(_HEARTBEAT_FILE)
            now = heartbeats.pop(claim.name)
            if all(
                now - renewed_at > self._expiry for renewed_at in heartbeats.values()
            ):
                self._renewed_at = claimed_at
                return claim
            claim.discard()
            would_deadlock = _holders.get(self._folder.path) == threading.get_ident()
            if would_deadlock or time.monotonic() >= deadline:
                raise LeaseError(f"another job holds the lease on {self._folder.path}")
            time.sleep(random.uniform(0.2, 1.0))

    def _renew(self, claim: Workspace, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(self._expiry / _RENEWALS_PER_TTL)
            and not self._has_expired()
        ):
            started_at = time.time()
            try:
                claim.write_text(_HEARTBEAT_FILE, "")
            except Py4JJavaError:
                logger.warning(
                    "Could not renew the lease on %s", self._folder.path, exc_info=True
                )
                continue
            if not self._has_expired():
                self._renewed_at = started_at

    def _cancel_once_expired(
        self, claim: Workspace, stop_event: threading.Event
    ) -> None:
        """Cancel tagged Spark jobs on expiry. Runs in its own thread because a renewal may hang."""
        while not stop_event.wait(self._expiry / _POLLS_PER_TTL):
            if self._has_expired():
                self._folder.spark.sparkContext.cancelJobsWithTag(claim.name)
