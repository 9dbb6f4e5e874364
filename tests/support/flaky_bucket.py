"""Local object store fakes that inject failures, simulate concurrent uploads or count requests."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyarrow import fs
from pyspark import TaskContext, cloudpickle

from gaugebook.sources.bucket import Bucket, BucketClient, BucketEntry

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyClient(BucketClient):
    """Client that fails to read locked.csv and simulates executor loss during a move.

    On a task's first attempt, moving a *0.csv file fails between the copy and the delete.
    """

    def __init__(self, root: str) -> None:
        super().__init__(root)
        self.filesystem, self._root = (
            fs.SubTreeFileSystem("/", self.filesystem),
            self._root[1:],
        )

    def read(self, name: str) -> bytes:
        if name.endswith("locked.csv"):
            raise PermissionError("locked")
        return super().read(name)

    def move(self, name: str, new_name: str) -> None:
        if TaskContext.get().attemptNumber() == 0 and name.endswith("0.csv"):
            self.filesystem.create_dir(self.path(new_name).rpartition("/")[0])
            self.filesystem.copy_file(self.path(name), self.path(new_name))
            raise RuntimeError("executor lost")
        super().move(name, new_name)


class FlakyBucket(Bucket):
    def connect(self) -> BucketClient:
        return FlakyClient(self.root)


class OverwriteOnReadClient(BucketClient):
    """Client that overwrites an object with "<name>.next", if present, just before reading it."""

    def read(self, name: str) -> bytes:
        if self.stat(f"{name}.next").version:
            self.move(f"{name}.next", name)
        return super().read(name)


class OverwriteOnReadBucket(Bucket):
    def connect(self) -> BucketClient:
        return OverwriteOnReadClient(self.root)


class CountingClient(BucketClient):
    """Client that logs each object request to "requests". A move counts as a copy and a delete.

    Metadata lookups made during listing are logged to "lookups" instead, as the task's partition ID.
    """

    def describe(self, names: Sequence[str]) -> list[BucketEntry]:
        self._note(f"{TaskContext.get().partitionId()} " * len(names), "lookups")
        return super().describe(names)

    def stat(self, name: str) -> BucketEntry:
        self._note("stat")
        return super().stat(name)

    def read(self, name: str) -> bytes:
        self._note("read")
        return super().read(name)

    def move(self, name: str, new_name: str) -> None:
        self._note("copy delete")
        super().move(name, new_name)

    def _note(self, entry: str, log_name: str = "requests") -> None:
        with Path(self.path(log_name)).open("a") as log_file:
            print(entry, file=log_file)


class CountingBucket(Bucket):
    def connect(self) -> BucketClient:
        return CountingClient(self.root)


class RacingClient(BucketClient):
    """Client that simulates uploads racing with the move of an object of the same name.

    Files staged under before/ and after/ are uploaded just before and after the move. Files staged
    under during/ are uploaded between the copy and the delete.
    """

    def __init__(self, bucket: "RacingBucket") -> None:
        super().__init__(bucket.root)
        self._bucket = bucket

    def read(self, name: str) -> bytes:
        if (content := super().read(name)) == self._bucket.unreadable:
            raise PermissionError("locked")
        return content

    def move(self, name: str, new_name: str) -> None:
        if name == self._bucket.stuck:
            raise PermissionError("stuck")
        self._upload(f"before/{name}", name)
        if self._bucket.copies:
            self.filesystem.create_dir(self.path(new_name).rpartition("/")[0])
            self.filesystem.copy_file(self.path(name), self.path(new_name))
            self._upload(f"during/{name}", name)
            self.filesystem.delete_file(self.path(name))
        else:
            super().move(name, new_name)
        self._upload(f"after/{name}", name)
        if name == self._bucket.dies_after and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    def _upload(self, staged_name: str, name: str) -> None:
        if self.stat(staged_name).version:
            super().move(staged_name, name)


@dataclass(frozen=True)
class RacingBucket(Bucket):
    """Bucket that simulates concurrent uploads, with configurable failures.

    Attributes:
        copies: Whether a move is a copy and delete rather than a rename.
        stuck: Name of an object that cannot be moved.
        dies_after: Name of an object after whose move a task's first attempt fails.
        unreadable: Content that makes an object unreadable, regardless of its name.
    """

    copies: bool = False
    stuck: str = ""
    dies_after: str = ""
    unreadable: bytes | None = None

    def connect(self) -> BucketClient:
        return RacingClient(self)
