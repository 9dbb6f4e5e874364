"""Configuration of the report bucket, and access to its objects from Spark tasks.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot, and
fail the whole job on one unreadable file. Ingestion has to account for all of those, so tasks access
the objects through Arrow's file systems instead.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gaugebook.layout import DEFAULT_ZONES, Zones

# Object stores have high latency but handle many concurrent requests.
_MAX_CONCURRENT_REQUESTS = 32

# A task flushes its downloads to Spark once it has buffered this many bytes.
_CHUNK_BYTES = 4 << 20

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class Bucket:
    """The storage location of the reports.

    `root` is a path shared by all executors, or a gs://, s3://, abfss:// or hdfs:// URI. `name`
    is the bucket name used in storage notifications.
    """

    root: str
    zones: Zones = DEFAULT_ZONES
    name: str = "lab"

    def connect(self) -> BucketClient:
        return BucketClient(self.root)


class BucketEntry(NamedTuple):
    """An object, or a folder if its name ends in a slash.

    `version` changes with every upload. It is None if the object's metadata has not been fetched.
    """

    name: str
    updated_at: datetime | None = None
    version: str | None = None

    @property
    def is_folder(self) -> bool:
        return self.name.endswith("/")


class BucketClient:
    """A per-task connection to a bucket. Object names are relative to the bucket root."""

    def __init__(self, root: str) -> None:
        if "://" in root and not root.startswith("file:"):
            self.filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", root))
        else:
            self.filesystem = fs.LocalFileSystem()
            path = os.path.abspath(re.sub("^file:(//)?", "", root))
        self._root = path.rstrip("/") + "/"

    def path(self, name: str) -> str:
        """Return an object's full path, rejecting path traversal in names from notifications."""
        if "\0" in name or "//" in f"/{name}" or {".", ".."} & set(name.split("/")):
            raise FileNotFoundError(f"no object can be named {name!r}")
        return self._root + name

    def exists(self) -> bool:
        """Return whether the bucket root exists."""
        return self.filesystem.get_file_info(self._root).type == fs.FileType.Directory

    def entries(self, folder: str) -> Iterator[BucketEntry]:
        """List a folder non-recursively, yielding nothing if it does not exist.

        A mounted folder yields names only, since fetching metadata would cost one request per
        object. For a remote folder, Arrow returns names and versions in a single call.
        """
        path = self.path(folder).rstrip("/")
        if self._is_mounted:
            return (
                BucketEntry(folder + entry.name + "/" * entry.is_dir())
                for entry in _scan_directory(path)
            )
        return (
            (
                BucketEntry(f"{folder}{info.base_name}/")
                if info.type == fs.FileType.Directory
                else _entry_from_file_info(folder + info.base_name, info)
            )
            for info in self.filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        )

    def describe(self, names: Sequence[str]) -> list[BucketEntry]:
        """Fetch metadata for names listed by `entries`. Missing objects have no version."""
        return list(
            map(
                _entry_from_file_info,
                names,
                self.filesystem.get_file_info(list(map(self.path, names))),
            )
        )

    def stat(self, name: str) -> BucketEntry:
        """Return an object's current metadata, with no version if it does not exist."""
        try:
            return _entry_from_file_info(
                name, self.filesystem.get_file_info(self.path(name))
            )
        except FileNotFoundError:
            return BucketEntry(name)

    def read(self, name: str) -> bytes:
        with self.filesystem.open_input_stream(
            self.path(name), compression=None
        ) as stream:
            return stream.read()

    def move(self, name: str, new_name: str) -> None:
        """Rename an object. Stores without a native rename copy it and then delete the source.

        Arrow cannot make the delete conditional on the copied version, so an upload between the two
        steps is lost. If that race matters, override this with the store's conditional requests.
        """
        source = self.path(name)
        target = self.path(new_name)
        try:
            self.filesystem.move(source, target)
        except OSError:
            self.filesystem.create_dir(target.rpartition("/")[0])
            self.filesystem.move(source, target)

    def each(self, request_fn: Callable, items: Iterable) -> Iterator:
        """Map `request_fn` over `items` in order, with bounded concurrency for remote stores."""
        if self._is_mounted:
            yield from map(request_fn, items)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            pending = deque()
            for item in items:
                pending.append(pool.submit(request_fn, item))
                if len(pending) > 2 * _MAX_CONCURRENT_REQUESTS:
                    yield pending.popleft().result()
            yield from (future.result() for future in pending)

    @property
    def _is_mounted(self) -> bool:
        return isinstance(self.filesystem, fs.LocalFileSystem)


def map_bucket_requests(
    df: DataFrame,
    buckets: Sequence[Bucket],
    request_fn: Callable[..., tuple],
    input_cols: Sequence[str],
    output_schema: pa.Schema,
) -> DataFrame:
    """Call `request_fn(client, *input_cols)` per row on the executors and append the result columns.

    The client is selected by the row's `bucket` column, and is None if no bucket has that name.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        clients = {bucket.name: bucket.connect() for bucket in buckets}

        def send_request(row: tuple) -> tuple:
            return request_fn(clients.get(row[0]), *row[1:])

        for batch in batches:
            arguments = zip(
                *(batch[name].to_pylist() for name in ("bucket", *input_cols))
            )
            offset = 0
            for responses in _chunk_responses(
                clients[buckets[0].name].each(send_request, arguments)
            ):
                output_batch = batch.slice(offset, len(responses))
                for field, values in zip(output_schema, zip(*responses)):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                offset += len(responses)
                yield output_batch

    schema = StructType(df.schema.fields + from_arrow_schema(output_schema).fields)
    return df.mapInArrow(process_partition, schema)


def size_from_version(version: str) -> int:
    """Extract the object size in bytes from a version string."""
    return int(version.rpartition(":")[2])


def timestamp_from_version(version: Column | str) -> Column:
    """Extract the modification timestamp from a version column."""
    nanoseconds = F.substring_index(version, ":", 1).cast("long")
    return F.timestamp_micros(F.call_function("div", nanoseconds, F.lit(1_000)))


def _scan_directory(folder: str) -> Iterator[os.DirEntry]:
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(folder) as entries:
        yield from entries


def _chunk_responses(responses: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, num_bytes = [], 0
    for response in responses:
        chunk.append(response)
        num_bytes += sum(len(value) for value in response if isinstance(value, bytes))
        if num_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, num_bytes = [], 0
    if chunk:
        yield chunk


def _entry_from_file_info(name: str, info: fs.FileInfo) -> BucketEntry:
    if info.type in (fs.FileType.NotFound, fs.FileType.Directory):
        return BucketEntry(name)
    updated_at = _EPOCH + timedelta(microseconds=info.mtime_ns // 1_000)
    return BucketEntry(name, updated_at, f"{info.mtime_ns}:{info.size}")
