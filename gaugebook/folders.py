"""Hadoop FileSystem helpers, and scratch space on the cluster's shared storage."""

from __future__ import annotations

import json
import re
import secrets
import tempfile
import time
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gaugebook.session import overridden

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_JSON_MAPPER_CLASS = "com.fasterxml.jackson.databind.ObjectMapper"

_scratch_tables: WeakKeyDictionary[DataFrame, Workspace] = WeakKeyDictionary()


@dataclass(frozen=True)
class Folder:
    """A folder accessed with the same connector and credentials as Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        filesystem, path = self._resolved
        return filesystem.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        filesystem, path = self._resolved
        return filesystem.isFile(path)

    def qualified(self) -> Folder:
        """Qualify the path with Spark's default scheme, so other clients resolve it identically."""
        if re.match(r"[\w+.-]+:/", self.path):
            return self
        filesystem, path = self._resolved
        return Folder(self.spark, filesystem.makeQualified(path).toString())

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted names of direct children matching a glob; empty for a missing folder."""
        filesystem, path = self._resolved
        if not filesystem.exists(path):
            return []
        glob_filter = self._glob(pattern)
        return sorted(
            entry.getPath().getName()
            for entry in filesystem.listStatus(path, glob_filter)
        )

    def data_files(self) -> list[str]:
        """Recursively list the files that Spark would read, as paths relative to the folder."""
        filesystem, path = self._resolved
        if not filesystem.exists(path):
            return []
        reader = self.spark.read.option("recursiveFileLookup", True)
        uris = reader.text(self.path)._jdf.inputFiles()
        # Serialize to one JSON string in the JVM to avoid a Py4J call per file.
        listing = json.loads(
            getattr(self.spark._jvm, _JSON_MAPPER_CLASS)().writeValueAsString(uris)
        )
        root = filesystem.makeQualified(path).toUri().getPath().rstrip("/") + "/"
        return [unquote(urlsplit(uri).path).removeprefix(root) for uri in listing]

    def modified_in_subfolders(self, name: str) -> dict[str, float]:
        """Map each subfolder containing file `name` to its modification time in epoch seconds."""
        filesystem, _ = self._resolved
        glob_filter, mtimes = self._glob(name), {}
        for folder in self.names():
            try:
                for file in filesystem.listStatus(
                    (self / folder)._hadoop_path(), glob_filter
                ):
                    mtimes[folder] = file.getModificationTime() / 1_000
            except Py4JJavaError:
                # The subfolder may have been deleted concurrently by its owner.
                if (self / folder / name).exists():
                    raise
        return mtimes

    def read_text(self, name: str) -> str:
        filesystem, path = (self / name)._resolved
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        filesystem, path = (self / name)._resolved
        with closing(filesystem.create(path, True)) as stream:
            stream.write(text.encode())

    def touch(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        filesystem, path = (self / name)._resolved
        filesystem.create(path, False).close()

    def move_files(self, names: list[str], target: Folder) -> None:
        """Move files to `target`, keeping their names."""
        filesystem, target_path = target._resolved
        filesystem.mkdirs(target_path)
        for name in names:
            if not filesystem.rename(
                (self / name)._hadoop_path(), (target / name)._hadoop_path()
            ):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

    def make_workspace(self, prefix: str) -> Workspace:
        """Create a uniquely named subfolder. Names with the same prefix sort by creation time."""
        name = f"{prefix}-{time.time_ns():x}{secrets.token_hex(8)}"
        workspace = Workspace(self.spark, (self / name).path)
        filesystem, path = workspace._resolved
        filesystem.mkdirs(path)
        return workspace

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _glob(self, pattern: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)

    @cached_property
    def _resolved(self):
        path = self._hadoop_path()
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


class Workspace(Folder):
    """A folder created by this run. The library never deletes any other kind of folder."""

    def discard(self) -> None:
        """Delete the folder immediately."""
        filesystem, path = self._resolved
        filesystem.delete(path, True)
        # Otherwise a streaming query would accumulate delete-on-exit entries from every trigger.
        filesystem.cancelDeleteOnExit(path)

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        filesystem, path = self._resolved
        filesystem.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory, used for data that must survive executor loss."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gaugebook-"))
        path = context.getCheckpointDir()
    return Folder(spark, path).qualified()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Workspace:
    """Create a folder on shared storage that is deleted when the application exits."""
    workspace = get_shared_folder(spark).make_workspace(prefix)
    workspace.discard_on_exit()
    return workspace


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = frame.sparkSession
    workspace = create_scratch_folder(spark, "step")
    path = (workspace / "rows").path
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[table] = workspace
    return table


def materialize_and_measure(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like `materialize`, but also return the values of `aggregates`, observed in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates))
    return materialize(frame.observe(observation, *metrics)), list(
        observation.get.values()
    )


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _scratch_tables.pop(table).discard()
