"""Results table implementations backed by a Parquet folder or a Spark catalog."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gaugebook.folders import Folder, create_scratch_folder
from gaugebook.functions.clock import rig_month
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout, TemplateChange
from gaugebook.lease import Lease
from gaugebook.schema import SPECIMEN_RESULTS_SCHEMA
from gaugebook.sinks.table_log import REWRITES, Operation, TableLog, Version

TEST_MONTH_COLUMN = "test_month"
DATA_FILE_COLUMN = "data_file"

# Table property that records changes to the report template.
TEMPLATE = "template"

_APPENDED_PREFIX = "appended-"

# With the v2 committer, tasks commit their own files. Nothing is renamed at job commit, so a job
# cannot publish files left behind by a killed one.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Table(Protocol):
    """The interface that ingestion requires of a specimen results table."""

    @property
    def layout(self) -> ReportLayout:
        """The layout used to parse reports for this table."""

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""

    def append(self, rows: DataFrame) -> object:
        """Append rows, blocking until they are stored."""


@dataclass(frozen=True)
class Snapshot:
    """A table at a specific version, read in a single scan regardless of its history."""

    folder: Folder
    version: Version
    declared_schema: StructType | None

    @property
    def template(self) -> TemplateChange:
        return TemplateChange(**self.version.properties.get(TEMPLATE, {}))

    @property
    def schema(self) -> StructType | None:
        """The declared schema plus any added columns, which read as null from older files."""
        added_fields = (
            StructField(name, DoubleType()) for name in self.template.added_columns
        )
        return self.declared_schema and StructType(
            [*self.declared_schema, *added_fields]
        )

    @cached_property
    def is_by_month(self) -> bool:
        return any(f"{TEST_MONTH_COLUMN}=" in name for name in self.version.files)

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, with a `data_file` column identifying the file that contains each."""
        short_name = F.substring_index("_metadata.file_path", "/", -self._name_parts)
        return self.scan(self.version.files).select(
            "*", short_name.alias(DATA_FILE_COLUMN)
        )

    def file_sizes(self, threshold_bytes: int) -> dict[str, int]:
        """Return the size of each `data_file` smaller than `threshold_bytes`, without opening it."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        files_df = reader.load(
            sorted(map(self.path_of, self.version.files)), "binaryFile"
        )
        name = F.substring_index("path", "/", -self._name_parts)
        size = F.col("length")
        return dict(files_df.where(size < threshold_bytes).select(name, size).collect())

    def in_files(self, files: Collection[str]) -> DataFrame:
        """Read only the given files, named as returned by `data_files`."""
        return self.scan(self.full_names(files))

    def full_names(self, files: Collection[str]) -> set[str]:
        """Resolve short names from `data_files` to the full names listed in the version."""
        short_names = set(files)
        num_parts = self._name_parts
        paths = ((name, self.path_of(name).split("/")) for name in self.version.files)
        return {
            name for name, path in paths if "/".join(path[-num_parts:]) in short_names
        }

    def scan(self, names: Iterable[str], schema: StructType | None = None) -> DataFrame:
        """Read files by their full names, whether or not they are still live."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        if schema := schema or self.schema:
            reader = reader.schema(schema)
        return reader.parquet(*sorted(map(self.path_of, names)))

    def path_of(self, name: str) -> str:
        return name if ":/" in name else (self.folder / name).path

    @property
    def _name_parts(self) -> int:
        return 2 if self.is_by_month else 1


class ParquetTable:
    """A Parquet folder with a transaction log, optionally partitioned by test month.

    Every append and rewrite commits a version, numbered from 0. While the table is append-only, any
    tool can read the folder and add files to it. Rewrites never modify existing files; they write
    new ones under `_versions`, either as a full rewrite or as a patch that replaces some data files.
    After a rewrite, the table must be read through this class.

    A table may start as a shallow clone of an `origin` table, which it reads but never modifies.
    Pass `schema=None` to read a derived table, such as the revision history, with its own schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = SPECIMEN_RESULTS_SCHEMA,
        origin: ParquetTable | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self.log = TableLog(self.folder / "_log")
        self._root = self.folder.qualified()
        self._lease = Lease(self.folder / "_lease")
        self._schema = schema
        self._origin = origin

    @property
    def location(self) -> Folder:
        """The target folder for appends: that of the last full rewrite, or else the table root."""
        return self._location_of(self._committed())

    @property
    def properties(self) -> Mapping[str, object]:
        """The table properties that jobs have committed along with the data."""
        return self._committed().properties

    @property
    def layout(self) -> ReportLayout:
        """The default report layout with this table's template changes applied."""
        return replace(DEFAULT_LAYOUT, changes=self._view(self._committed()).template)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of an earlier version."""
        if version is None and _is_plain_folder(committed := self._committed()):
            return _read_folder(
                self._location_of(committed), self._view(committed).schema
            )
        return self.snapshot(version).rows.drop(DATA_FILE_COLUMN)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version or the current state, as a base for `patch`."""
        if version is not None:
            return self._view(self.log.at(version))
        committed = self._committed()
        return self._view(
            replace(committed, files=committed.files | self._unlogged(committed))
        )

    def stream(self, files_per_trigger: int | None = None) -> DataFrame:
        """Stream the current rows, followed by all subsequent appends.

        The stream cannot retract rows, so it fails once the table is rewritten, whether it is
        running at the time or restarted later. Use `streaming.changes` to follow rewrites as well.
        A `merge` does not fail the stream, which keeps reading the pre-merge files.
        """
        spark = self.folder.spark
        start = self._start_of_stream()
        reader = spark.readStream.schema(start.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        external_paths = [
            start.path_of(name) for name in _list_external_files(start.version)
        ]
        rows = reader.parquet(
            _build_glob_pattern(
                [start.path_of(start.version.location), *external_paths]
            )
        )
        if self.folder.is_file():
            return rows
        if start.version.replaced:
            rows = _exclude_files(rows, map(start.path_of, start.version.replaced))
        rewrites = self.log.stream().where(F.col("operation").isin(*map(str, REWRITES)))
        rewrite_guard = partial(_fail_on_rewrites, known=start.version.number)
        return rows.union(rewrites.mapInArrow(rewrite_guard, start.schema))

    def append(self, rows: DataFrame, base: Snapshot | None = None) -> DataFrame:
        """Append rows as one version and return a DataFrame that reads the written files.

        If `base` is given and the table has since been rewritten, raise without appending. Files
        published by an interrupted append are kept and included in the next version.
        """
        with self._lease.held():
            current = (
                self.adopt_files()
                if self.log.latest().number < 0
                else self._committed()
            )
            if base:
                _check_not_rewritten(current, base.version)
            basename = f"{_APPENDED_PREFIX}{secrets.token_hex(4)}"
            writer = _build_writer(rows, self._view(current).is_by_month).options(
                **_COMMITTER_V2_OPTIONS
            )
            writer.option("mapreduce.output.basename", basename).parquet(
                self._location_of(current).path
            )
            new_version = self._commit(
                current.then(Operation.APPEND, self._unlogged(current))
            )
        return self._view(new_version).scan(
            (name for name in new_version.added if basename in name), rows.schema
        )

    def replace(
        self,
        rows: DataFrame,
        by_month: bool = False,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `rows`, unless `check` raises on the written rows.

        Existing partitioning by month is preserved. `rows` may be derived from the table itself, in
        which case a concurrent change aborts the commit to prevent a lost update.
        """
        base = self.snapshot()
        by_month = by_month or ("timestamp_start" in rows.columns and base.is_by_month)
        location, files = self._write_aside(rows, by_month)
        written_df = _read_folder(self.folder / location, rows.schema)
        if check:
            check(written_df)
        with self._lease.held():
            current = self._adopt(self._unlogged(self._committed()))
            _check_not_rewritten(current, base.version, base.version.files)
            is_compaction = False
            if current.files:
                current_df = self.read()
                if (
                    0
                    < (num_shared := _count_shared_files(rows, current_df))
                    < len(current.files)
                ):
                    raise RuntimeError(
                        "rows were appended during the rewrite; run it again"
                    )
                is_compaction = num_shared and rows.sameSemantics(current_df)
            operation = Operation.COMPACT if is_compaction else Operation.REPLACE
            origin_properties = self._origin and self._origin.properties
            self._commit(
                current.then(
                    operation, files, current.files, location, origin_properties
                )
            )
        return written_df

    def patch(
        self,
        base: Snapshot,
        files: Collection[str],
        rows: DataFrame,
        properties: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Atomically replace `files` with `rows` and return a DataFrame that reads the new files.

        Other files and any rows appended since `base` are unaffected. `properties` must be
        JSON-serializable and are stored in the same commit.
        """
        location, added = self._write_aside(rows, base.is_by_month)
        self._swap(Operation.PATCH, base, files, added, properties)
        return _read_folder(self.folder / location, rows.schema)

    def exchange(
        self,
        base: Snapshot,
        files: Collection[str],
        retained_df: DataFrame,
        deleted_df: DataFrame,
        inserted_df: DataFrame | None = None,
    ) -> Version:
        """Commit a patch that splits `files` into retained and deleted rows and inserts new ones.

        The version records the inserted and deleted rows, so change streams never read the
        retained ones.
        """

        def stage(rows: DataFrame) -> list[str]:
            return self._write_aside(rows, base.is_by_month)[1]

        delta = {
            "gained": [] if inserted_df is None else stage(inserted_df),
            "lost": [],
        }
        added = delta["gained"]
        if files:
            added, delta["lost"] = [*added, *stage(retained_df)], stage(deleted_df)
        return self._swap(Operation.PATCH, base, files, added, delta=delta)

    def merge(
        self,
        base: Snapshot,
        files: Collection[str],
        rows: DataFrame,
        check: Callable[[DataFrame], None],
    ) -> Version:
        """Compact `files` by replacing them with `rows`, unless `check` raises on the written rows.

        `rows` must be exactly the rows of those files. Because no data changes, this does not
        conflict with streams or with patches of other files.
        """
        location, added = self._write_aside(rows, base.is_by_month)
        check(_read_folder(self.folder / location, rows.schema))
        return self._swap(Operation.MERGE, base, files, added)

    def adopt_files(self) -> Version:
        """Commit any files that external tools have added to the folder as a new version.

        Readers see such files immediately, but change streams see them only after this call or the
        next write.
        """
        with self._lease.held():
            committed = self._committed()
            untracked = self._unlogged(committed)
            if committed.number >= 0:
                untracked = {name for name in untracked if _APPENDED_PREFIX not in name}
            return self._adopt(untracked)

    def _swap(
        self,
        operation: Operation,
        base: Snapshot,
        files: Collection[str],
        added: Iterable[str],
        properties: Mapping[str, object] | None = None,
        delta: Mapping[str, list[str]] | None = None,
    ) -> Version:
        with self._lease.held():
            current = self._adopt(self._unlogged(self._committed()))
            removed = base.full_names(files)
            _check_not_rewritten(current, base.version, removed)
            return self._commit(
                current.then(operation, added, removed, None, properties, delta)
            )

    def _start_of_stream(self) -> Snapshot:
        """Return the last rewrite, or else the first version. Later versions only append rows."""
        latest = self._committed()
        if latest.number < 0:
            return self._view(latest)
        start = self._view(self.log.at(max(latest.rewritten_in, 0)))
        merge_inputs = replace(latest, files=latest.replaced - start.version.replaced)
        merge_outputs = set(_list_external_files(merge_inputs)) - start.version.files
        # A file stream silently skips missing files, so plan a batch scan to fail fast on them.
        start.scan(merge_inputs.files - merge_outputs)
        return start

    def _adopt(self, found: Collection[str]) -> Version:
        committed = self._committed()
        if committed.number < 0:
            committed, found = replace(committed, files=frozenset()), {
                *committed.files,
                *found,
            }
        return (
            self._commit(committed.then(Operation.APPEND, found))
            if found
            else committed
        )

    def _commit(self, version: Version) -> Version:
        self._lease.check()
        return self.log.commit(version)

    def _committed(self) -> Version:
        """Return the latest version, or the origin's current state before the first commit."""
        if (version := self.log.latest()).number >= 0 or not self._origin:
            return version
        origin = self._origin.snapshot()
        files = frozenset(map(origin.path_of, origin.version.files))
        return Version(files=files, properties=origin.version.properties)

    def _unlogged(self, version: Version) -> frozenset[str]:
        """Return the files in the append location that `version` does not track."""
        if self.folder.is_file():
            return frozenset([self._root.path])
        listed_files = (
            version.location + name for name in self._location_of(version).data_files()
        )
        return frozenset(listed_files) - version.files - version.replaced

    def _write_aside(self, rows: DataFrame, by_month: bool) -> tuple[str, list[str]]:
        """Stage rows in a subfolder not yet visible to readers; return its location and files."""
        folder = (self.folder / "_versions").make_workspace("rows")
        _build_writer(rows, by_month).parquet(folder.path)
        location = f"_versions/{folder.name}/"
        return location, [location + name for name in folder.data_files()]

    def _location_of(self, version: Version) -> Folder:
        return (
            self.folder / version.location.rstrip("/")
            if version.location
            else self.folder
        )

    def _view(self, version: Version) -> Snapshot:
        return Snapshot(self._root, version, self._schema)


class CatalogTable:
    """A table in a Spark catalog, including any warehouse that has a catalog connector."""

    layout = DEFAULT_LAYOUT

    def __init__(
        self, spark: SparkSession, name: str, provider: str = "parquet"
    ) -> None:
        self._spark = spark
        self._name = name
        self._provider = provider

    def read(self) -> DataFrame:
        if not self._spark.catalog.tableExists(self._name):
            return self._spark.createDataFrame([], SPECIMEN_RESULTS_SCHEMA)
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name).select(*SPECIMEN_RESULTS_SCHEMA.names)

    def append(self, rows: DataFrame) -> None:
        if self._spark.catalog.tableExists(self._name):
            rows.select(*self._spark.table(self._name).columns).write.insertInto(
                self._name
            )
        else:
            rows.write.format(self._provider).saveAsTable(self._name)


def month_partition_value() -> Column:
    """Return the partition column expression for a compacted table."""
    return F.coalesce(rig_month("timestamp_start"), F.lit("unknown")).alias(
        TEST_MONTH_COLUMN
    )


def data_files(rows: DataFrame) -> list[str]:
    """Collect the files that contain these `Snapshot` rows, bounded by the version's file list."""
    return list(
        map(
            unquote,
            rows.select(DATA_FILE_COLUMN)
            .distinct()
            .toArrow()[DATA_FILE_COLUMN]
            .to_pylist(),
        )
    )


def create_scratch_table(
    spark: SparkSession, purpose: str, origin: ParquetTable | None = None
) -> ParquetTable:
    """Create a temporary table on shared storage that lasts until the application ends."""
    return ParquetTable(
        spark, create_scratch_folder(spark, purpose).path, origin=origin
    )


def append_results(
    specimens: DataFrame, table: Table, retry_of: datetime | None = None
) -> int:
    """Append specimens to the results table and return the number of rows added.

    To retry an append that may have partially or fully succeeded, pass the `processed_at` of its
    rows as `retry_of`. Only the missing rows are added, so retries are idempotent for any table.
    """
    if retry_of is not None:
        existing_df = table.read().where(F.col("processed_at") == retry_of)
        specimens = specimens.exceptAll(existing_df.select(specimens.columns))
    if specimens.isEmpty():
        if retry_of is not None:
            # The first attempt may have published all its files without committing a version.
            table.append(specimens.limit(0))
        return 0
    observation = Observation()
    table.append(specimens.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def _check_not_rewritten(
    current: Version, base: Version, files: Iterable[str] = ()
) -> None:
    """Raise on a rewrite since `base`. A merge conflicts only if it removed any of `files`."""
    if current.rewritten_in != base.rewritten_in or not current.files.issuperset(files):
        raise RuntimeError("the table was rewritten meanwhile; run the job again")


def _list_external_files(version: Version) -> list[str]:
    """Return the live files that came from a patch or the origin table."""
    return [
        name
        for name in version.files
        if ":/" in name or name.removeprefix(version.location).startswith("_versions/")
    ]


def _is_plain_folder(version: Version) -> bool:
    return not version.replaced and not _list_external_files(version)


def _build_writer(rows: DataFrame, by_month: bool) -> DataFrameWriter:
    if not by_month:
        return rows.write.mode("append")
    # Rebalance to get evenly sized files and to spread a skewed month across many tasks.
    rebalanced_df = rows.select("*", month_partition_value()).hint(
        "rebalance", TEST_MONTH_COLUMN
    )
    return rebalanced_df.write.mode("append").partitionBy(TEST_MONTH_COLUMN)


def _read_folder(folder: Folder, schema: StructType | None) -> DataFrame:
    reader = folder.spark.read if schema is None else folder.spark.read.schema(schema)
    return reader.parquet(*([folder.path] if folder.exists() else [])).drop(
        TEST_MONTH_COLUMN
    )


def _build_glob_pattern(paths: list[str]) -> str:
    """Combine paths into one glob, since a file stream accepts neither a list nor a plain file."""
    paths = [path.rstrip("/") for path in paths]
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    alternatives = (path.removeprefix(parent).replace(",", r"\,") for path in paths)
    return f"{parent}{{{','.join(alternatives)}}}"


def _exclude_files(rows: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Filter the given files out of a file stream, matching on parent folder and file name."""
    excluded_files = pa.table(
        {DATA_FILE_COLUMN: ["/".join(path.split("/")[-2:]) for path in paths]}
    )
    encoded_name = F.substring_index("_metadata.file_path", "/", -2)
    keyed_df = rows.withColumn(
        DATA_FILE_COLUMN,
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
    )
    filtered_df = keyed_df.join(
        rows.sparkSession.createDataFrame(excluded_files), DATA_FILE_COLUMN, "left_anti"
    )
    return filtered_df.drop(DATA_FILE_COLUMN)


def _fail_on_rewrites(
    batches: Iterator[pa.RecordBatch], known: int
) -> Iterator[pa.RecordBatch]:
    """Raise on any rewrite, except those up to the start version `known` in the first micro-batch."""
    is_first_batch = TaskContext.get().getLocalProperty("streaming.sql.batchId") == "0"
    for number in (
        number for batch in batches for number in batch["number"].to_pylist()
    ):
        if number > known or not is_first_batch:
            raise RuntimeError(
                f"version {number} rewrote the table; start with a new checkpoint"
            )
    yield from ()


def _count_shared_files(rows: DataFrame, table: DataFrame) -> int:
    """Count the input files common to both DataFrames, keeping the file names in the JVM."""
    dfs = rows, table, rows.select(F.lit(0)).union(table.select(F.lit(0)))
    num_source_files, num_table_files, num_union_files = (
        len(df._jdf.inputFiles()) for df in dfs
    )
    return num_source_files + num_table_files - num_union_files
