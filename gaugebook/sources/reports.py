"""List and download report files on the executors, without collecting listings to the driver."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugebook.functions.names import is_csv
from gaugebook.session import get_parallelism
from gaugebook.sources.bucket import (
    Bucket,
    BucketClient,
    BucketEntry,
    map_bucket_requests,
)

_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "updated_at": pa.timestamp("us", "UTC"),
        "version": pa.string(),
    }
)
_DOWNLOAD_SCHEMA = pa.schema(
    dict(
        version=pa.string(),
        content=pa.binary(),
        read_error=pa.string(),
        overtaken=pa.bool_(),
    )
)

# Folders are repartitioned across all tasks after each of the top levels (rig, then month or run),
# so that a high-volume rig does not skew most of the listing onto one task.
_PARALLEL_LISTING_DEPTH = 2
_FOLDERS_PER_BATCH = 32
_ENTRIES_PER_BATCH = 10_000


def scan_reports(
    spark: SparkSession, bucket: Bucket, inventory: DataFrame | None = None
) -> DataFrame:
    """List and download all pending reports recursively, including empty and hidden files."""
    return fetch_reports(list_pending_reports(spark, bucket, inventory), bucket)


def list_pending_reports(
    spark: SparkSession, bucket: Bucket, inventory: DataFrame | None = None
) -> DataFrame:
    """List the pending reports in the watch zone. See `list_zone` for details."""
    return list_zone(spark, bucket, bucket.zones.watch, inventory)


def list_zone(
    spark: SparkSession, bucket: Bucket, prefix: str, inventory: DataFrame | None = None
) -> DataFrame:
    """List the reports (bucket, source_file, updated_at, version) under one of the zone prefixes.

    Each folder is paginated by a single task, while metadata lookups are spread over all tasks.
    To skip the listing, pass the object store's `inventory` table (name). Its names are also
    checked against the store, so the inventory may be stale.
    """
    if inventory is not None:
        return look_up_reports(inventory.select("name").distinct(), bucket, prefix)
    root_folder = spark.range(1, numPartitions=1).select(
        F.lit(get_prefix_folder(prefix)).alias("name")
    )
    return list_reports(root_folder, bucket, prefix)


def look_up_reports(names: DataFrame, bucket: Bucket, prefix: str) -> DataFrame:
    """Filter `names` (name), which may be a stream, to existing reports in the zone `prefix`."""
    name = F.col("name")
    candidates = names.where(name.startswith(prefix) & is_csv(name))
    for zone in _get_nested_zones(bucket, prefix):
        candidates = candidates.where(~name.startswith(zone))
    objects = candidates.select(
        F.lit(bucket.name).alias("bucket"), name.alias("source_file")
    )
    return stat_objects(objects, bucket).where("version IS NOT NULL")


def stat_objects(objects: DataFrame, bucket: Bucket) -> DataFrame:
    """Add the `updated_at` and `version` of each object (bucket, source_file); null if absent."""
    return map_bucket_requests(
        repartition_files(objects),
        [bucket],
        _stat,
        ["source_file"],
        _LISTING_SCHEMA.remove(0),
    )


def list_reports(folders: DataFrame, bucket: Bucket, prefix: str) -> DataFrame:
    """List the reports in the zone `prefix` under `folders` (name), which may be a stream."""
    name = F.col("name")
    tasks = get_parallelism(folders.sparkSession)
    is_folder = name.endswith("/") | (name == "")
    entries = folders.selectExpr(
        "name", "timestamp(NULL) AS updated_at", "string(NULL) AS version"
    )
    for levels in (*[1] * _PARALLEL_LISTING_DEPTH, math.inf):
        walk_folders = partial(walk, bucket=bucket, prefix=prefix, levels=levels)
        expanded = _expand_entries(entries, is_folder, bucket, walk_folders)
        entries = expanded.where(is_folder | is_csv(name)).repartition(tasks, "name")
    lacks_metadata = F.col("version").isNull()
    with_metadata = _expand_entries(
        entries, lacks_metadata, bucket, lambda client, names: client.describe(names)
    )
    return _to_listing(with_metadata.where(~lacks_metadata), bucket)


def fetch_reports(
    objects: DataFrame, *buckets: Bucket, tasks: int | None = None
) -> DataFrame:
    """Add the `version` and `content` of each object (bucket, source_file), or its `read_error`.

    A read error affects only that file. `version` is null if the object does not exist in
    `buckets`. An object that is overwritten after listing or during the read is dropped: its
    content could belong to either version, and the new version is processed separately.
    """
    listed_version = (
        F.col("version") if "version" in objects.columns else F.lit(None).cast("string")
    )
    repartitioned = repartition_files(
        objects.withColumn("listed_version", listed_version).drop("version"), tasks
    )
    fetched = map_bucket_requests(
        repartitioned,
        buckets,
        _download,
        ["source_file", "listed_version"],
        _DOWNLOAD_SCHEMA,
    )
    return fetched.where("NOT overtaken").drop("listed_version", "overtaken")


def hash_reports(objects: DataFrame, *buckets: Bucket) -> DataFrame:
    """Like `fetch_reports`, but return each object's `sha256` instead of its content."""
    files = fetch_reports(objects, *buckets)
    return files.withColumn("sha256", F.sha2("content", 256)).drop("content")


def repartition_files(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition files across `tasks` (default: all), as Spark cannot see the per-row I/O cost."""
    return files.repartition(
        tasks or get_parallelism(files.sparkSession), "source_file"
    )


def get_prefix_folder(prefix: str) -> str:
    """Return the deepest folder that contains every name with this prefix."""
    return prefix[: prefix.rfind("/") + 1]


def walk(
    client: BucketClient, folders: list[str], bucket: Bucket, prefix: str, levels: float
) -> Iterator[BucketEntry]:
    """Yield a zone's objects up to `levels` below `folders`, and the folders at the depth limit."""
    nested_zones = _get_nested_zones(bucket, prefix)
    for folder_batch in batched(folders, _FOLDERS_PER_BATCH):
        subfolders = []
        for listing in client.each(client.entries, folder_batch):
            for entry in listing:
                if not entry.name.startswith(prefix) or entry.name.startswith(
                    nested_zones
                ):
                    continue
                if entry.is_folder and levels > 1:
                    subfolders.append(entry.name)
                else:
                    yield entry
        yield from walk(client, subfolders, bucket, prefix, levels - 1)


def _expand_entries(
    entries: DataFrame,
    predicate: Column,
    bucket: Bucket,
    fetch_entries: Callable[[BucketClient, list[str]], Iterable[BucketEntry]],
) -> DataFrame:
    """Replace the entries matching `predicate` with the `fetch_entries` results for their names."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = bucket.connect()
        for batch in batches:
            yield batch.filter(pc.invert(batch["chosen"])).drop_columns("chosen").cast(
                _LISTING_SCHEMA
            )
            fetched = fetch_entries(
                client, batch["name"].filter(batch["chosen"]).to_pylist()
            )
            for entry_batch in batched(fetched, _ENTRIES_PER_BATCH):
                yield pa.record_batch(list(zip(*entry_batch)), schema=_LISTING_SCHEMA)

    return entries.withColumn("chosen", predicate).mapInArrow(
        expand_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def _get_nested_zones(bucket: Bucket, prefix: str) -> tuple[str, ...]:
    other_zones = {bucket.zones.processed, bucket.zones.failed} - {prefix}
    return tuple(zone for zone in other_zones if zone.startswith(prefix))


def _download(client: BucketClient | None, name: str, before: str | None) -> tuple:
    content, error, after = None, None, before
    try:
        after = before = client and (before or client.stat(name).version)
        content = before and client.read(name)
    except OSError as exc:
        error = str(exc)
    if before:
        try:
            after = client.stat(name).version
        except OSError as exc:
            content, error = None, str(exc)
    if after is None:
        return None, None, error or "no such object", False
    return after, content, error, after != before


def _stat(client: BucketClient, name: str) -> tuple:
    entry = client.stat(name)
    return entry.updated_at, entry.version


def _to_listing(entries: DataFrame, bucket: Bucket) -> DataFrame:
    return entries.select(
        F.lit(bucket.name).alias("bucket"),
        F.col("name").alias("source_file"),
        "updated_at",
        "version",
    )
