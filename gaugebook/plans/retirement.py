"""Compact old archived and quarantined reports into a cold storage table.

Millions of small objects cost more to store and list than a few Parquet files. The library never
deletes reports, so this job only copies them: `find_deletable_objects` lists the originals with a
verified copy, each with the version the bucket owner should use as a delete precondition.
"""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join
from gaugebook.folders import materialize, release, create_scratch_folder
from gaugebook.frames import union_all
from gaugebook.functions.names import base_name
from gaugebook.layout import DateMode
from gaugebook.lease import Lease
from gaugebook.operators.extraction import extract_specimens
from gaugebook.schema import BUCKET_OBJECTS_SCHEMA, NON_TIMESTAMP_COLUMNS
from gaugebook.sinks.parts import PartStore
from gaugebook.sinks.tables import ParquetTable, Table
from gaugebook.sources import lab
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.reports import fetch_reports, list_zone, stat_objects

_UPLOAD_KEY = ["name", "updated_at", "sha256"]


class ColdStore:
    """A Parquet table of retired reports (name, updated_at, content), plus a log of each run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(spark, path, BUCKET_OBJECTS_SCHEMA)
        self.runs = PartStore(self.table.folder / "_runs")
        self.lease = Lease(self.table.folder / "_retiring")

    def copies_of(self, uploads: DataFrame) -> DataFrame:
        """Return the key and size of stored reports updated at or after the earliest upload.

        The checksum and size are computed from the stored content.
        """
        (earliest,) = uploads.agg(F.unix_micros(F.min("updated_at"))).first()
        recent = self.table.read().where(
            F.col("updated_at") >= F.timestamp_micros(F.lit(earliest))
        )
        size = F.octet_length("content").cast("long").alias("size_bytes")
        return _with_sha256(recent).select(*_UPLOAD_KEY, size).distinct()


def retire_from_bucket(
    bucket: Bucket,
    results: Table,
    cold_store: ColdStore,
    cutoff: datetime,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Run `retire_reports` on the bucket's processed and failed prefixes.

    Only reports last modified before `cutoff` are downloaded.
    """
    spark = cold_store.table.folder.spark
    zones = {bucket.zones.processed, bucket.zones.failed}
    listing = union_all(list_zone(spark, bucket, zone, inventory) for zone in zones)
    files = fetch_reports(listing.where(F.col("updated_at") < cutoff), bucket)
    return retire_reports(files, results, cold_store, cutoff)


def retire_reports(
    files: DataFrame, results: Table, cold_store: ColdStore, cutoff: datetime
) -> DataFrame:
    """Copy files last modified before `cutoff` into the cold table and record each `action`.

    The action is `unreadable` if the file cannot be read, `held` if any of its specimens are
    missing from the results under its base name (`unstored_rows`), and `retired` otherwise. Test
    timestamps are not compared, and a rejected file has no specimens.

    `size_bytes` and `sha256` are read back from a retired file's copy, and the job fails if a copy
    differs from its original. The job is idempotent: interrupted or repeated runs never store a
    file twice.
    """
    expired = files.where(F.col("updated_at") < cutoff).drop("read_error")
    expired = materialize(
        _with_sha256(expired.withColumnRenamed("source_file", "name"))
    )
    action_sql = "CASE WHEN sha256 IS NULL THEN 'unreadable' WHEN unstored_rows > 0 THEN 'held' END"
    plan = materialize(
        expired.drop("content")
        .join(_count_missing_rows(expired, results), "name", "left")
        .fillna(0, "unstored_rows")
        .withColumn("action", F.coalesce(F.expr(action_sql), F.lit("retired")))
    )
    to_retire = plan.where("action = 'retired'")
    skipped = plan.where("action != 'retired'")
    with cold_store.lease.held():
        to_copy = materialize(
            to_retire.join(cold_store.copies_of(to_retire), _UPLOAD_KEY, "left_anti")
        )
        if not to_copy.isEmpty():
            cold_store.table.append(
                expired.join(to_copy, "name", "left_semi").select(
                    BUCKET_OBJECTS_SCHEMA.names
                )
            )
        integrity_error = F.raise_error(
            F.concat("name", F.lit(" has no intact copy in the cold table"))
        )
        verified = to_retire.join(
            cold_store.copies_of(to_retire), _UPLOAD_KEY, "left"
        ).withColumn("size_bytes", F.coalesce("size_bytes", integrity_error))
        actions = verified.unionByName(skipped.drop("sha256"), allowMissingColumns=True)
        run_log = cold_store.runs.write(str(time.time_ns()), actions)
    release(expired, plan, to_copy)
    return run_log.select(
        "name", "updated_at", "action", "unstored_rows", "size_bytes", "sha256"
    )


def find_deletable_objects(bucket: Bucket, cold_store: ColdStore) -> DataFrame:
    """Return the objects (name, version) that the latest `retire_from_bucket` run retired.

    Objects that have since been deleted or overwritten are excluded.
    """
    if not (runs := cold_store.runs.paths()):
        raise FileNotFoundError(
            f"no retirement has been completed in {cold_store.table.folder.path}"
        )
    retired = cold_store.runs.read([max(runs)]).where("action = 'retired'")
    copied = retired.selectExpr("bucket", "name AS source_file", "version AS copied")
    unchanged = stat_objects(copied, bucket).where("version = copied")
    return unchanged.selectExpr("source_file AS name", "version")


def retire_archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire reports processed before October 2025 to a scratch table and return their actions."""
    cold_store = ColdStore(spark, create_scratch_folder(spark, "cold").path)
    results = lab.table(spark, data_dir, "specimen_results")
    cutoff = datetime(2025, 10, 1, tzinfo=UTC)
    return retire_reports(
        lab.read_processed_reports(spark, data_dir), results, cold_store, cutoff
    )


def _count_missing_rows(files: DataFrame, results: Table) -> DataFrame:
    """Count, per `name`, the specimens missing from the results under that file's base name."""
    join_keys = ["base_name", *NON_TIMESTAMP_COLUMNS]
    base_name_col = base_name("source_file").alias("base_name")
    files = files.selectExpr("name AS source_file", "content")
    stored = results.read().select(base_name_col, *NON_TIMESTAMP_COLUMNS)
    candidates = lookup_join(
        stored, files.select(base_name_col).distinct(), ["base_name"], "left_semi"
    )
    specimens = extract_specimens(files, results.layout, DateMode.INFERRED).select(
        "*", base_name_col
    )
    return (
        lookup_join(specimens, candidates.distinct(), join_keys, "left_anti")
        .groupBy(F.col("source_file").alias("name"))
        .agg(F.count("*").alias("unstored_rows"))
    )


def _with_sha256(files: DataFrame) -> DataFrame:
    return files.withColumn("sha256", F.sha2("content", 256))
