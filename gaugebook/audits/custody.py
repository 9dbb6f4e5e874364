"""Verify the integrity of archived and quarantined reports.

Repairs, restores, rollbacks and migrations all re-read archived reports and assume they are intact.
The journal records each upload's SHA-256 and stored name, so an edited, overwritten or deleted file
can be detected before one of those jobs needs it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.folders import materialize
from gaugebook.frames import union_all
from gaugebook.plans.ingestion import Ingestion
from gaugebook.plans.retirement import ColdStore
from gaugebook.plans.rollback import find_vacated_archive_names
from gaugebook.sources.reports import hash_reports, list_zone

_LOCATION_KEYS = ["bucket", "name"]

# `is_present` is null for an object that was overwritten while it was being read.
_VERDICT_SQL = """CASE
    WHEN is_present IS NULL THEN 'altered'
    WHEN NOT is_present THEN if(is_retired, 'retired', 'missing')
    WHEN found_sha256 IS NULL THEN 'unreadable'
    WHEN sha256 IS NULL THEN 'unread'
    WHEN sha256 = found_sha256 THEN 'intact'
    ELSE 'altered'
END"""


def verify_archive(
    ingestion: Ingestion,
    cold_store: ColdStore | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Return a `verdict` per report (bucket, name) that is, or should be, archived or quarantined.

    - intact: the content matches what was ingested;
    - altered: the content differs from what was ingested;
    - missing: not found in the object store;
    - retired: not found in the object store, but `cold_store` has a copy;
    - unreadable: cannot currently be read;
    - unread: unreadable at ingestion but readable now, so a retry may load it;
    - unrecorded: not expected by the journal. These reports are listed but not downloaded.

    All rows except unrecorded ones include `source_file` and `processed_at`. The check is read-only
    and acquires no lease, so files moved by a concurrent job may appear as missing or unrecorded.
    Pass `inventory` to avoid listing the main bucket.
    """
    expected = materialize(get_expected_uploads(ingestion))
    objects = expected.selectExpr("bucket", "name AS source_file")
    actual = hash_reports(objects, *ingestion.buckets).selectExpr(
        "bucket",
        "source_file AS name",
        "version IS NOT NULL AS is_present",
        "sha256 found_sha256",
    )
    joined = _with_retired_flag(expected, cold_store).join(
        actual, _LOCATION_KEYS, "left"
    )
    verdicts = joined.selectExpr(
        *_LOCATION_KEYS, f"{_VERDICT_SQL} AS verdict", "source_file", "processed_at"
    )
    unrecorded = _list_stored_reports(ingestion, inventory).join(
        expected, _LOCATION_KEYS, "left_anti"
    )
    return verdicts.unionByName(
        unrecorded.withColumn("verdict", F.lit("unrecorded")), allowMissingColumns=True
    )


def get_expected_uploads(ingestion: Ingestion) -> DataFrame:
    """Return the upload (source_file, processed_at, sha256) the journal expects at each location.

    This is the latest upload moved there, unless a retry or rollback has since moved it elsewhere.
    """
    moves = ingestion.outcomes().where("stored_as IS NOT NULL")
    upload_sql = "struct(source_file, processed_at, sha256) AS upload"
    additions = moves.selectExpr(
        "bucket", "stored_as AS name", "processed_at AS time", upload_sql
    )
    in_quarantine = F.col("source_file").startswith(ingestion.bucket.zones.failed)
    retried = moves.where(in_quarantine & (F.col("source_file") != F.col("stored_as")))
    removals = retried.selectExpr(
        "bucket", "source_file AS name", "processed_at AS time"
    ).union(
        find_vacated_archive_names(ingestion).select(
            F.lit(ingestion.bucket.name), "name", "planned_at"
        )
    )
    return (
        additions.unionByName(removals, allowMissingColumns=True)
        .groupBy(_LOCATION_KEYS)
        .agg(F.max(F.struct("time", "upload"))["upload"].alias("upload"))
        .where("upload IS NOT NULL")
        .select(*_LOCATION_KEYS, "upload.*")
    )


def _with_retired_flag(uploads: DataFrame, cold_store: ColdStore | None) -> DataFrame:
    if cold_store is None or not cold_store.runs.paths():
        return uploads.withColumn("is_retired", F.lit(False))
    runs = cold_store.runs.read(schema="name string, sha256 string, action string")
    retired = runs.where("action = 'retired'").selectExpr(
        "name", "sha256", "true AS is_retired"
    )
    return uploads.join(retired.distinct(), ["name", "sha256"], "left")


def _list_stored_reports(
    ingestion: Ingestion, inventory: DataFrame | None
) -> DataFrame:
    zones = {ingestion.bucket.zones.processed, ingestion.bucket.zones.failed}
    listings = (
        list_zone(
            ingestion.spark,
            bucket,
            zone,
            inventory if bucket is ingestion.bucket else None,
        )
        for bucket in ingestion.buckets
        for zone in zones
    )
    return union_all(listings).selectExpr("bucket", "source_file AS name")
