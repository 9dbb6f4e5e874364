"""Reconcile storage notifications with ingestion outcomes to find uploads that were never read.

Ingestion sees only the current version of an object. A pending upload may be overwritten or
deleted, for example by a store that moves the previous version with a copy and delete. Its
notification then looks like a duplicate delivery, and no error is raised. Upload timestamps
distinguish the two cases.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.joins import salted_join
from gaugebook.distributed.running import as_of_join
from gaugebook.folders import materialize
from gaugebook.frames import union_all
from gaugebook.layout import DEFAULT_ZONES, Zones
from gaugebook.operators.events import filter_watch_scope
from gaugebook.plans.ingestion import Ingestion
from gaugebook.sources import lab
from gaugebook.sources.bucket import Bucket, timestamp_from_version
from gaugebook.sources.reports import stat_objects

# Some stores report object timestamps in whole seconds but notification timestamps more precisely.
CLOCK_TOLERANCE = timedelta(seconds=1)

_OBJECT_KEYS = ["bucket", "name"]
_UPLOAD_KEYS = [*_OBJECT_KEYS, "event_time"]


def get_notified_uploads(
    events: DataFrame, bucket_names: list[str], zones: Zones = DEFAULT_ZONES
) -> DataFrame:
    """Return the distinct report uploads (bucket, name, event_time) with their `deliveries` count.

    Notifications without a timestamp or for other buckets are excluded.
    """
    valid_events = events.where(F.col("bucket").isin(bucket_names)).dropna(
        subset="event_time"
    )
    return (
        filter_watch_scope(valid_events, zones)
        .groupBy(_UPLOAD_KEYS)
        .agg(F.count("*").alias("deliveries"))
    )


def with_upload_outcomes(uploads: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the outcome of each notified upload as the `fate` column.

    An observation (bucket, name, fate) refers to an upload written between `earliest` (nullable)
    and `latest`. It is matched to the last upload notified in that interval. The outcomes, in order
    of precedence:

    - processed, failed, waiting: the upload has an observation with that status;
    - superseded: it has no observation, but a later upload with the same name was observed;
    - vanished: neither was observed, so the rig should export the report again.

    The as-of join avoids a many-to-many join, so a name may have any number of uploads and
    observations.
    """
    matched = as_of_join(
        observations, "latest", uploads, "event_time", keys=_OBJECT_KEYS
    )
    observed_uploads = materialize(
        matched.withColumn(
            "event_time", F.expr("if(event_time < earliest, NULL, event_time)")
        )
        .groupBy(_UPLOAD_KEYS)
        .agg(
            F.bool_or(F.col("fate") == "processed").alias("processed"),
            F.bool_or(F.col("fate") == "failed").alias("failed"),
            F.max(F.coalesce("event_time", "earliest")).alias("seen_at"),
        )
    )
    last_seen = observed_uploads.groupBy(_OBJECT_KEYS).agg(
        F.max("seen_at").alias("last_seen_at")
    )
    outcome = (
        F.when(F.col("processed"), "processed")
        .when(F.col("failed"), "failed")
        .when(F.col("seen_at").isNotNull(), "waiting")
        .when(F.col("last_seen_at") > F.col("event_time"), "superseded")
        .otherwise("vanished")
    )
    joined = salted_join(uploads, last_seen, _OBJECT_KEYS, "left").join(
        observed_uploads, _UPLOAD_KEYS, "left"
    )
    return joined.select(*uploads.columns, outcome.alias("fate"))


def reconcile_uploads(
    ingestion: Ingestion, events: DataFrame, tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Return the outcome of every upload in `events`, based on the journal and bucket contents.

    Only the notified object names are looked up; nothing is listed, downloaded or modified. Waits
    for any running batch. Files moved by an interrupted batch count only once that batch completes.
    """
    bucket_names = [bucket.name for bucket in ingestion.buckets]
    uploads = materialize(
        get_notified_uploads(events, bucket_names, ingestion.bucket.zones)
    )
    objects = uploads.selectExpr("bucket", "name AS source_file").distinct()
    existing_objects = union_all(
        stat_objects(objects.where(F.col("bucket") == bucket.name), bucket)
        for bucket in ingestion.buckets
    )
    # Snapshot the inbox first, so a file moved out concurrently is still found in the journal.
    pending = materialize(existing_objects.withColumn("status", F.lit("waiting")))
    with ingestion.lease.held():
        completed = ingestion.outcomes()
    observations = completed.unionByName(pending, allowMissingColumns=True).select(
        "bucket",
        F.col("source_file").alias("name"),
        F.col("status").alias("fate"),
        *_tolerance_bounds(timestamp_from_version("version"), tolerance),
    )
    return with_upload_outcomes(uploads, observations.dropna(subset="latest"))


def upload_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every notified upload, including those lost before being read."""
    pending = lab.read_inbox_reports(spark, data_dir).select(
        "source_file",
        F.lit("waiting"),
        *_tolerance_bounds(F.col("updated_at"), CLOCK_TOLERANCE),
    )
    # The log does not record the upload time, so `logged_at` provides only an upper bound.
    completed = (
        lab.ingest_log(spark, data_dir)
        .where("kind IN ('processed', 'failed') AND source_file IS NOT NULL")
        .selectExpr(
            "source_file name",
            "kind fate",
            "timestamp(NULL) earliest",
            "logged_at latest",
        )
    )
    uploads = materialize(
        get_notified_uploads(lab.arrival_events(spark, data_dir), [Bucket.name])
    )
    return with_upload_outcomes(
        uploads, completed.union(pending).withColumn("bucket", F.lit(Bucket.name))
    )


def _tolerance_bounds(timestamp: Column, tolerance: timedelta) -> tuple[Column, Column]:
    """Return `timestamp` +/- `tolerance`, using epoch microseconds to avoid session DST shifts."""
    micros = F.unix_micros(timestamp)
    margin = tolerance // timedelta(microseconds=1)
    earliest = F.timestamp_micros(micros - margin)
    latest = F.timestamp_micros(micros + margin)
    return earliest.alias("earliest"), latest.alias("latest")
