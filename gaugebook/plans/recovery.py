"""Recover reports that were partially processed, wrongly quarantined or missing a notification."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join, salted_join
from gaugebook.folders import materialize
from gaugebook.functions.names import base_name
from gaugebook.operators.extraction import (
    SPECIMEN_SOURCE_COLUMNS,
    select_records,
    specimen_rows,
)
from gaugebook.operators.validation import specimen_count
from gaugebook.plans.ingestion import Ingestion
from gaugebook.schema import NON_TIMESTAMP_COLUMNS
from gaugebook.sources.reports import hash_reports, list_pending_reports, list_zone


def resume_interrupted(
    ingestion: Ingestion, inventory: DataFrame | None = None
) -> DataFrame:
    """Process an inbox where some files were loaded but not moved, and no journal records which.

    Files already loaded since their upload are not parsed, only hashed so that their moves can be
    verified. The rest are loaded or quarantined as usual. Returns each file's `action`, outcome
    and resulting row count in the table (`table_rows`).
    """
    ingestion.recover()
    last_loads = (
        ingestion.results.read()
        .groupBy("source_file")
        .agg(F.max("processed_at").alias("loaded_at"))
    )
    pending = (
        list_pending_reports(ingestion.spark, ingestion.bucket, inventory)
        .join(last_loads, "source_file", "left")
        .withColumn("stored", F.expr("coalesce(loaded_at >= updated_at, false)"))
    )

    def read_or_hash_reports(objects: DataFrame) -> DataFrame:
        reports = ingestion.read(objects.where("NOT stored"))
        already_loaded = hash_reports(objects.where("stored"), ingestion.bucket)
        return reports.unionByName(already_loaded, allowMissingColumns=True)

    outcomes = ingestion.drain(pending, read_or_hash_reports, keep="stored boolean")
    action = (
        F.when(F.col("stored"), "move_only")
        .when(F.col("status") == "processed", "load")
        .otherwise("quarantine")
    )
    row_counts = ingestion.results.read().groupBy("source_file").count()
    return outcomes.join(row_counts, "source_file", "left").select(
        "source_file",
        action.alias("action"),
        "rows_inserted",
        F.coalesce("count", F.lit(0)).alias("table_rows"),
        "moved_to",
    )


def retry_quarantined(
    ingestion: Ingestion, inventory: DataFrame | None = None
) -> DataFrame:
    """Load and archive valid reports that were quarantined because of an outage or a failed move.

    Specimens already loaded from a file with the same base name are skipped. Test timestamps are
    not compared, since they may have been parsed in the other date mode. Rejected files stay in
    quarantine. Returns each file's `error_code`, `specimens`, `rows_inserted` and `location`.
    """
    ingestion.recover()
    bucket = ingestion.bucket
    started_at = datetime.now(UTC)
    # Ignore rows added by earlier batches of this run, so the result is independent of batch size.
    from_quarantine = F.col("source_file").startswith(bucket.zones.failed)
    added_by_this_run = from_quarantine & (F.col("processed_at") >= started_at)

    def read_missing_records(objects: DataFrame) -> DataFrame:
        reports = materialize(
            ingestion.read(objects).select(
                *objects.columns,
                *SPECIMEN_SOURCE_COLUMNS,
                *("sha256", "read_error", "error_code", "error_detail"),
                specimen_count().alias("specimens"),
                base_name("source_file").alias("base_name"),
            )
        )
        missing = _find_missing_records(
            reports, ingestion.results.read().where(~added_by_this_run)
        )
        return select_records(
            reports.join(missing, "source_file", "left"), F.col("record_nos")
        )

    quarantined = list_zone(ingestion.spark, bucket, bucket.zones.failed, inventory)
    outcomes = ingestion.drain(
        quarantined, read_missing_records, keep="specimens bigint"
    )
    return outcomes.select(
        F.col("source_file").alias("name"),
        "error_code",
        "specimens",
        "rows_inserted",
        F.coalesce("moved_to", "source_file").alias("location"),
    )


def sweep_missed(
    ingestion: Ingestion, events: DataFrame, inventory: DataFrame | None = None
) -> DataFrame:
    """Ingest pending reports whose latest upload has no storage notification in `events`.

    All other reports are left to the event stream. Returns each missed file's outcome and the
    `last_event_time` of any earlier notification for it.
    """
    ingestion.recover()
    latest_events = (
        events.where(F.col("bucket") == ingestion.bucket.name)
        .groupBy(F.col("name").alias("source_file"))
        .agg(F.max("event_time").alias("last_event_time"))
    )
    missed = (
        list_pending_reports(ingestion.spark, ingestion.bucket, inventory)
        .join(latest_events, "source_file", "left")
        .where("last_event_time IS NULL OR last_event_time < updated_at")
    )
    outcomes = ingestion.drain(missed, ingestion.read, keep="last_event_time timestamp")
    return outcomes.select(
        "source_file", "last_event_time", "error_code", "rows_inserted", "moved_to"
    )


def _find_missing_records(reports: DataFrame, results: DataFrame) -> DataFrame:
    """Return the `record_nos` of each report's specimens that are missing from `results`."""
    join_keys = ["base_name", *NON_TIMESTAMP_COLUMNS]
    base_names = reports.where("specimens > 0").select("base_name").distinct()
    existing = results.select(
        base_name("source_file").alias("base_name"), *NON_TIMESTAMP_COLUMNS
    )
    same_name_rows = lookup_join(
        existing, base_names, ["base_name"], "left_semi"
    ).distinct()
    specimens = specimen_rows(reports).select("source_file", "record_no", *join_keys)
    return (
        salted_join(specimens, same_name_rows, join_keys, "left_anti")
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list("record_no")).alias("record_nos"))
    )
