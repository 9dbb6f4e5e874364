"""Roll back ingestion since a given time, for example after a faulty release.

The plan is written to the journal first, then the rows are deleted, and only then are the reports
moved back to the inbox. A rollback that was interrupted or had failed moves is resumed by the next.
"""

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join
from gaugebook.distributed.sieve import sieve
from gaugebook.folders import materialize
from gaugebook.frames import union_all
from gaugebook.functions.names import base_name
from gaugebook.layout import DateMode
from gaugebook.operators.extraction import extract_specimens
from gaugebook.plans.ingestion import Ingestion
from gaugebook.schema import NON_TIMESTAMP_COLUMNS
from gaugebook.sinks.archive import archive_files
from gaugebook.sinks.parts import PartStore
from gaugebook.sinks.tables import ParquetTable, data_files
from gaugebook.sources.reports import fetch_reports, stat_objects

_ACTION_SQL = """CASE
    WHEN name_taken THEN 'name_taken'
    WHEN version IS NULL THEN 'no_archive'
    WHEN last_archived != source_file THEN 'overwritten'
    WHEN differs THEN 'differs'
    ELSE 'requeued'
END"""

# Stores that move by copying assign a new version, so reports are identified by content hash.
_REPORT_KEY = ["bucket", "source_file", "sha256"]


def roll_back(ingestion: Ingestion, since: datetime) -> DataFrame:
    """Delete the rows loaded at or after `since` whose reports can be returned to the inbox.

    Returns each file with rows loaded since then, with its `action`, `rows_removed` and remaining
    `table_rows`. A file is requeued unless its original name is in use again (name_taken), or its
    archived copy is missing (no_archive), belongs to a later file with the same base name
    (overwritten) or lacks one of those rows (differs).
    """
    if not isinstance(ingestion.results, ParquetTable):
        raise TypeError("only a ParquetTable can be rolled back")
    plans = PartStore(ingestion.journal / "rollback_plans")
    outcomes = _outcome_log(ingestion)
    with ingestion.lease.held():
        ingestion.recover()
        for plan_id in _list_unfinished_plans(plans, outcomes):
            _delete_rows(ingestion.results, plans.read([plan_id]), is_replay=True)
            outcomes.write(
                plan_id,
                _requeue_reports(ingestion, plans.read([plan_id]), int(plan_id)),
            )
        plan_id = str(time.time_ns())
        plan = plans.write(plan_id, _build_rollback_plan(ingestion, since))
        _delete_rows(ingestion.results, plan, is_replay=False)
        plan_outcomes = outcomes.write(
            plan_id, _requeue_reports(ingestion, plan, int(plan_id))
        )
    row_counts = (
        ingestion.results.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("table_rows"))
    )
    summary = plan_outcomes.select("source_file", "action", "rows_removed").join(
        row_counts, "source_file", "left"
    )
    return summary.fillna(0, "table_rows")


def read_rollback_history(ingestion: Ingestion) -> DataFrame:
    """Return each file's action in every rollback, with `moved_to` and `move_error` if requeued."""
    return _outcome_log(ingestion).read()


def find_vacated_archive_names(ingestion: Ingestion) -> DataFrame:
    """Return each archive `name` whose report was requeued by a rollback, with its `planned_at`."""
    outcomes = _outcome_log(ingestion)
    vacated = [
        ingestion.spark.createDataFrame([], "name string, planned_at timestamp").limit(
            0
        )
    ]
    for plan_id in outcomes.paths():
        moved = outcomes.read([plan_id]).where("moved_to IS NOT NULL")
        planned_at = F.timestamp_micros(F.lit(int(plan_id) // 1_000)).alias(
            "planned_at"
        )
        vacated.append(moved.select(F.col("archive").alias("name"), planned_at))
    return union_all(vacated)


def _list_unfinished_plans(plans: PartStore, outcomes: PartStore) -> list[str]:
    """Return the IDs of plans with no recorded outcome or with a failed move, oldest first."""
    recorded = outcomes.paths()
    return [
        plan_id
        for plan_id in plans.paths()
        if plan_id not in recorded
        or not outcomes.read([plan_id]).dropna(subset="move_error").isEmpty()
    ]


def _build_rollback_plan(ingestion: Ingestion, since: datetime) -> DataFrame:
    bucket = ingestion.bucket
    archive_path = F.concat(F.lit(bucket.zones.processed), base_name("source_file"))
    rows = ingestion.results.read().withColumn("archive", archive_path)
    recent = rows.where(F.col("processed_at") >= since)
    loads = recent.groupBy(
        F.lit(bucket.name).alias("bucket"), "source_file", "archive"
    ).agg(
        F.count("*").alias("recent_rows"),
        F.min("processed_at").alias("first_load"),
        F.max("processed_at").alias("last_load"),
    )
    name_taken = F.isnotnull("version").alias("name_taken")
    files = materialize(stat_objects(loads, bucket).select(*loads.columns, name_taken))
    to_fetch = files.selectExpr("bucket", "archive AS source_file").distinct()
    archives = materialize(fetch_reports(to_fetch, bucket))

    join_keys = ["archive", *NON_TIMESTAMP_COLUMNS]
    archived_rows = extract_specimens(archives, ingestion.layout, DateMode.INFERRED)
    archived_rows = archived_rows.withColumnRenamed("source_file", "archive").select(
        join_keys
    )
    unmatched = lookup_join(recent, archived_rows.distinct(), join_keys, "left_anti")
    mismatched_files = unmatched.selectExpr("source_file", "true AS differs").distinct()
    last_archived = F.max(F.struct("processed_at", "source_file"))["source_file"].alias(
        "last_archived"
    )
    uploads = archives.selectExpr(
        "source_file archive", "version", "sha2(content, 256) sha256"
    )
    return (
        files.join(uploads, "archive", "left")
        .join(rows.groupBy("archive").agg(last_archived), "archive")
        .join(mismatched_files, "source_file", "left")
        .withColumn("action", F.expr(_ACTION_SQL))
        .withColumn("rows_removed", F.expr("if(action = 'requeued', recent_rows, 0)"))
        .drop("name_taken", "last_archived", "differs", "recent_rows")
    )


def _delete_rows(table: ParquetTable, plan: DataFrame, is_replay: bool) -> None:
    """Delete the plan's rows, committing one table version per rollback even if no rows match."""
    requeued = plan.where("action = 'requeued'")
    snapshot = table.snapshot()
    should_delete = F.expr("(processed_at BETWEEN first_load AND last_load) IS TRUE")

    def with_load_range(df: DataFrame) -> DataFrame:
        loads = requeued.select("source_file", "first_load", "last_load")
        return lookup_join(df, loads, ["source_file"], "left")

    prefiltered, _ = sieve(snapshot.rows, requeued, ["source_file"])
    if (
        affected_files := data_files(with_load_range(prefiltered).where(should_delete))
    ) or not is_replay:
        candidates, unaffected = sieve(
            snapshot.in_files(affected_files), requeued, ["source_file"]
        )
        joined = with_load_range(candidates)
        columns = unaffected.columns
        deleted, retained = (
            joined.where(condition).select(columns)
            for condition in (should_delete, ~should_delete)
        )
        table.exchange(snapshot, affected_files, unaffected.union(retained), deleted)


def _requeue_reports(
    ingestion: Ingestion, plan: DataFrame, planned_at_ns: int
) -> DataFrame:
    """Return the plan's outcomes. Reports are moved lazily, when the result is evaluated."""
    requeued = plan.where("action = 'requeued'")
    # A report that was requeued and then re-ingested is back in the archive, so it looks unmoved.
    planned_at = F.timestamp_micros(F.lit(planned_at_ns // 1_000))
    inbox_path = F.col("source_file")
    ingested = (
        ingestion.outcomes()
        .where(F.col("processed_at") > planned_at)
        .select(_REPORT_KEY)
    )
    reingested = requeued.join(ingested, _REPORT_KEY, "left_semi").withColumn(
        "moved_to", inbox_path
    )
    skipped = reingested.unionByName(
        plan.where("action != 'requeued'"), allowMissingColumns=True
    )
    routes = requeued.join(ingested, _REPORT_KEY, "left_anti").withColumns(
        {
            "destination": inbox_path,
            "stored_as": inbox_path,
            "source_file": F.col("archive"),
        }
    )
    # Skip verification: a different object at the inbox path is a new upload and must stay there.
    moved = archive_files(routes, ingestion.buckets, verify=False)
    moved = moved.withColumn("source_file", F.col("destination"))
    return moved.unionByName(skipped, allowMissingColumns=True).select(
        "source_file", "archive", "action", "rows_removed", "moved_to", "move_error"
    )


def _outcome_log(ingestion: Ingestion) -> PartStore:
    return PartStore(ingestion.journal / "rollbacks")
