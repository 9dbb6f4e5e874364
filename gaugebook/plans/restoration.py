"""Restore specimens missing from the results table using the archived reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join
from gaugebook.distributed.running import as_of_join
from gaugebook.distributed.sieve import sieve
from gaugebook.folders import materialize
from gaugebook.functions.names import base_name
from gaugebook.layout import DateMode, ReportLayout
from gaugebook.lease import Lease
from gaugebook.operators.extraction import parse_and_validate_reports, specimen_rows
from gaugebook.schema import LOAD_KEY, NON_TIMESTAMP_COLUMNS
from gaugebook.sinks.parts import PartStore
from gaugebook.sinks.tables import ParquetTable, Snapshot, create_scratch_table
from gaugebook.sources import lab


def restore_specimens(
    table: ParquetTable,
    archived: DataFrame,
    ingest_log: DataFrame,
    layout: ReportLayout | None = None,
) -> DataFrame:
    """Append missing rows to their loads as one table version, and return them as read back.

    An archived row is missing if its load does not contain its sample and no identical row was
    loaded from a file with the same base name. Test timestamps are not compared, since they may
    have been parsed in the other date mode.

    A partial append could make the remaining rows look already loaded. The rows are therefore staged
    first, and the next run appends any still missing, unless the table has been rewritten since.
    """
    staging = PartStore(table.folder / "_restorations")
    with Lease(staging.folder / "_lease").held():
        for part_name in staging.paths():
            if int(part_name) == table.log.latest().rewritten_in:
                staged = staging.read([part_name])
                loads = staged.select(*LOAD_KEY).distinct()
                existing = lookup_join(table.read(), loads, LOAD_KEY, "left_semi")
                table.append(staged.exceptAll(existing))
            staging.retire([part_name])
        snapshot = table.snapshot()
        part_name = str(snapshot.version.rewritten_in)
        missing = staging.write(
            part_name,
            _find_missing_rows(snapshot, archived, ingest_log, layout or table.layout),
        )
        appended = table.append(missing, snapshot)
        staging.retire([part_name])
    return appended


def restore_lost_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing specimens to a scratch copy of the results table and return those rows."""
    table = create_scratch_table(
        spark, "restored", lab.table(spark, data_dir, "specimen_results")
    )
    archived = lab.read_archived_reports(spark, data_dir)
    ingest_log = lab.ingest_log(spark, data_dir)
    return restore_specimens(table, archived, ingest_log)


def _find_missing_rows(
    snapshot: Snapshot, archived: DataFrame, ingest_log: DataFrame, layout: ReportLayout
) -> DataFrame:
    specimens = materialize(_extract_archived_specimens(archived, layout))
    objects = specimens.select("base_name", "name", "updated_at").distinct()
    loads = _match_objects_to_loads(objects, snapshot.rows, ingest_log)
    candidates = specimens.join(loads.select("name", *LOAD_KEY), "name")

    base_names = materialize(specimens.select("base_name").distinct())
    rows = snapshot.rows.withColumn("base_name", base_name("source_file"))
    prefiltered, _ = sieve(rows, base_names, ["base_name"])
    same_name_rows = lookup_join(prefiltered, base_names, ["base_name"], "left_semi")
    for join_keys in ([*LOAD_KEY, "sample"], ["base_name", *NON_TIMESTAMP_COLUMNS]):
        existing_keys = same_name_rows.select(join_keys).distinct()
        candidates = lookup_join(candidates, existing_keys, join_keys, "left_anti")
    return candidates.select(snapshot.schema.names)


def _extract_archived_specimens(archived: DataFrame, layout: ReportLayout) -> DataFrame:
    """Extract each file's rows with its `name`, falling back from strict to inferred dates."""
    strict_reports = parse_and_validate_reports(archived, layout)
    bad_date_files = strict_reports.where("error_code = 'BAD_TIMESTAMP'").select(
        archived.columns
    )
    name_columns = base_name("source_file").alias("base_name"), F.col(
        "source_file"
    ).alias("name")
    strict_rows, inferred_rows = (
        specimen_rows(reports).select(*name_columns, "updated_at", *layout.columns)
        for reports in (
            strict_reports,
            parse_and_validate_reports(bad_date_files, layout, DateMode.INFERRED),
        )
    )
    return strict_rows.union(inferred_rows)


def _match_objects_to_loads(
    objects: DataFrame, results: DataFrame, ingest_log: DataFrame
) -> DataFrame:
    """Match each object to the latest load of its logged source file as of its archive time."""
    source_files = (
        ingest_log.where("kind = 'processed'")
        .groupBy(base_name("source_file").alias("base_name"))
        .agg(
            F.max_by("source_file", F.struct("logged_at", "log_id")).alias(
                "source_file"
            )
        )
    )
    with_source = lookup_join(objects, source_files, ["base_name"], "left").withColumn(
        "source_file", F.coalesce("source_file", "name")
    )
    with_load_time = as_of_join(
        with_source, "updated_at", results, "processed_at", keys=["source_file"]
    )
    return with_load_time.withColumn(
        "processed_at", F.coalesce("processed_at", "updated_at")
    )
