"""Reconcile the results table against the report archive and the ingest log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.audits.ingest_log import deduplicate_log
from gaugebook.distributed.joins import Salting, lookup_join
from gaugebook.folders import materialize
from gaugebook.functions.aggregates import total
from gaugebook.functions.names import base_name
from gaugebook.layout import DEFAULT_LAYOUT, DateMode, ReportLayout
from gaugebook.operators.extraction import parse_and_validate_reports, extract_specimens
from gaugebook.operators.validation import specimen_count
from gaugebook.schema import LOAD_KEY, NON_TIMESTAMP_COLUMNS
from gaugebook.sources import lab


def reconcile_archive(
    archived_files: DataFrame, results: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compare each archived file's specimen count with the latest load of the same base name.

    Files are parsed with inferred dates, the more permissive mode. `status` is one of missing,
    match, short or over.
    """
    load_counts = (
        results.groupBy(*LOAD_KEY)
        .count()
        .groupBy(base_name("source_file").alias("base_name"), "processed_at")
        .agg(F.count("*").alias("loads"), F.sum("count").alias("row_count"))
        .groupBy("base_name")
        .agg(
            F.sum("loads").alias("loads"),
            F.max_by("row_count", "processed_at").alias("table_rows"),
        )
    )
    keyed_files = archived_files.withColumn("base_name", base_name("source_file"))
    file_counts = parse_and_validate_reports(
        keyed_files, layout, DateMode.INFERRED
    ).select(
        F.col("source_file").alias("name"),
        specimen_count().alias("file_rows"),
        "base_name",
    )
    status = F.expr(
        "CASE WHEN loads = 0 THEN 'missing' WHEN table_rows < file_rows THEN 'short' "
        "WHEN table_rows > file_rows THEN 'over' ELSE 'match' END"
    )
    return (
        Salting.measure(keyed_files, ["base_name"])
        .join(file_counts, load_counts, "left")
        .fillna(0, ["loads", "table_rows"])
        .withColumn("status", status)
        .drop("base_name")
    )


def reconcile_archive_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived report's specimen count with its row count in the results table."""
    return reconcile_archive(
        lab.read_archived_reports(spark, data_dir),
        lab.specimen_results(spark, data_dir),
    )


def reconcile_log(log: DataFrame, results: DataFrame) -> DataFrame:
    """Return files whose load or row counts differ between the log and the results table."""
    successes = log.where("kind = 'processed' AND source_file IS NOT NULL")
    log_counts = (
        deduplicate_log(successes, "source_file", "rows_inserted")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("logged_loads"),
            total("rows_inserted").alias("logged_rows"),
        )
    )
    table_counts = results.groupBy("source_file").agg(
        F.count_distinct("processed_at").alias("table_loads"),
        F.count("*").alias("table_rows"),
    )
    return (
        log_counts.join(table_counts, "source_file", "full")
        .fillna(0)
        .where("logged_loads != table_loads OR logged_rows != table_rows")
    )


def reconcile_log_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose rows were lost, or were loaded despite a logged failure."""
    return reconcile_log(
        lab.ingest_log(spark, data_dir), lab.specimen_results(spark, data_dir)
    )


def compare_with_stored(
    files: DataFrame, results: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Diff each accepted file against the latest load of the same name, if there is one.

    Samples are counted as unchanged, changed, added or removed. Test timestamps are not compared,
    since the stored ones may have been parsed with a different date mode.
    """
    incoming = materialize(
        extract_specimens(files, layout).select("source_file", *NON_TIMESTAMP_COLUMNS)
    )
    latest_loads = materialize(
        results.groupBy("source_file")
        .agg(F.max("processed_at").alias("processed_at"))
        .join(incoming.select("source_file").distinct(), "source_file")
    )
    stored = lookup_join(results, latest_loads, LOAD_KEY, "left_semi").select(
        *incoming.columns
    )
    updates = lookup_join(incoming, latest_loads, ["source_file"], "left_semi")
    change_type = F.expr(
        "CASE WHEN NOT any(is_stored) THEN 'added' WHEN NOT any(is_incoming) THEN 'removed' "
        "WHEN every(is_stored AND is_incoming) THEN 'unchanged' ELSE 'changed' END"
    )
    change_types = ("unchanged", "changed", "added", "removed")
    return (
        stored.withColumn("stored", F.lit(True))
        .unionByName(updates.withColumn("stored", F.lit(False)))
        .groupBy(*incoming.columns)
        .agg(
            F.expr("any(stored) AS is_stored"), F.expr("any(NOT stored) AS is_incoming")
        )
        .groupBy("source_file", "sample")
        .agg(change_type.alias("change"))
        .groupBy("source_file")
        .agg(
            *(F.count_if(F.col("change") == name).alias(name) for name in change_types)
        )
    )


def preview_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what an upsert would change for each inbox report that was previously loaded."""
    files = lab.read_inbox_reports(spark, data_dir)
    results = lab.specimen_results(spark, data_dir)
    return compare_with_stored(files, results)
