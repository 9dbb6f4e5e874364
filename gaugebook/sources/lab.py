"""Read the lab's four tables from a data directory, where each is stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook import schema
from gaugebook.folders import Folder
from gaugebook.functions.names import (
    is_csv,
    is_archived_or_quarantined,
    is_report,
    is_pending,
)
from gaugebook.layout import DEFAULT_ZONES
from gaugebook.sinks.tables import ParquetTable

SCHEMAS = {
    "bucket_objects": schema.BUCKET_OBJECTS_SCHEMA,
    "specimen_results": schema.SPECIMEN_RESULTS_SCHEMA,
    "arrival_events": schema.ARRIVAL_EVENTS_SCHEMA,
    "ingest_log": schema.INGEST_LOG_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Return the named lab table, raising `FileNotFoundError` if it does not exist."""
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    if not folder.exists():
        raise FileNotFoundError(f"there is no table at {folder.path}")
    return ParquetTable(spark, folder.path, SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current rows of the named lab table."""
    return table(spark, data_dir, name).read()


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named lab table as a stream of its existing rows and any later appends."""
    return table(spark, data_dir, name).stream()


def bucket_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bucket snapshot, with one row per object."""
    return read_table(spark, data_dir, "bucket_objects")


def specimen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results table, with one row per specimen and load."""
    return read_table(spark, data_dir, "specimen_results")


def arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the storage notifications, with one row per delivery."""
    return read_table(spark, data_dir, "arrival_events")


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log records of past ingestion runs."""
    return read_table(spark, data_dir, "ingest_log")


def read_inbox_reports(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the inbox files (source_file, updated_at, content) from the bucket snapshot."""
    return _files(spark, data_dir, is_pending(F.col("name"), DEFAULT_ZONES), streaming)


def read_archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files from the bucket snapshot."""
    name = F.col("name")
    return _files(
        spark, data_dir, name.startswith(DEFAULT_ZONES.processed) & is_csv(name)
    )


def read_processed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived and quarantined files from the bucket snapshot."""
    name = F.col("name")
    return _files(
        spark, data_dir, is_archived_or_quarantined(name, DEFAULT_ZONES) & is_csv(name)
    )


def read_unarchived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox and quarantined files from the bucket snapshot."""
    name = F.col("name")
    predicate = is_report(name, DEFAULT_ZONES) & ~name.startswith(
        DEFAULT_ZONES.processed
    )
    return _files(spark, data_dir, predicate)


def read_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox, archived and quarantined files from the bucket snapshot."""
    return _files(spark, data_dir, is_report(F.col("name"), DEFAULT_ZONES))


def _files(
    spark: SparkSession, data_dir: str, predicate: Column, streaming: bool = False
) -> DataFrame:
    objects = (stream_table if streaming else read_table)(
        spark, data_dir, "bucket_objects"
    )
    return objects.where(predicate).withColumnRenamed("name", "source_file")
