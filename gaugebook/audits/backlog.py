"""Ingestion dry run: list pending reports and preview their outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.aggregates import total
from gaugebook.functions.names import base_name, is_pending, rig_folder
from gaugebook.functions.text import count_lines, occurrences, normalise_line_breaks
from gaugebook.layout import DEFAULT_LAYOUT, DEFAULT_ZONES, ReportLayout, Zones
from gaugebook.operators.events import triage_events
from gaugebook.operators.extraction import parse_and_validate_reports
from gaugebook.operators.parsing import decode_reports
from gaugebook.operators.rejections import explain_rejections
from gaugebook.operators.validation import error_code, specimen_count
from gaugebook.sinks.tables import ParquetTable, create_scratch_table
from gaugebook.sources import lab


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's base name and upload time, plus its size and SHA-256 if readable."""
    return files.select(
        "source_file",
        base_name("source_file").alias("base_name"),
        "updated_at",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def scan_waiting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending reports with their sizes and checksums."""
    pending = lab.bucket_objects(spark, data_dir).where(
        is_pending(F.col("name"), DEFAULT_ZONES)
    )
    return describe_files(pending.withColumnRenamed("name", "source_file"))


def preview_errors(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each file's first validation error in strict and inferred date modes, parsing once."""
    return parse_and_validate_reports(files, layout).select(
        "source_file",
        F.col("error_code").alias("strict_error"),
        error_code(layout, check_timestamps=False).alias("inferred_error"),
    )


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending report would be accepted in each date mode."""
    return preview_errors(lab.read_inbox_reports(spark, data_dir))


def record_rejections(
    files: DataFrame, target: ParquetTable, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Overwrite `target` with error details for files failing strict validation, and return them."""
    rejected = parse_and_validate_reports(files, layout).where("error_code IS NOT NULL")
    detail_columns = ("found_headers", "missing_headers", "row_no", "bad_cell")
    error_details = explain_rejections(rejected, layout)
    return target.replace(
        error_details.select(
            "source_file", "error_code", *detail_columns, "error_detail"
        )
    )


def explain_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write error details for pending reports that would be rejected to a scratch table."""
    return record_rejections(
        lab.read_inbox_reports(spark, data_dir), create_scratch_table(spark, "rejected")
    )


def summarise_by_rig(
    files: DataFrame,
    layout: ReportLayout = DEFAULT_LAYOUT,
    zones: Zones = DEFAULT_ZONES,
) -> DataFrame:
    """Summarise backlog size, oldest upload and expected rejections per rig folder."""
    top_error_sql = (
        "min(struct(-files, error_code)) FILTER (WHERE error_code IS NOT NULL)"
    )
    return (
        parse_and_validate_reports(
            files.withColumn("size_bytes", F.octet_length("content")), layout
        )
        .groupBy(rig_folder(F.col("source_file"), zones).alias("folder"), "error_code")
        .agg(
            F.count("*").alias("files"),
            total("size_bytes").alias("size_bytes"),
            F.min("updated_at").alias("oldest_upload"),
            F.sum(specimen_count()).alias("specimens"),
        )
        .groupBy("folder")
        .agg(
            *(F.sum(name).alias(name) for name in ("files", "size_bytes", "specimens")),
            F.min("oldest_upload").alias("oldest_upload"),
            F.expr("sum(if(error_code IS NULL, 0, files))").alias("rejected_files"),
            F.expr(top_error_sql)["error_code"].alias("commonest_error"),
        )
    )


def backlog_by_rig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, age and errors of each rig's backlog, to show which rigs need attention."""
    return summarise_by_rig(lab.read_inbox_reports(spark, data_dir))


def describe_encoding(files: DataFrame) -> DataFrame:
    """Return each readable file's byte order mark, UTF-8 decoding errors and line endings."""
    bom = F.expr(
        "CASE WHEN substring(content, 1, 3) = X'EFBBBF' THEN 'utf8' "
        "WHEN substring(content, 1, 2) IN (X'FFFE', X'FEFF') THEN 'utf16' ELSE 'none' END"
    )
    crlf_count = occurrences("text", "\r\n")
    detected_endings = F.concat_ws(
        "+",
        F.when(crlf_count > 0, "crlf"),
        F.when(occurrences("text", "\n") > crlf_count, "lf"),
        F.when(occurrences("text", "\r") > crlf_count, "cr"),
    )
    line_ending = F.expr(
        "CASE WHEN line_ending = '' THEN 'none' WHEN contains(line_ending, '+') THEN 'mixed' "
        "ELSE line_ending END"
    )
    return (
        decode_reports(files.where("content IS NOT NULL"))
        .select(
            "source_file",
            bom.alias("bom"),
            F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
            occurrences("text", "\N{REPLACEMENT CHARACTER}").alias("replacements"),
            count_lines(normalise_line_breaks("text")).alias("line_count"),
            detected_endings.alias("line_ending"),
        )
        .withColumn("line_ending", line_ending)
    )


def audit_report_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTF-8 decoding errors and line endings of each pending report."""
    return describe_encoding(lab.read_inbox_reports(spark, data_dir))


def triage_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ingestion would process each event delivery, or why it would be skipped."""
    triaged = triage_events(lab.arrival_events(spark, data_dir))
    return triaged.select("event_id", "delivered_at", "bucket", "name", "verdict")
