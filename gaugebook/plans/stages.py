"""Intermediate output of each ingestion stage, for tracing where a value was changed or dropped.

Each query runs the pending reports or events through the pipeline, up to and including the
corresponding operator. Records are shown as JSON arrays.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.layout import DateMode
from gaugebook.operators import conversion, events, extraction, outcomes, parsing
from gaugebook.operators.validation import filter_accepted, filter_well_formed
from gaugebook.schema import MEASUREMENT_COLUMNS, TEXT_COLUMNS
from gaugebook.sinks import tables
from gaugebook.sources import lab

_RECORD_KEY = ("source_file", "record_no")


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage events that have both a bucket and an object name."""
    return events.filter_valid_events(lab.arrival_events(spark, data_dir))


def filter_watch_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events that refer to a pending report."""
    return events.filter_watch_scope(filter_valid_events(spark, data_dir))


def decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text of each pending report."""
    files = lab.read_inbox_reports(spark, data_dir)
    return parsing.decode_reports(files).select("source_file", "text")


def strip_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending report's text without its title, and its original line count."""
    return parsing.strip_title(decode_reports(spark, data_dir))


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending report's `malformed` flag and, if well-formed, its header and records."""
    return parsing.parse_reports(strip_title(spark, data_dir)).selectExpr(
        "source_file",
        "malformed",
        "if(malformed, NULL, to_json(header)) AS header",
        "if(malformed, NULL, to_json(records)) AS records",
    )


def locate_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed report's record count and footer position (0 if it has no footer)."""
    return _load_well_formed_reports(spark, data_dir).selectExpr(
        "source_file", "bigint(size(records)) AS records", "footer_pos"
    )


def cut_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records above the footer of each well-formed report."""
    return _explode_body(
        parsing.strip_footer(_load_well_formed_reports(spark, data_dir))
    )


def normalize_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records above the footer, with whitespace-only cells emptied."""
    return _explode_body(
        parsing.normalize_blanks(
            parsing.strip_footer(_load_well_formed_reports(spark, data_dir))
        )
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank records above the footer. Later stages keep these record numbers."""
    return _explode_body(parsing.clean_body(_load_well_formed_reports(spark, data_dir)))


def coerce_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample cell, its parsed number, and its report's `bad_sample` flag."""
    return _select_cell_results(
        spark, data_dir, DateMode.STRICT, "sample", "bad_sample"
    )


def parse_timestamps_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp cell, its day-first value, and its report's `bad_timestamp` flag."""
    return _select_cell_results(
        spark, data_dir, DateMode.STRICT, "timestamp_start", "bad_timestamp"
    )


def parse_timestamps_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp cell and its value parsed in the date order inferred for its report."""
    return _select_cell_results(
        spark, data_dir, DateMode.INFERRED, "timestamp_start", "date_order"
    )


def drop_invalid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimen records of the accepted reports."""
    records = conversion.explode_body(
        filter_accepted(_load_validated_reports(spark, data_dir))
    )
    return conversion.drop_invalid_samples(records).select(*_RECORD_KEY, "sample")


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's measurement and text cells, mapped to the results table's columns."""
    return _load_specimen_cells(spark, data_dir).select(
        *_RECORD_KEY, *MEASUREMENT_COLUMNS, *TEXT_COLUMNS
    )


def coerce_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's measurements cast to numbers."""
    cells = _load_specimen_cells(spark, data_dir)
    return conversion.coerce_measurements(cells).select(
        *_RECORD_KEY, *MEASUREMENT_COLUMNS
    )


def keep_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's text columns as they will be stored."""
    cells = _load_specimen_cells(spark, data_dir)
    return conversion.keep_text_fields(cells).select(*_RECORD_KEY, *TEXT_COLUMNS)


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's source file and the processing timestamp it would be assigned."""
    return conversion.add_lineage(drop_invalid_samples(spark, data_dir))


def to_results_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens conformed to the results table schema."""
    rows = extraction.specimen_rows(_load_validated_reports(spark, data_dir))
    return conversion.to_results_schema(conversion.add_lineage(rows))


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the specimens to a new scratch table and read them back."""
    table = tables.create_scratch_table(spark, "results")
    tables.append_results(to_results_schema(spark, data_dir), table)
    return table.read()


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, error code and row count that each pending report would get."""
    return outcomes.compute_file_outcomes(_load_validated_reports(spark, data_dir))


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination that each pending report would be moved to."""
    return outcomes.route_files(file_outcomes(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that a run over the backlog would report."""
    return outcomes.summarize_run(file_outcomes(spark, data_dir))


def _load_well_formed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_well_formed(
        parsing.read_records(lab.read_inbox_reports(spark, data_dir))
    )


def _load_validated_reports(
    spark: SparkSession, data_dir: str, date_mode: DateMode = DateMode.STRICT
) -> DataFrame:
    return extraction.parse_and_validate_reports(
        lab.read_inbox_reports(spark, data_dir), date_mode=date_mode
    )


def _load_specimen_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.explode_specimen_cells(_load_validated_reports(spark, data_dir))


def _explode_body(reports: DataFrame) -> DataFrame:
    return reports.select("source_file", F.posexplode("body")).selectExpr(
        "source_file", "bigint(pos + 1) AS record_no", "to_json(col) AS record"
    )


def _select_cell_results(
    spark: SparkSession,
    data_dir: str,
    date_mode: DateMode,
    column: str,
    status_column: str,
) -> DataFrame:
    records = conversion.explode_body(
        filter_well_formed(_load_validated_reports(spark, data_dir, date_mode))
    )
    cell = parsing.get_cell(F.col("record"), column)
    return records.select(*_RECORD_KEY, cell.alias("cell"), column, status_column)
