"""Convert string cells to typed values.

Invalid samples and test times can cause a report to be rejected, so they are converted while the
report is still one row, into arrays parallel to `body`. All other columns are converted after the
body is exploded, where Spark can apply code generation and prune unused columns.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.frames import compute_once
from gaugebook.functions import timestamps
from gaugebook.functions.numbers import is_number, to_number, to_whole_number
from gaugebook.layout import DateMode
from gaugebook.operators.parsing import get_cell
from gaugebook.schema import (
    MEASUREMENT_COLUMNS,
    REPORT_COLUMNS,
    SPECIMEN_RESULTS_SCHEMA,
    TEXT_COLUMNS,
)


def coerce_sample(reports: DataFrame) -> DataFrame:
    """Add `samples` (an integer or null per record) and the `bad_sample` flag.

    A non-numeric sample only drops its record. A non-integer such as 1.5 invalidates the report.
    """
    typed = compute_once(
        reports, samples=F.transform(_column_cells("sample"), to_whole_number)
    )
    return typed.withColumn("bad_sample", _any_true(invalid_sample_flags()))


def invalid_sample_flags() -> Column:
    """Flag each record of `body` whose sample is numeric but not an integer."""

    def is_invalid(record: Column, sample: Column) -> Column:
        return sample.isNull() & is_number(get_cell(record, "sample"))

    return F.zip_with("body", "samples", is_invalid)


def parse_timestamps_strict(reports: DataFrame) -> DataFrame:
    """Add `test_times`, parsed day-first, and `bad_timestamp` if a recorded time fails to parse."""
    test_times = F.transform(_column_cells("timestamp_start"), timestamps.parse_strict)
    typed = compute_once(reports, test_times=test_times)
    return typed.withColumn("bad_timestamp", _any_true(invalid_timestamp_flags()))


def invalid_timestamp_flags() -> Column:
    """Flag each record of `body` whose timestamp is present but could not be parsed."""

    def is_invalid(record: Column, test_time: Column) -> Column:
        return test_time.isNull() & timestamps.is_recorded(
            get_cell(record, "timestamp_start")
        )

    return F.zip_with("body", "test_times", is_invalid)


def parse_timestamps_inferred(reports: DataFrame) -> DataFrame:
    """Add `test_times`, using the format inferred from the report's `first_value` and `date_order`.

    This mode never sets `bad_timestamp`: values that do not match the format become null.
    """
    cells = _column_cells("timestamp_start")
    first_value = F.col("first_value")
    date_order = F.col("date_order")
    return (
        compute_once(
            reports, first_value=F.get(F.filter(cells, timestamps.is_recorded), 0)
        )
        .transform(compute_once, date_order=timestamps.date_order(first_value))
        .withColumns(
            {
                "test_times": F.transform(
                    cells,
                    lambda cell: timestamps.parse_with_inferred_format(
                        cell, first_value, date_order
                    ),
                ),
                "bad_timestamp": F.lit(False),
            }
        )
    )


def parse_timestamps(reports: DataFrame, date_mode: DateMode) -> DataFrame:
    """Add `test_times` and `bad_timestamp` according to `date_mode`."""
    if DateMode(date_mode) is DateMode.STRICT:
        return parse_timestamps_strict(reports)
    return parse_timestamps_inferred(reports)


def explode_body(reports: DataFrame) -> DataFrame:
    """Explode `body` into rows with `record_no`, `record`, `sample` and `timestamp_start`."""
    zipped = F.arrays_zip("body", "samples", "test_times")
    return (
        reports.select("*", F.posexplode(zipped).alias("record_no", "record"))
        .withColumns(
            {
                "record_no": F.expr("bigint(record_no + 1)"),
                "record": F.col("record.body"),
                "sample": F.col("record.samples"),
                "timestamp_start": F.col("record.test_times"),
            }
        )
        .drop("body", "samples", "test_times")
    )


def drop_invalid_samples(rows: DataFrame) -> DataFrame:
    """Drop rows with a null sample, such as voided pulls and remarks."""
    return rows.where(F.col("sample").isNotNull())


def map_columns(rows: DataFrame) -> DataFrame:
    """Add the measurement and text columns as strings, using each file's header positions."""
    names = (*MEASUREMENT_COLUMNS, *TEXT_COLUMNS, *added_columns(rows))
    return rows.withColumns({name: get_cell(F.col("record"), name) for name in names})


def coerce_measurements(rows: DataFrame) -> DataFrame:
    """Cast measurements to double. Non-numeric values become null; ranges are not checked."""
    names = (*MEASUREMENT_COLUMNS, *added_columns(rows))
    return rows.withColumns({name: to_number(F.col(name)) for name in names})


def keep_text_fields(rows: DataFrame) -> DataFrame:
    """Keep text cells such as 007 and NA verbatim, and fill missing ones with empty strings."""
    return rows.fillna("", list(TEXT_COLUMNS))


def add_lineage(frame: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the ingestion timestamp `processed_at`. Rows already carry their `source_file`."""
    timestamp = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    return frame.withColumn("processed_at", timestamp)


def to_results_schema(rows: DataFrame) -> DataFrame:
    """Select the 18 results table columns in schema order, then any that the layout adds."""
    return rows.select(*SPECIMEN_RESULTS_SCHEMA.names, *added_columns(rows))


def added_columns(rows: DataFrame) -> list[str]:
    """Return the extra measurement columns of the layout used to parse these reports or rows."""
    layout_columns = (
        rows.schema["positions"].dataType.names if "positions" in rows.columns else []
    )
    return [name for name in layout_columns if name not in REPORT_COLUMNS]


def _column_cells(column: str) -> Column:
    return F.transform("body", lambda record: get_cell(record, column))


def _any_true(flags: Column) -> Column:
    return F.array_position(flags, True) > 0
