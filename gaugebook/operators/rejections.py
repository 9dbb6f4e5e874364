"""Build actionable error messages for rejected reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.frames import compute_once
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout
from gaugebook.operators.conversion import invalid_sample_flags, invalid_timestamp_flags
from gaugebook.schema import TEXT_COLUMNS

_WELL_FORMED_SQL = "error_code NOT IN ('READ_FAILED', 'TOO_SHORT', 'MALFORMED_CSV')"

# A record with an unclosed quote extends to the end of the file, so it is always the last record.
_INVALID_RECORD_SQL = """CASE
    WHEN bad_cell IS NOT NULL
        THEN array_position(transform(records, record -> get(record, bad_column - 1)), bad_cell)
    WHEN error_code = 'MALFORMED_CSV' AND header IS NOT NULL
        THEN if(wide_record > 0, wide_record, size(records))
END"""

_ERROR_MESSAGE_SQL = """CASE error_code
    WHEN 'READ_FAILED' THEN 'The file is gone or cannot be read.'
    WHEN 'TOO_SHORT'
        THEN printf('Its %d lines cannot hold a title, a header and a record.', line_count)
    WHEN 'MALFORMED_CSV' THEN CASE
        WHEN header IS NULL THEN 'No header follows the title.'
        WHEN wide_record > 0
            THEN printf('Record %d has more cells than the %d of the header.', row_no, size(header))
        WHEN row_no = 0 THEN 'The header opens a quote that is never closed.'
        ELSE printf('Record %d opens a quote that is never closed.', row_no)
    END
    WHEN 'NO_FOOTER' THEN 'No statistics follow the specimens, so the export may be incomplete.'
    WHEN 'NO_DATA_ROWS' THEN 'Nothing stands between the header and the footer.'
    WHEN 'BAD_SAMPLE' THEN printf('Record %d: sample "%s" is no whole number.', row_no, bad_cell)
    WHEN 'BAD_TIMESTAMP' THEN printf(
        'Record %d: "%s" is no real day/month/year hour:minute:second.', row_no, bad_cell)
    WHEN 'NO_VALID_SAMPLES' THEN 'No record has a number as its sample.'
    ELSE concat('Missing headers: ', missing_headers, '. Found: ', found_headers)
END"""


def explain_rejections(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add `error_detail` and diagnostic columns to validated reports. All are null if accepted.

    `found_headers` and `missing_headers` (required headers only) are pipe-delimited. `row_no` is
    the first invalid record, with the header as 0, and `bad_cell` is its sample or timestamp.
    """
    error_code = F.col("error_code")
    is_well_formed = F.expr(_WELL_FORMED_SQL)

    def select_by_error(if_sample: Column, if_timestamp: Column) -> Column:
        return F.when(error_code == "BAD_SAMPLE", if_sample).when(
            error_code == "BAD_TIMESTAMP", if_timestamp
        )

    missing_headers = (
        F.when(F.col(f"positions.{name}") == 0, layout.headers[name])
        for name in ("sample", *TEXT_COLUMNS)
    )
    bad_column = select_by_error(
        F.col("positions.sample"), F.col("positions.timestamp_start")
    )
    first_bad_pos = F.array_position(
        select_by_error(invalid_sample_flags(), invalid_timestamp_flags()), True
    ).cast("int")
    too_wide = F.expr("transform(records, record -> size(record) > size(header))")
    return (
        compute_once(
            reports,
            found_headers=F.when(is_well_formed, F.array_join("header", "|")),
            missing_headers=F.when(is_well_formed, F.concat_ws("|", *missing_headers)),
            bad_column=bad_column,
            bad_cell=F.get(F.get("body", first_bad_pos - 1), bad_column - 1),
            wide_record=F.when(F.col("malformed"), F.array_position(too_wide, True)),
        )
        .withColumn("row_no", F.expr(_INVALID_RECORD_SQL))
        .withColumn("error_detail", F.expr(_ERROR_MESSAGE_SQL))
        .drop("bad_column", "wide_record")
    )
